"""Quality jobs: contract reports, key checks, row-count gates, profiles, casts and ids.

Reports are computed on the load transforms' output without writing anything, so a team can
see every violation before a load is attempted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastar.functions.numeric import round_half_even_to_long
from terrastar.operators.contracts import (add_ordered_ids, contract_report, key_repeats,
                                           key_text)
from terrastar.operators.quality import check_not_empty, profile_columns as _profile
from terrastar.operators.transforms import TRANSFORMS
from terrastar.sources.raw import RAW_TABLES, read_raw
from terrastar.specs import DATASETS, PRODUCTION


def transformed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A production table's rows as its load would produce them (lenient casts)."""
    ds = next(d for d in DATASETS.values() if d.production == table)
    return TRANSFORMS[table](read_raw(spark, data_dir, ds.raw_table), strict=False)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per required production column, before any load writes.

    Generated columns (the fact id) are never NULL and report zero.
    """
    parts = []
    for name, spec in PRODUCTION.items():
        rows = transformed(spark, data_dir, name)
        counts = [F.count_if(F.col(c).isNull()).alias(c) if c in rows.columns
                  else F.lit(0).cast("long").alias(c) for c in spec.required]
        wide = rows.agg(*counts)
        parts.append(wide.unpivot([], spec.required, "column_name", "violations")
                     .select(F.lit(name).alias("table_name"), "column_name",
                             F.col("violations").cast("long")))
    return _union(parts)


CHECK_NOT_NULL_REPORT_SQL = """
WITH t AS (SELECT date, max(CASE WHEN source = 'GCAG' THEN mean END) AS gcag,
                  max(CASE WHEN source = 'GISTEMP' THEN mean END) AS gistemp
           FROM temperature_raw GROUP BY date),
g AS (SELECT DISTINCT year, mean_cumulative_mass_balance AS cumulative_mass FROM glacier_raw),
s AS (SELECT series_code, topic, indicator_name, periodicity,
             CASE WHEN regexp_full_match(base_period, '[+-]?[0-9]+')
                  THEN TRY_CAST(base_period AS SMALLINT) END AS base_period,
             aggregation_method FROM series_raw)
SELECT 'glacier_dimension' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS violations FROM g
UNION ALL SELECT 'glacier_dimension', 'cumulative_mass', count(*) FILTER (WHERE cumulative_mass IS NULL) FROM g
UNION ALL SELECT 'temperature_dimension', 'date', count(*) FILTER (WHERE date IS NULL) FROM t
UNION ALL SELECT 'temperature_dimension', 'gcag', count(*) FILTER (WHERE gcag IS NULL) FROM t
UNION ALL SELECT 'temperature_dimension', 'gistemp', count(*) FILTER (WHERE gistemp IS NULL) FROM t
UNION ALL SELECT 'population_dimension', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM population_raw
UNION ALL SELECT 'population_dimension', 'year', count(*) FILTER (WHERE year IS NULL) FROM population_raw
UNION ALL SELECT 'population_dimension', 'population', count(*) FILTER (WHERE value IS NULL) FROM population_raw
UNION ALL SELECT 'sealevel_dimension', 'date', count(*) FILTER (WHERE time IS NULL) FROM sealevel_raw
UNION ALL SELECT 'sealevel_dimension', 'sealevel', count(*) FILTER (WHERE gmsl IS NULL) FROM sealevel_raw
UNION ALL SELECT 'series_dimension', 'series_code', count(*) FILTER (WHERE series_code IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'topic', count(*) FILTER (WHERE topic IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'indicator_name', count(*) FILTER (WHERE indicator_name IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'periodicity', count(*) FILTER (WHERE periodicity IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'base_period', count(*) FILTER (WHERE base_period IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'aggregation_method', count(*) FILTER (WHERE aggregation_method IS NULL) FROM s
UNION ALL SELECT 'co2_ppm_dimension', 'date', count(*) FILTER (WHERE date IS NULL) FROM co2_raw
UNION ALL SELECT 'co2_ppm_dimension', 'interpolated', count(*) FILTER (WHERE interpolated IS NULL) FROM co2_raw
UNION ALL SELECT 'co2_ppm_dimension', 'trend', count(*) FILTER (WHERE trend IS NULL) FROM co2_raw
UNION ALL SELECT 'countries_dimension', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM countries_raw
UNION ALL SELECT 'countries_dimension', 'shortname', count(*) FILTER (WHERE shortname IS NULL) FROM countries_raw
UNION ALL SELECT 'countries_dimension', 'alpha_code', count(*) FILTER (WHERE alpha_code IS NULL) FROM countries_raw
UNION ALL SELECT 'countries_dimension', 'currency_unit', count(*) FILTER (WHERE currency_unit IS NULL) FROM countries_raw
UNION ALL SELECT 'countries_dimension', 'region', count(*) FILTER (WHERE region IS NULL) FROM countries_raw
UNION ALL SELECT 'countries_dimension', 'income_group', count(*) FILTER (WHERE income_group IS NULL) FROM countries_raw
UNION ALL SELECT 'indicators_fact', 'indicator_id', 0 FROM (SELECT 1)
UNION ALL SELECT 'indicators_fact', 'indicator_code', count(*) FILTER (WHERE indicator_code IS NULL) FROM indicators_raw
UNION ALL SELECT 'indicators_fact', 'country_code', count(*) FILTER (WHERE country_code IS NULL) FROM indicators_raw
UNION ALL SELECT 'indicators_fact', 'year', count(*) FILTER (WHERE year IS NULL) FROM indicators_raw
UNION ALL SELECT 'indicators_fact', 'value', count(*) FILTER (WHERE value IS NULL) FROM indicators_raw
"""


def check_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than their declared limit, per limited production column."""
    parts = []
    for name, spec in PRODUCTION.items():
        if not spec.limited:
            continue
        rows = transformed(spark, data_dir, name)
        aggs = []
        for c in spec.limited:
            aggs.append(F.struct(F.lit(c.name).alias("column_name"),
                                 F.lit(c.max_length).cast("int").alias("max_length"),
                                 F.count_if(F.length(c.name) > c.max_length).alias("violations"),
                                 F.max(F.length(c.name)).cast("int").alias("longest")))
        wide = rows.agg(F.array(*aggs).alias("_a"))
        parts.append(wide.select(F.explode("_a").alias("_e"))
                     .select(F.lit(name).alias("table_name"), "_e.column_name", "_e.max_length",
                             "_e.violations", "_e.longest"))
    return _union(parts)


def _len_sql(table: str, column: str, limit: int, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {limit} AS max_length, "
            f"count(*) FILTER (WHERE length({column}) > {limit}) AS violations, "
            f"CAST(max(length({column})) AS INT) AS longest FROM {source}")


CHECK_LENGTH_REPORT_SQL = "\nUNION ALL ".join([
    _len_sql("population_dimension", "country_code", 3, "population_raw"),
    _len_sql("series_dimension", "series_code", 20, "series_raw"),
    _len_sql("series_dimension", "topic", 255, "series_raw"),
    _len_sql("series_dimension", "indicator_name", 100, "series_raw"),
    _len_sql("series_dimension", "periodicity", 20, "series_raw"),
    _len_sql("series_dimension", "aggregation_method", 40, "series_raw"),
    _len_sql("countries_dimension", "country_code", 3, "countries_raw"),
    _len_sql("countries_dimension", "shortname", 80, "countries_raw"),
    _len_sql("countries_dimension", "alpha_code", 2, "countries_raw"),
    _len_sql("countries_dimension", "currency_unit", 80, "countries_raw"),
    _len_sql("countries_dimension", "region", 30, "countries_raw"),
    _len_sql("countries_dimension", "income_group", 30, "countries_raw"),
    _len_sql("indicators_fact", "indicator_code", 40, "indicators_raw"),
    _len_sql("indicators_fact", "country_code", 3, "indicators_raw"),
])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated declared keys of the seven dimensions as their loads would produce them."""
    parts = []
    for name, spec in PRODUCTION.items():
        if spec.kind != "dimension":
            continue
        rows = transformed(spark, data_dir, name)
        reps = key_repeats(rows, list(spec.key))
        parts.append(reps.select(F.lit(name).alias("table_name"),
                                 key_text(list(spec.key)).alias("key_value"), "occurrences"))
    return _union(parts)


CHECK_PRIMARY_KEYS_SQL = """
WITH t AS (SELECT date FROM temperature_raw GROUP BY date),
g AS (SELECT DISTINCT year, mean_cumulative_mass_balance FROM glacier_raw),
k AS (
  SELECT 'glacier_dimension' AS table_name, coalesce(CAST(year AS VARCHAR), 'NULL') AS key_value FROM g
  UNION ALL SELECT 'temperature_dimension', coalesce(CAST(date AS VARCHAR), 'NULL') FROM t
  UNION ALL SELECT 'population_dimension', coalesce(country_code, 'NULL') || '|' || coalesce(CAST(year AS VARCHAR), 'NULL') FROM population_raw
  UNION ALL SELECT 'sealevel_dimension', coalesce(CAST(time AS VARCHAR), 'NULL') FROM sealevel_raw
  UNION ALL SELECT 'series_dimension', coalesce(series_code, 'NULL') FROM series_raw
  UNION ALL SELECT 'co2_ppm_dimension', coalesce(CAST(date AS VARCHAR), 'NULL') FROM co2_raw
  UNION ALL SELECT 'countries_dimension', coalesce(country_code, 'NULL') FROM countries_raw)
SELECT table_name, key_value, count(*) AS occurrences FROM k GROUP BY 1, 2 HAVING count(*) > 1
"""


def check_tables_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the nine raw tables; fails naming any empty one."""
    return check_not_empty(spark, {t: read_raw(spark, data_dir, t) for t in RAW_TABLES})


CHECK_TABLES_NOT_EMPTY_SQL = "\nUNION ALL ".join(
    f"SELECT count(*) AS rows, '{t}' AS table_name FROM {t}" for t in RAW_TABLES)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-NULL count, rows and fill ratio of every column of the series table."""
    return _profile(read_raw(spark, data_dir, "series_raw"))


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for i, (c, t) in enumerate(columns):
        present = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if t == "double" else "")
        parts.append(f"SELECT {i} AS position, '{c}' AS column_name, '{t}' AS dtype, "
                     f"count(*) FILTER (WHERE {present}) AS non_null, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {present}) / count(*) AS fill_ratio FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql("series_raw", [
    (c, "double" if c in ("other_notes", "related_indicators") else "string")
    for c in ("series_code", "topic", "indicator_name", "short_definition", "long_definition",
              "unit_of_measure", "periodicity", "base_period", "other_notes",
              "aggregation_method", "limitations_and_exceptions", "notes_from_original_source",
              "general_comments", "source", "statistical_concept_and_methodology",
              "development_relevance", "related_source_links", "other_web_links",
              "related_indicators", "license_type")])


def cast_to_fact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values as 64-bit integers (half to even); an unconvertible value fails."""
    raw = read_raw(spark, data_dir, "indicators_raw")
    return raw.select("indicator_code", "country_code", "year",
                      round_half_even_to_long("value").alias("value"))


CAST_TO_FACT_TYPES_SQL = """
SELECT indicator_code, country_code, year, CAST(round_even(value, 0) AS BIGINT) AS value
FROM indicators_raw
"""

FACT_ORDER = ["year", "country_code", "indicator_code", "value", "country_name",
              "indicator_name"]


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 in (year, country, indicator, value, names) order, NULLs first."""
    raw = read_raw(spark, data_dir, "indicators_raw")
    order = [F.col(c).asc_nulls_first() for c in FACT_ORDER]
    with_ids = add_ordered_ids(raw, "indicator_id", order)
    return with_ids.select("indicator_id", *raw.columns)


ASSIGN_FACT_IDS_SQL = """
SELECT row_number() OVER (ORDER BY year NULLS FIRST, country_code NULLS FIRST,
                          indicator_code NULLS FIRST, value NULLS FIRST,
                          country_name NULLS FIRST, indicator_name NULLS FIRST) - 1
         AS indicator_id,
       country_name, country_code, indicator_name, indicator_code, year, value
FROM indicators_raw
"""


def series_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of the series dimension's contract with the number of series rows that
    break it: the report a refused series load names, before anything is written."""
    return contract_report(transformed(spark, data_dir, "series_dimension"),
                           PRODUCTION["series_dimension"])


SERIES_LOAD_VIOLATIONS_SQL = """
WITH s AS (SELECT series_code, topic, indicator_name, periodicity,
                  CASE WHEN regexp_full_match(base_period, '[+-]?[0-9]+')
                       THEN TRY_CAST(base_period AS SMALLINT) END AS base_period,
                  aggregation_method FROM series_raw)
SELECT 'series_dimension' AS table_name, 'series_code' AS column_name, 'not null' AS rule, count(*) FILTER (WHERE series_code IS NULL) AS violations FROM s
UNION ALL SELECT 'series_dimension', 'series_code', 'max length 20', count(*) FILTER (WHERE length(series_code) > 20) FROM s
UNION ALL SELECT 'series_dimension', 'topic', 'not null', count(*) FILTER (WHERE topic IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'topic', 'max length 255', count(*) FILTER (WHERE length(topic) > 255) FROM s
UNION ALL SELECT 'series_dimension', 'indicator_name', 'not null', count(*) FILTER (WHERE indicator_name IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'indicator_name', 'max length 100', count(*) FILTER (WHERE length(indicator_name) > 100) FROM s
UNION ALL SELECT 'series_dimension', 'periodicity', 'not null', count(*) FILTER (WHERE periodicity IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'periodicity', 'max length 20', count(*) FILTER (WHERE length(periodicity) > 20) FROM s
UNION ALL SELECT 'series_dimension', 'base_period', 'not null', count(*) FILTER (WHERE base_period IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'aggregation_method', 'not null', count(*) FILTER (WHERE aggregation_method IS NULL) FROM s
UNION ALL SELECT 'series_dimension', 'aggregation_method', 'max length 40', count(*) FILTER (WHERE length(aggregation_method) > 40) FROM s
"""
