"""Indicator jobs: trends, changes, rankings, coverage, sketches and the star joins.

Each job reads the raw tables from a data folder. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastar.operators import indicators as I
from terrastar.operators import joins as J
from terrastar.operators.quality import approx_column_profile as _approx_profile
from terrastar.operators.tables import partition_for_write
from terrastar.plans.pipeline import fresh_workspace
from terrastar.plans.climate import CLIMATE_BY_YEAR_CTE, climate_by_year
from terrastar.sources.raw import read_raw

COUNTRIES_COLUMNS = [
    "country_code", "shortname", "tablename", "longname", "alpha_code", "currency_unit",
    "special_notes", "region", "income_group", "wb2_code", "national_accounts_base_year",
    "national_accounts_reference_year", "sna_price_valuation", "lendingcategory",
    "other_groups", "system_of_national_accounts", "alternative_conversion_factor",
    "ppp_survey_year", "balance_of_payments_manual_in_use", "external_debt_reporting_status",
    "system_of_trade", "government_accounting_concept", "imf_data_dissemination_standard",
    "latest_population_census", "latest_household_survey",
    "source_of_most_recent_income_data", "vital_registration_complete",
    "latest_agricultural_census", "latest_industrial_data", "latest_trade_data",
    "latest_water_withdrawal_data"]
SERIES_COLUMNS = [
    "series_code", "topic", "indicator_name", "short_definition", "long_definition",
    "unit_of_measure", "periodicity", "base_period", "other_notes", "aggregation_method",
    "limitations_and_exceptions", "notes_from_original_source", "general_comments", "source",
    "statistical_concept_and_methodology", "development_relevance", "related_source_links",
    "other_web_links", "related_indicators", "license_type"]


def _first_row_sql(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS _rn FROM {table}) WHERE _rn = 1")


COUNTRY_ROWS_SQL = _first_row_sql("countries_raw", "country_code", COUNTRIES_COLUMNS)
SERIES_ROWS_SQL = _first_row_sql("series_raw", "series_code", SERIES_COLUMNS)
POINTS_CTE = """points AS (
  SELECT country_code, indicator_code, year, avg(value) AS value, count(*) AS reports
  FROM indicators_raw WHERE value IS NOT NULL GROUP BY 1, 2, 3)"""


def _fact(spark, d):
    return read_raw(spark, d, "indicators_raw")


def _countries(spark, d):
    return read_raw(spark, d, "countries_raw")


def latest_value_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reported value of every indicator for every area."""
    return I.latest_values(_fact(spark, data_dir))


LATEST_VALUE_PER_INDICATOR_SQL = "WITH " + POINTS_CTE + """
SELECT country_code, indicator_code, year, value, reports FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) rn
  FROM points) WHERE rn = 1
"""


def indicator_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every area and indicator, the change between its first and last reported year."""
    return I.change_by_area(_fact(spark, data_dir))


INDICATOR_CHANGE_BY_COUNTRY_SQL = "WITH " + POINTS_CTE + """,
f AS (SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
             arg_min(value, year) AS first_value, arg_max(value, year) AS last_value,
             count(*) AS years FROM points GROUP BY 1, 2)
SELECT country_code, indicator_code, first_year, last_year, first_value, last_value,
       last_value - first_value AS change,
       CASE WHEN first_value = 0 THEN NULL ELSE last_value / first_value END AS ratio,
       CAST(years AS INT) AS years
FROM f
"""


def year_over_year_indicator_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every indicator for every area from the previous reported year."""
    return I.year_over_year(_fact(spark, data_dir))


YEAR_OVER_YEAR_INDICATOR_CHANGE_SQL = "WITH " + POINTS_CTE + """,
l AS (SELECT *, lag(year) OVER w AS previous_year, lag(value) OVER w AS previous_value
      FROM points WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year))
SELECT country_code, indicator_code, year, previous_year, value, previous_value,
       value - previous_value AS change,
       CASE WHEN previous_value = 0 THEN NULL
            ELSE 100 * (value - previous_value) / previous_value END AS pct_change
FROM l WHERE previous_year IS NOT NULL
"""


def indicator_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares linear trend per area and indicator: slope per year and fit quality."""
    return I.linear_trend(_fact(spark, data_dir))


INDICATOR_LINEAR_TREND_SQL = "WITH " + POINTS_CTE + """
SELECT country_code, indicator_code, CAST(count(*) AS INT) AS n,
       regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, year) END AS r2
FROM points GROUP BY 1, 2 HAVING count(*) >= 2
"""


def fill_indicator_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year inside each area's indicator series, gaps filled by linear interpolation."""
    return I.fill_year_gaps(_fact(spark, data_dir))


FILL_INDICATOR_YEAR_GAPS_SQL = "WITH " + POINTS_CTE + """,
n AS (SELECT *, lead(year) OVER w AS ny, lead(value) OVER w AS nv
      FROM points WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)),
e AS (SELECT country_code, indicator_code, year AS y0, value AS v0, ny, nv,
             unnest(generate_series(year, coalesce(ny - 1, year))) AS y FROM n)
SELECT country_code, indicator_code, CAST(y AS INT) AS year,
       CASE WHEN y = y0 THEN v0 ELSE v0 + (nv - v0) * (y - y0) / (ny - y0) END AS value,
       y <> y0 AS filled
FROM e
"""

COUNTRY_CODES_CTE = """codes AS (
  SELECT DISTINCT country_code FROM countries_raw WHERE region IS NOT NULL AND region <> '')"""
COUNTRY_REGIONS_CTE = f"""regions AS (
  SELECT country_code, region, income_group FROM ({COUNTRY_ROWS_SQL})
  WHERE region IS NOT NULL AND region <> '')"""
MAX_POINTS_CTE = """maxpoints AS (
  SELECT country_code, indicator_code, year, max(value) AS value
  FROM indicators_raw WHERE value IS NOT NULL GROUP BY 1, 2, 3)"""


def top_areas_by_indicator(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten countries with the highest value of each indicator in each year."""
    return I.top_areas(_fact(spark, data_dir), _countries(spark, data_dir), k)


TOP_AREAS_BY_INDICATOR_SQL = "WITH " + COUNTRY_CODES_CTE + ", " + MAX_POINTS_CTE + """
SELECT indicator_code, year, CAST(rk AS INT) AS rank, country_code, value FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_code, year
                               ORDER BY value DESC, country_code ASC) AS rk
  FROM maxpoints JOIN codes USING (country_code)) WHERE rk <= 10
"""


def rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within their region for each indicator and year."""
    return I.rank_in_region(_fact(spark, data_dir), _countries(spark, data_dir))


RANK_WITHIN_REGION_SQL = "WITH " + COUNTRY_REGIONS_CTE + ", " + MAX_POINTS_CTE + """
SELECT country_code, indicator_code, year, region, value,
       CAST(rank() OVER (PARTITION BY region, indicator_code, year ORDER BY value DESC) AS INT)
         AS rank,
       CAST(count(*) OVER (PARTITION BY region, indicator_code, year) AS INT) AS countries
FROM maxpoints JOIN regions USING (country_code)
"""


def indicator_share_of_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's value as a share of the world aggregate's value."""
    return I.share_of_world(_fact(spark, data_dir), _countries(spark, data_dir))


INDICATOR_SHARE_OF_WORLD_SQL = "WITH " + COUNTRY_CODES_CTE + ", " + POINTS_CTE + """
SELECT p.country_code, p.indicator_code, p.year, p.value, w.value AS world_value,
       CASE WHEN w.value = 0 THEN NULL ELSE 100 * p.value / w.value END AS share_pct
FROM points p JOIN codes USING (country_code)
JOIN (SELECT indicator_code, year, value FROM points WHERE country_code = 'WLD') w
  ON p.indicator_code = w.indicator_code AND p.year = w.year
"""


def indicators_by_region_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indicator summarised by region, income group and year over countries proper."""
    return I.by_region_income(_fact(spark, data_dir), _countries(spark, data_dir))


INDICATORS_BY_REGION_INCOME_SQL = "WITH " + COUNTRY_REGIONS_CTE + """
SELECT indicator_code, region, income_group, year, count(DISTINCT country_code) AS areas,
       count(*) AS observations, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM indicators_raw JOIN regions USING (country_code)
WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, years, rows and filled share of the area-year grid of every indicator."""
    areas = _countries(spark, data_dir).agg(F.count_distinct("country_code")).first()[0]
    return I.coverage(_fact(spark, data_dir), int(areas))


INDICATOR_COVERAGE_SQL = """
WITH a AS (SELECT count(DISTINCT country_code) AS n FROM countries_raw),
c AS (SELECT indicator_code, count(*) AS rows, count(DISTINCT country_code) AS areas,
             min(year) AS first_year, max(year) AS last_year,
             count(DISTINCT (country_code, year)) AS distinct_keys
      FROM indicators_raw GROUP BY 1)
SELECT indicator_code, rows, areas, first_year, last_year, distinct_keys,
       distinct_keys / (a.n * (last_year - first_year + 1)) AS fill_ratio
FROM c, a
"""


def indicator_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys reported more than once: exact repeats versus conflicting values."""
    return I.key_conflicts(_fact(spark, data_dir))


INDICATOR_KEY_CONFLICTS_SQL = """
SELECT country_code, indicator_code, year, count(*) AS rows,
       count(DISTINCT value) AS distinct_values,
       CASE WHEN count(DISTINCT value) <= 1 THEN 'repeat' ELSE 'conflict' END AS kind,
       min(value) AS min_value, max(value) AS max_value
FROM indicators_raw GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def wide_indicator_panel(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The most reported indicators pivoted into columns ind_1.. per area and year."""
    fact = _fact(spark, data_dir)
    codes = I.most_reported_codes(fact, top)
    columns = {code: f"ind_{i + 1}" for i, code in enumerate(codes)}
    out = I.wide_panel(fact, columns)
    for i in range(len(codes), top):
        out = out.withColumn(f"ind_{i + 1}", F.lit(None).cast("double"))
    return out


WIDE_INDICATOR_PANEL_SQL = """
WITH t AS (SELECT indicator_code, row_number() OVER (ORDER BY count(*) DESC, indicator_code) AS k
           FROM indicators_raw GROUP BY 1 ORDER BY count(*) DESC, indicator_code LIMIT 3)
SELECT country_code, year,
       max(CASE WHEN k = 1 THEN value END) AS ind_1,
       max(CASE WHEN k = 2 THEN value END) AS ind_2,
       max(CASE WHEN k = 3 THEN value END) AS ind_3
FROM indicators_raw JOIN t USING (indicator_code) GROUP BY 1, 2
"""


def approx_distinct_areas_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct areas and area-years per indicator, with exact row counts."""
    return I.approx_distinct_areas(_fact(spark, data_dir))


def approx_value_quantiles_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every indicator's values."""
    return I.approx_quantiles(_fact(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the indicators table in one pass: non-NULL count and distinct estimate."""
    return _approx_profile(_fact(spark, data_dir))


def indicator_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact value divided by the area's population in the same year."""
    return I.per_capita(_fact(spark, data_dir), read_raw(spark, data_dir, "population_raw"))


POPULATION_CTE = """pop AS (
  SELECT country_code, year, avg(value) AS population FROM population_raw GROUP BY 1, 2)"""

INDICATOR_PER_CAPITA_SQL = "WITH " + POPULATION_CTE + """
SELECT f.country_code, f.indicator_code, f.year, f.value, pop.population,
       CASE WHEN pop.population = 0 THEN NULL ELSE f.value / pop.population END AS per_capita
FROM indicators_raw f LEFT JOIN pop ON f.country_code = pop.country_code AND f.year = pop.year
"""


def indicator_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each indicator's world value with each global climate series."""
    return I.world_climate_correlation(_fact(spark, data_dir), climate_by_year(spark, data_dir))


INDICATOR_CLIMATE_CORRELATION_SQL = "WITH " + CLIMATE_BY_YEAR_CTE + """,
w AS (SELECT indicator_code, year, avg(value) AS v FROM indicators_raw
      WHERE country_code = 'WLD' AND value IS NOT NULL GROUP BY 1, 2),
l AS (SELECT year, 'gcag' AS s, gcag AS c FROM climate
      UNION ALL SELECT year, 'gistemp', gistemp FROM climate
      UNION ALL SELECT year, 'sealevel_mm', sealevel_mm FROM climate
      UNION ALL SELECT year, 'co2_ppm', co2_ppm FROM climate
      UNION ALL SELECT year, 'glacier_mass', glacier_mass FROM climate),
p AS (SELECT indicator_code, s AS climate_series, v, c FROM w JOIN l USING (year)
      WHERE v IS NOT NULL AND c IS NOT NULL)
SELECT indicator_code, climate_series, CAST(count(*) AS INT) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(v) > 0 AND var_pop(c) > 0 THEN corr(v, c) END
         AS pearson
FROM p GROUP BY 1, 2
"""


def indicator_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How erratic each area's indicator series is, from its year-over-year changes."""
    return I.volatility(_fact(spark, data_dir))


INDICATOR_VOLATILITY_SQL = "WITH " + POINTS_CTE + """,
l AS (SELECT *, lag(value) OVER w AS pv
      FROM points WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)),
c AS (SELECT country_code, indicator_code, 100 * (value - pv) / pv AS pct FROM l
      WHERE pv IS NOT NULL AND pv <> 0)
SELECT country_code, indicator_code, CAST(count(*) AS INT) AS changes,
       avg(abs(pct)) AS mean_abs_pct, stddev_samp(pct) AS stddev_pct,
       max(abs(pct)) AS largest_abs_pct
FROM c GROUP BY 1, 2
"""


def population_weighted_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted regional mean of every indicator per year, over countries."""
    return I.population_weighted(_fact(spark, data_dir), _countries(spark, data_dir),
                                 read_raw(spark, data_dir, "population_raw"))


POPULATION_WEIGHTED_INDICATOR_SQL = ("WITH " + POINTS_CTE + ", " + COUNTRY_REGIONS_CTE + ", "
                                     + POPULATION_CTE + """
SELECT p.indicator_code, r.region, p.year,
       sum(p.value * pop.population) / sum(pop.population) AS weighted_mean,
       count(*) AS countries, sum(pop.population) AS population_covered
FROM points p JOIN regions r USING (country_code)
JOIN pop ON p.country_code = pop.country_code AND p.year = pop.year
WHERE pop.population > 0
GROUP BY 1, 2, 3
""")


def region_income_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of each indicator's yearly mean over the countries of a region and
    income group."""
    return I.region_income_trend(_fact(spark, data_dir), _countries(spark, data_dir))


REGION_INCOME_TREND_SQL = "WITH " + POINTS_CTE + ", " + COUNTRY_REGIONS_CTE + """,
y AS (SELECT r.region, r.income_group, p.indicator_code, p.year, avg(p.value) AS value
      FROM points p JOIN regions r USING (country_code) GROUP BY 1, 2, 3, 4)
SELECT region, income_group, indicator_code, CAST(count(*) AS INT) AS n,
       regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, year) END AS r2
FROM y GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def indicator_outlier_flags(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Yearly values far outside their indicator's interquartile fences, for review."""
    return I.outlier_flags(_fact(spark, data_dir), k)


# ---------------------------------------------------------------- star joins
def enrich_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its area and series attributes, every row exactly once."""
    return J.enrich_indicators(_fact(spark, data_dir), _countries(spark, data_dir),
                               read_raw(spark, data_dir, "series_raw"))


ENRICH_INDICATORS_SQL = f"""
WITH c AS ({COUNTRY_ROWS_SQL}), s AS ({SERIES_ROWS_SQL})
SELECT f.country_code, f.indicator_code, f.year, f.value, c.shortname, c.region,
       c.income_group, s.topic, s.indicator_name AS series_name, s.aggregation_method
FROM indicators_raw f LEFT JOIN c ON f.country_code = c.country_code
LEFT JOIN s ON f.indicator_code = s.series_code
"""


def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the population of the same area and year."""
    return J.attach_population(_fact(spark, data_dir), read_raw(spark, data_dir, "population_raw"))


ATTACH_POPULATION_SQL = "WITH " + POPULATION_CTE + """
SELECT f.country_code, f.indicator_code, f.year, f.value, pop.population
FROM indicators_raw f LEFT JOIN pop ON f.country_code = pop.country_code AND f.year = pop.year
"""


def attach_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the year's global climate figures."""
    return J.attach_climate(_fact(spark, data_dir), climate_by_year(spark, data_dir))


ATTACH_CLIMATE_SQL = "WITH " + CLIMATE_BY_YEAR_CTE + """
SELECT f.country_code, f.indicator_code, f.year, f.value, c.gcag, c.gistemp, c.sealevel_mm,
       c.co2_ppm, c.glacier_mass
FROM indicators_raw f LEFT JOIN climate c ON f.year = c.year
"""


def analysis_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full star join of the fact with every dimension, as rows (not yet stored)."""
    return J.analysis_panel(_fact(spark, data_dir), _countries(spark, data_dir),
                            read_raw(spark, data_dir, "series_raw"),
                            read_raw(spark, data_dir, "population_raw"),
                            climate_by_year(spark, data_dir))


PANEL_COLUMNS = ["country_code", "indicator_code", "year", "value", "shortname", "region",
                 "income_group", "topic", "series_name", "aggregation_method", "population",
                 "gcag", "gistemp", "sealevel_mm", "co2_ppm", "glacier_mass"]


def indicator_analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full star join stored as a table partitioned by year, read back for analysis.

    The fact is laid out for the write first (range-partitioned by year), and the broadcast
    joins run inside the write's stage, so the panel costs one exchange of fact rows.
    """
    ws = fresh_workspace(spark, "panel")
    fact = partition_for_write(_fact(spark, data_dir), "year",
                               ["country_code", "indicator_code"])
    rows = J.analysis_panel(fact, _countries(spark, data_dir),
                            read_raw(spark, data_dir, "series_raw"),
                            read_raw(spark, data_dir, "population_raw"),
                            climate_by_year(spark, data_dir))
    return ws.warehouse.save_partitioned(rows, "indicator_analysis_panel",
                                         "year").select(*PANEL_COLUMNS)


INDICATOR_ANALYSIS_PANEL_SQL = f"""
WITH cr AS ({COUNTRY_ROWS_SQL}), sr AS ({SERIES_ROWS_SQL}),
{POPULATION_CTE}, {CLIMATE_BY_YEAR_CTE}
SELECT f.country_code, f.indicator_code, f.year, f.value, cr.shortname, cr.region,
       cr.income_group, sr.topic, sr.indicator_name AS series_name, sr.aggregation_method,
       pop.population, k.gcag, k.gistemp, k.sealevel_mm, k.co2_ppm, k.glacier_mass
FROM indicators_raw f LEFT JOIN cr ON f.country_code = cr.country_code
LEFT JOIN sr ON f.indicator_code = sr.series_code
LEFT JOIN pop ON f.country_code = pop.country_code AND f.year = pop.year
LEFT JOIN climate k ON f.year = k.year
"""


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact codes with no matching dimension row (the schema declares no foreign keys)."""
    return J.orphan_keys(_fact(spark, data_dir), _countries(spark, data_dir),
                         read_raw(spark, data_dir, "series_raw"),
                         read_raw(spark, data_dir, "population_raw"))


ORPHAN_FACT_KEYS_SQL = """
SELECT 'country' AS dimension, country_code AS missing_key, count(*) AS fact_rows
FROM indicators_raw f
WHERE NOT EXISTS (SELECT 1 FROM countries_raw c WHERE c.country_code = f.country_code)
GROUP BY 2
UNION ALL
SELECT 'series', indicator_code, count(*) FROM indicators_raw f
WHERE NOT EXISTS (SELECT 1 FROM series_raw s WHERE s.series_code = f.indicator_code)
GROUP BY 2
UNION ALL
SELECT 'population', country_code || '|' || CAST(year AS VARCHAR), count(*) FROM indicators_raw f
WHERE NOT EXISTS (SELECT 1 FROM population_raw p
                  WHERE p.country_code = f.country_code AND p.year = f.year)
GROUP BY 2
"""
