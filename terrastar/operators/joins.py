"""Star joins: dimension rows attached to fact rows without changing the fact's row count.

Dimensions are first reduced to one row per join key (so a repeated dimension key cannot
multiply fact rows), then joined with a left join. Spark broadcasts a dimension whose size in
bytes allows it; beyond that the join shuffles, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def first_row_per_key(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the first by the order of all columns (ascending, NULLs first).

    Written as ``min`` over a struct of all columns, which aggregates partially before the
    shuffle, so a key repeated many times costs no more than one row per task.
    """
    columns = columns or df.columns
    packed = F.struct(*[F.col(c) for c in columns])
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(*[F.col(f"_first.{c}").alias(c) for c in columns]))


def country_rows(countries: DataFrame) -> DataFrame:
    """One countries row per code (first by full row order)."""
    return first_row_per_key(countries, "country_code")


def series_rows(series: DataFrame) -> DataFrame:
    """One series row per code (first by full row order)."""
    return first_row_per_key(series, "series_code")


def country_codes(countries: DataFrame) -> DataFrame:
    """Codes of countries proper: codes with a row whose region is neither NULL nor empty
    (aggregates such as the world or income groups have none)."""
    return (countries.where(F.col("region").isNotNull() & (F.col("region") != ""))
            .select("country_code").distinct())


def country_regions(countries: DataFrame) -> DataFrame:
    """Region and income group of countries proper, from the first row of each code."""
    return (country_rows(countries)
            .where(F.col("region").isNotNull() & (F.col("region") != ""))
            .select("country_code", "region", "income_group"))


def enrich_indicators(fact: DataFrame, countries: DataFrame, series: DataFrame) -> DataFrame:
    """Add area attributes (by country code) and series attributes (by indicator code).

    The series come first: where they are too many to broadcast, the fact rows are shuffled and
    sorted for them, and should not carry the area's texts yet.
    """
    area = country_rows(countries).select("country_code", "shortname", "region", "income_group")
    ser = series_rows(series).select(F.col("series_code").alias("indicator_code"), "topic",
                                     F.col("indicator_name").alias("series_name"),
                                     "aggregation_method")
    return (fact.select("country_code", "indicator_code", "year", "value")
            .join(ser, "indicator_code", "left")
            .join(area, "country_code", "left")
            .select("country_code", "indicator_code", "year", "value", "shortname", "region",
                    "income_group", "topic", "series_name", "aggregation_method"))


def population_by_key(population: DataFrame) -> DataFrame:
    """Population per (country_code, year): the mean of the pair's non-NULL values."""
    return population.groupBy("country_code", "year").agg(F.avg("value").alias("population"))


def attach_population(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Add the population of the same area and year; NULL if none."""
    pop = population_by_key(population)
    return (fact.select("country_code", "indicator_code", "year", "value")
            .join(pop, ["country_code", "year"], "left")
            .select("country_code", "indicator_code", "year", "value", "population"))


def attach_climate(fact: DataFrame, yearly_climate: DataFrame) -> DataFrame:
    """Add the year's global climate figures. The yearly table has one row per calendar
    year, so its size is bounded and it is always broadcast."""
    climate = yearly_climate.select("year", "gcag", "gistemp", "sealevel_mm", "co2_ppm",
                                    "glacier_mass")
    return (fact.select("country_code", "indicator_code", "year", "value")
            .join(F.broadcast(climate), "year", "left")
            .select("country_code", "indicator_code", "year", "value", "gcag", "gistemp",
                    "sealevel_mm", "co2_ppm", "glacier_mass"))


def analysis_panel(fact: DataFrame, countries: DataFrame, series: DataFrame,
                   population: DataFrame, yearly_climate: DataFrame) -> DataFrame:
    """The full star join: area and series attributes, population and the year's climate.

    Broadcast joins keep the fact's partitioning, so a fact already partitioned for the
    write (see ``write_partitioned``) is joined inside the write's stage.
    """
    area = country_rows(countries).select("country_code", "shortname", "region", "income_group")
    ser = series_rows(series).select(F.col("series_code").alias("indicator_code"), "topic",
                                     F.col("indicator_name").alias("series_name"),
                                     "aggregation_method")
    pop = population_by_key(population)
    climate = yearly_climate.select("year", "gcag", "gistemp", "sealevel_mm", "co2_ppm",
                                    "glacier_mass")
    return (fact.select("country_code", "indicator_code", "year", "value")
            .join(ser, "indicator_code", "left")
            .join(area, "country_code", "left")
            .join(pop, ["country_code", "year"], "left")
            .join(F.broadcast(climate), "year", "left")
            .select("country_code", "indicator_code", "year", "value", "shortname", "region",
                    "income_group", "topic", "series_name", "aggregation_method", "population",
                    "gcag", "gistemp", "sealevel_mm", "co2_ppm", "glacier_mass"))


def orphan_keys(fact: DataFrame, countries: DataFrame, series: DataFrame,
                population: DataFrame) -> DataFrame:
    """Fact codes without a matching dimension row, with the number of fact rows carrying them.

    The fact is aggregated to one row per code first, so each anti-join sees small inputs.
    """
    by_country = fact.groupBy("country_code").agg(F.count(F.lit(1)).alias("fact_rows"))
    by_series = fact.groupBy("indicator_code").agg(F.count(F.lit(1)).alias("fact_rows"))
    by_pair = fact.groupBy("country_code", "year").agg(F.count(F.lit(1)).alias("fact_rows"))
    c = (by_country.join(countries.select("country_code").distinct(),
                         "country_code", "left_anti")
         .select(F.lit("country").alias("dimension"), F.col("country_code").alias("missing_key"),
                 "fact_rows"))
    s = (by_series.join(series.select(F.col("series_code")
                                                         .alias("indicator_code")).distinct(),
                        "indicator_code", "left_anti")
         .select(F.lit("series"), F.col("indicator_code"), "fact_rows"))
    p = (by_pair.join(population.select("country_code", "year").distinct(),
                      ["country_code", "year"], "left_anti")
         .select(F.lit("population"),
                 F.concat_ws("|", F.col("country_code"), F.col("year").cast("string")),
                 "fact_rows"))
    return c.union(s).union(p)
