"""Population jobs: change, growth, world totals against country sums, and exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastar.functions.numeric import percent_change
from terrastar.operators.joins import country_codes
from terrastar.operators.quality import distinct_values, preview
from terrastar.operators.series import change_over_span
from terrastar.sources.raw import read_raw


def _pop(spark, d):
    return read_raw(spark, d, "population_raw")


def _points(pop: DataFrame) -> DataFrame:
    """One value per (area, year): the mean of that year's non-NULL values."""
    return (pop.where(F.col("value").isNotNull())
            .groupBy("country_code", "year").agg(F.avg("value").alias("population")))


def population_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population change per area from its first to last year, in people and percent."""
    out = change_over_span(_pop(spark, data_dir), ["country_code"], "year", "value")
    return out.select("country_code", F.col("first_time").alias("first_year"),
                      F.col("last_time").alias("last_year"),
                      F.col("first_value").alias("first_population"),
                      F.col("last_value").alias("last_population"), "change",
                      "percent_change")


POPULATION_CHANGE_BY_AREA_SQL = """
WITH p AS (SELECT country_code, year, avg(value) AS v FROM population_raw
           WHERE value IS NOT NULL GROUP BY 1, 2),
f AS (SELECT country_code, min(year) AS first_year, max(year) AS last_year,
             arg_min(v, year) AS first_population, arg_max(v, year) AS last_population
      FROM p GROUP BY 1)
SELECT country_code, first_year, last_year, first_population, last_population,
       last_population - first_population AS change,
       CASE WHEN first_population = 0 THEN NULL
            ELSE 100 * (last_population / first_population - 1) END AS percent_change
FROM f
"""


def population_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year population growth per area, in percent (consecutive years only)."""
    pts = _points(_pop(spark, data_dir))
    w = Window.partitionBy("country_code").orderBy("year")
    prev = (pts.withColumn("_py", F.lag("year").over(w))
            .withColumn("previous", F.lag("population").over(w))
            .where(F.col("_py") == F.col("year") - 1))
    return prev.select("country_code", "year", "previous", "population",
                       percent_change("population", "previous").alias("growth_pct"))


POPULATION_GROWTH_RATE_SQL = """
WITH p AS (SELECT country_code, year, avg(value) AS v FROM population_raw
           WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT a.country_code, a.year, b.v AS previous, a.v AS population,
       CASE WHEN b.v = 0 THEN NULL ELSE 100 * (a.v / b.v - 1) END AS growth_pct
FROM p a JOIN p b ON a.country_code = b.country_code AND b.year = a.year - 1
"""


def population_world_vs_countries(spark: SparkSession, data_dir: str,
                                  world: str = "WLD") -> DataFrame:
    """Per year: the World total, the sum over countries proper, their number and the gap."""
    pop = _pop(spark, data_dir)
    countries = read_raw(spark, data_dir, "countries_raw")
    codes = country_codes(countries).withColumn("_c", F.lit(True))
    pts = (pop.groupBy("country_code", "year").agg(F.avg("value").alias("v"))
           .join(codes, "country_code", "left"))
    is_country = F.coalesce(F.col("_c"), F.lit(False))
    out = pts.groupBy("year").agg(
        F.max(F.when(F.col("country_code") == F.lit(world), F.col("v"))).alias("world"),
        F.sum(F.when(is_country, F.col("v"))).alias("countries_sum"),
        F.count(F.when(is_country, F.col("v"))).alias("countries"))
    return out.select("year", "world", "countries_sum", "countries",
                      (F.col("world") - F.col("countries_sum")).alias("gap"))


POPULATION_WORLD_VS_COUNTRIES_SQL = """
WITH codes AS (SELECT DISTINCT country_code FROM countries_raw
               WHERE region IS NOT NULL AND region <> ''),
p AS (SELECT country_code, year, avg(value) AS v FROM population_raw GROUP BY 1, 2),
y AS (SELECT year,
             max(CASE WHEN country_code = 'WLD' THEN v END) AS world,
             sum(CASE WHEN country_code IN (SELECT country_code FROM codes) THEN v END)
               AS countries_sum,
             count(CASE WHEN country_code IN (SELECT country_code FROM codes) THEN v END)
               AS countries
      FROM p GROUP BY year)
SELECT year, world, countries_sum, countries, world - countries_sum AS gap FROM y
"""


def distinct_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct area names of the population data (countries and aggregates)."""
    return distinct_values(_pop(spark, data_dir), "country_name")


DISTINCT_AREA_NAMES_SQL = "SELECT DISTINCT country_name FROM population_raw"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five population rows by code, year, value and name."""
    return preview(_pop(spark, data_dir), n,
                   ["country_code", "year", "value", "country_name"])


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY country_code NULLS FIRST, year NULLS FIRST,
                               value NULLS FIRST, country_name NULLS FIRST) AS INT) AS rank,
       country_name, country_code, year, value
FROM population_raw
ORDER BY country_code NULLS FIRST, year NULLS FIRST, value NULLS FIRST, country_name NULLS FIRST
LIMIT 5
"""
