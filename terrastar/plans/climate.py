"""Climate jobs: the tables behind the charts and the global findings.

Each job reads the raw climate tables from a data folder. The ``*_SQL`` constants state the
same results in plain SQL over the raw tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastar.operators import series as S
from terrastar.operators.transforms import temperature_dimension
from terrastar.sources.raw import read_raw


def _raw(spark, d, name):
    return read_raw(spark, d, name)


# ---------------------------------------------------------------- chart tables
def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly GCAG and GISTEMP anomalies side by side, paired on date."""
    return S.temperature_series(_raw(spark, data_dir, "temperature_raw"))


TEMPERATURE_SERIES_SQL = """
SELECT a.date, a.mean AS gcag, b.mean AS gistemp
FROM (SELECT date, mean FROM temperature_raw WHERE source = 'GCAG') a
JOIN (SELECT date, mean FROM temperature_raw WHERE source = 'GISTEMP') b
  ON a.date IS NOT DISTINCT FROM b.date
"""


def co2_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly CO2: timestamp and interpolated concentration."""
    return S.co2_series(_raw(spark, data_dir, "co2_raw"))


CO2_SERIES_SQL = "SELECT CAST(date AS TIMESTAMP) AS date, interpolated FROM co2_raw"


def glacier_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly glacier mass balance, every row kept."""
    return S.glacier_series(_raw(spark, data_dir, "glacier_raw"))


GLACIER_SERIES_SQL = "SELECT year, mean_cumulative_mass_balance FROM glacier_raw"


def sealevel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly global mean sea level with its fraction."""
    return S.sealevel_series(_raw(spark, data_dir, "sealevel_raw"))


SEALEVEL_SERIES_SQL = """
SELECT CAST(time AS TIMESTAMP) AS date, gmsl AS global_mean_sea_level FROM sealevel_raw
"""


def world_population_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly world population from the existing World rows."""
    return S.world_population_series(_raw(spark, data_dir, "population_raw"))


WORLD_POPULATION_SERIES_SQL = """
SELECT year, value AS population FROM population_raw WHERE country_name = 'World'
"""


# ---------------------------------------------------------------- yearly roll-up
def climate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per year with the yearly means of every global climate series."""
    return S.climate_by_year(_raw(spark, data_dir, "temperature_raw"),
                             _raw(spark, data_dir, "glacier_raw"),
                             _raw(spark, data_dir, "sealevel_raw"),
                             _raw(spark, data_dir, "co2_raw"))


CLIMATE_BY_YEAR_CTE = """
tdim AS (
  SELECT date,
         max(CASE WHEN source = 'GCAG' THEN mean END) AS gcag,
         max(CASE WHEN source = 'GISTEMP' THEN mean END) AS gistemp
  FROM temperature_raw GROUP BY date),
t AS (
  SELECT CAST(year(date) AS INT) AS year, avg(gcag) AS gcag, avg(gistemp) AS gistemp,
         count(DISTINCT CASE WHEN gcag IS NOT NULL OR gistemp IS NOT NULL
                             THEN date_trunc('month', date) END) AS mt
  FROM tdim WHERE date IS NOT NULL GROUP BY 1),
s AS (
  SELECT CAST(year(time) AS INT) AS year, avg(gmsl) AS sealevel_mm,
         count(DISTINCT CASE WHEN gmsl IS NOT NULL THEN date_trunc('month', time) END) AS ms
  FROM sealevel_raw WHERE time IS NOT NULL GROUP BY 1),
c AS (
  SELECT CAST(year(date) AS INT) AS year, avg(interpolated) AS co2_ppm,
         count(DISTINCT CASE WHEN interpolated IS NOT NULL
                             THEN date_trunc('month', date) END) AS mc
  FROM co2_raw WHERE date IS NOT NULL GROUP BY 1),
g AS (
  SELECT year, avg(b) AS glacier_mass FROM (
    SELECT DISTINCT year, mean_cumulative_mass_balance AS b FROM glacier_raw
    WHERE mean_cumulative_mass_balance IS NOT NULL AND year IS NOT NULL) GROUP BY year),
years AS (SELECT year FROM t UNION SELECT year FROM s UNION SELECT year FROM c
          UNION SELECT year FROM g),
climate AS (
  SELECT y.year, t.gcag, t.gistemp, s.sealevel_mm, c.co2_ppm, g.glacier_mass,
         CAST(nullif(t.mt, 0) AS INT) AS months_temperature,
         CAST(nullif(s.ms, 0) AS INT) AS months_sealevel,
         CAST(nullif(c.mc, 0) AS INT) AS months_co2
  FROM years y LEFT JOIN t USING (year) LEFT JOIN s USING (year)
       LEFT JOIN c USING (year) LEFT JOIN g USING (year))
"""

CLIMATE_BY_YEAR_SQL = "WITH " + CLIMATE_BY_YEAR_CTE + " SELECT * FROM climate"


# ---------------------------------------------------------------- findings
def climate_change_over_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-to-last change of each global series: difference, ratio and percent."""
    return S.climate_change_over_span(_raw(spark, data_dir, "temperature_raw"),
                                      _raw(spark, data_dir, "glacier_raw"),
                                      _raw(spark, data_dir, "sealevel_raw"),
                                      _raw(spark, data_dir, "co2_raw"),
                                      _raw(spark, data_dir, "population_raw"))


CLIMATE_CHANGE_OVER_SPAN_SQL = """
WITH temp AS (
  SELECT a.date, a.mean AS gcag, b.mean AS gistemp
  FROM (SELECT date, mean FROM temperature_raw WHERE source = 'GCAG') a
  JOIN (SELECT date, mean FROM temperature_raw WHERE source = 'GISTEMP') b
    ON a.date IS NOT DISTINCT FROM b.date),
u AS (
  SELECT 'gcag' AS series, strftime(date, '%Y-%m-%d') AS t, gcag AS v FROM temp
  UNION ALL SELECT 'gistemp', strftime(date, '%Y-%m-%d'), gistemp FROM temp
  UNION ALL SELECT 'glacier', lpad(CAST(year AS VARCHAR), 4, '0'), mean_cumulative_mass_balance
            FROM glacier_raw
  UNION ALL SELECT 'sealevel', strftime(time, '%Y-%m-%d'), gmsl FROM sealevel_raw
  UNION ALL SELECT 'co2', strftime(date, '%Y-%m-%d'), interpolated FROM co2_raw
  UNION ALL SELECT 'world_population', lpad(CAST(year AS VARCHAR), 4, '0'), value
            FROM population_raw WHERE country_name = 'World'),
p AS (SELECT series, t, avg(v) AS v FROM u WHERE v IS NOT NULL AND t IS NOT NULL
      GROUP BY series, t),
f AS (SELECT series, min(t) AS first_time, max(t) AS last_time,
             arg_min(v, t) AS first_value, arg_max(v, t) AS last_value FROM p GROUP BY series)
SELECT series, first_time, last_time, first_value, last_value,
       last_value - first_value AS change,
       CASE WHEN first_value = 0 THEN NULL ELSE last_value / first_value END AS ratio,
       100 * (CASE WHEN first_value = 0 THEN NULL ELSE last_value / first_value END - 1)
         AS percent_change
FROM f
"""


def climate_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend per decade of each yearly climate series, all years and since 1960."""
    return S.linear_trend_by_span(climate_by_year(spark, data_dir))


CLIMATE_LINEAR_TREND_SQL = "WITH " + CLIMATE_BY_YEAR_CTE + """,
long AS (
  SELECT year, 'gcag' AS series, gcag AS value FROM climate
  UNION ALL SELECT year, 'gistemp', gistemp FROM climate
  UNION ALL SELECT year, 'sealevel_mm', sealevel_mm FROM climate
  UNION ALL SELECT year, 'co2_ppm', co2_ppm FROM climate
  UNION ALL SELECT year, 'glacier_mass', glacier_mass FROM climate),
spans AS (
  SELECT series, 'all' AS span, year, value FROM long WHERE value IS NOT NULL
  UNION ALL SELECT series, 'since_1960', year, value FROM long
            WHERE value IS NOT NULL AND year >= 1960)
SELECT series, span, CAST(count(*) AS INT) AS n, 10 * regr_slope(value, year) AS slope_per_decade,
       CASE WHEN var_pop(value) > 0 THEN regr_r2(value, year) END AS r2
FROM spans GROUP BY series, span HAVING count(*) >= 2
"""


def temperature_vs_baseline(spark: SparkSession, data_dir: str, start: int = 1951,
                            end: int = 1980) -> DataFrame:
    """Each month's anomaly of both sources relative to their mean over the base years."""
    tdim = temperature_dimension(_raw(spark, data_dir, "temperature_raw"), strict=False)
    out = S.change_from_baseline(tdim, "date", {"gcag": "gcag_delta", "gistemp": "gistemp_delta"},
                                 start, end)
    return out.select("date", "gcag_delta", "gistemp_delta")


TEMPERATURE_VS_BASELINE_SQL = """
WITH tdim AS (
  SELECT date,
         max(CASE WHEN source = 'GCAG' THEN mean END) AS gcag,
         max(CASE WHEN source = 'GISTEMP' THEN mean END) AS gistemp
  FROM temperature_raw GROUP BY date),
b AS (SELECT avg(CASE WHEN year(date) BETWEEN 1951 AND 1980 THEN gcag END) AS bg,
             avg(CASE WHEN year(date) BETWEEN 1951 AND 1980 THEN gistemp END) AS bi FROM tdim)
SELECT date, gcag - bg AS gcag_delta, gistemp - bi AS gistemp_delta FROM tdim, b
"""


def sealevel_vs_baseline(spark: SparkSession, data_dir: str, start: int = 1985,
                         end: int = 1985) -> DataFrame:
    """Monthly sea level relative to its mean over the base years."""
    raw = _raw(spark, data_dir, "sealevel_raw")
    out = S.change_from_baseline(raw, "time", {"gmsl": "delta"}, start, end)
    return out.select(F.col("time").alias("date"), "gmsl", "delta")


SEALEVEL_VS_BASELINE_SQL = """
WITH b AS (SELECT avg(CASE WHEN year(time) BETWEEN 1985 AND 1985 THEN gmsl END) AS base
           FROM sealevel_raw)
SELECT time AS date, gmsl, gmsl - base AS delta FROM sealevel_raw, b
"""


def rolling_mean_temperature(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Twelve-month trailing mean of each temperature source."""
    raw = _raw(spark, data_dir, "temperature_raw").where(F.col("source").isin("GCAG", "GISTEMP"))
    return S.rolling_monthly_mean(raw, "source", "date", "mean", months)


ROLLING_MEAN_TEMPERATURE_SQL = """
WITH m AS (
  SELECT source, date, avg(mean) AS v, year(date) * 12 + month(date) AS mi
  FROM temperature_raw
  WHERE source IN ('GCAG', 'GISTEMP') AND mean IS NOT NULL
  GROUP BY source, date)
SELECT a.source, a.date,
       CASE WHEN count(b.v) >= 12 THEN avg(b.v) END AS rolling_mean,
       CAST(count(b.v) AS INT) AS months_used
FROM m a JOIN m b ON a.source = b.source AND b.mi BETWEEN a.mi - 11 AND a.mi
GROUP BY a.source, a.date
"""


def co2_seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The average seasonal CO2 cycle: departure of the interpolated value from the trend."""
    return S.seasonal_cycle(_raw(spark, data_dir, "co2_raw"))


CO2_SEASONAL_CYCLE_SQL = """
SELECT CAST(month(date) AS INT) AS month, count(*) AS months,
       avg(interpolated - trend) AS mean_departure,
       min(interpolated - trend) AS min_departure, max(interpolated - trend) AS max_departure
FROM co2_raw GROUP BY 1
"""


def monthly_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and marker months in the monthly climate series."""
    temp = _raw(spark, data_dir, "temperature_raw")
    sea = _raw(spark, data_dir, "sealevel_raw")
    co2 = _raw(spark, data_dir, "co2_raw")
    parts = [
        temp.where(F.col("source") == "GCAG").select(F.lit("GCAG").alias("series"), "date",
                                                     F.lit(False).alias("marker")),
        temp.where(F.col("source") == "GISTEMP").select(F.lit("GISTEMP"), "date", F.lit(False)),
        sea.select(F.lit("sealevel"), F.col("time"), F.lit(False)),
        co2.select(F.lit("co2"), "date", F.coalesce(F.col("average") == -99.99, F.lit(False))),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.union(p)
    return S.monthly_gaps(union)


MONTHLY_SERIES_GAPS_SQL = """
WITH u AS (
  SELECT 'GCAG' AS series, date, false AS marker FROM temperature_raw WHERE source = 'GCAG'
  UNION ALL SELECT 'GISTEMP', date, false FROM temperature_raw WHERE source = 'GISTEMP'
  UNION ALL SELECT 'sealevel', time, false FROM sealevel_raw
  UNION ALL SELECT 'co2', date, coalesce(average = -99.99, false) FROM co2_raw),
m AS (SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows,
             bool_or(marker) AS marked
      FROM u WHERE date IS NOT NULL GROUP BY 1, 2),
cal AS (SELECT series, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))
                            AS DATE) AS month FROM m GROUP BY series),
f AS (SELECT cal.series, cal.month, coalesce(m.rows, 0) AS rows, m.marked
      FROM cal LEFT JOIN m USING (series, month))
SELECT series, month, CAST(rows AS BIGINT) AS rows,
       CASE WHEN rows = 0 THEN 'missing' WHEN rows > 1 THEN 'repeated'
            WHEN marked THEN 'marker' END AS issue
FROM f WHERE rows <> 1 OR marked
"""


def climate_decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decade means of every yearly climate series and their change from decade to decade."""
    return S.decade_summary(climate_by_year(spark, data_dir))


CLIMATE_DECADE_SUMMARY_SQL = "WITH " + CLIMATE_BY_YEAR_CTE + """,
long AS (
  SELECT year, 'gcag' AS series, gcag AS value FROM climate
  UNION ALL SELECT year, 'gistemp', gistemp FROM climate
  UNION ALL SELECT year, 'sealevel_mm', sealevel_mm FROM climate
  UNION ALL SELECT year, 'co2_ppm', co2_ppm FROM climate
  UNION ALL SELECT year, 'glacier_mass', glacier_mass FROM climate),
per AS (SELECT series, CAST(floor(year / 10) * 10 AS INT) AS decade,
               CAST(count(*) AS INT) AS years, avg(value) AS mean_value
        FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT series, decade, years, mean_value,
       mean_value - lag(mean_value) OVER (PARTITION BY series ORDER BY decade)
         AS change_from_previous
FROM per
"""


# ---------------------------------------------------------------- models
def _ols_solve(stats: dict, names: list[str]) -> tuple[np.ndarray, float, int]:
    """Solve the normal equations from aggregated cross products; returns (beta, r2, n)."""
    k = len(names)
    n = int(stats["n"])
    xtx = np.array([[stats[f"x{i}x{j}"] for j in range(k)] for i in range(k)], dtype=float)
    xty = np.array([stats[f"x{i}y"] for i in range(k)], dtype=float)
    beta = np.linalg.solve(xtx, xty)
    yty, ysum = float(stats["yy"]), float(stats["y"])
    sse = yty - 2 * beta @ xty + beta @ xtx @ beta
    sst = yty - ysum * ysum / n
    r2 = float(1 - sse / sst) if sst > 0 else float("nan")
    return beta, r2, n


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[np.ndarray, float, int]:
    """Ordinary least squares with an intercept, from one distributed aggregate of sums of
    cross products (the design matrix never leaves the executors)."""
    cols = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    yv = F.col(y).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(yv * yv).alias("yy"), F.sum(yv).alias("y")]
    for i, ci in enumerate(cols):
        aggs.append(F.sum(ci * yv).alias(f"x{i}y"))
        for j, cj in enumerate(cols):
            aggs.append(F.sum(ci * cj).alias(f"x{i}x{j}"))
    stats = df.agg(*aggs).first().asDict()
    return _ols_solve(stats, ["intercept"] + xs)


def regress_sealevel_on_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sea level as a linear function of temperature anomaly and CO2 concentration."""
    yearly = climate_by_year(spark, data_dir).where(
        F.col("sealevel_mm").isNotNull() & F.col("gcag").isNotNull() & F.col("co2_ppm").isNotNull())
    beta, r2, n = least_squares(yearly, "sealevel_mm", ["gcag", "co2_ppm"])
    rows = [(t, float(b), n, r2) for t, b in zip(["intercept", "gcag", "co2_ppm"], beta)]
    return spark.createDataFrame(rows, "term string, coefficient double, n int, r2 double")


def forecast_co2_trend(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Monthly CO2 forecast for the next ``years`` years.

    The seasonally adjusted trend is fitted as a quadratic in time (decimal years), and the
    average seasonal departure of each calendar month is added back. Both fits are
    aggregates over the measured series.
    """
    co2 = _raw(spark, data_dir, "co2_raw").where(
        F.col("trend").isNotNull() & F.col("decimal_date").isNotNull())
    t0 = 2000.0
    fit_input = co2.select(F.col("trend"), (F.col("decimal_date") - t0).alias("t"),
                           ((F.col("decimal_date") - t0) ** 2).alias("t2"))
    beta, r2, n = least_squares(fit_input, "trend", ["t", "t2"])
    seasonal = S.seasonal_cycle(co2).select("month", "mean_departure")
    last = co2.agg(F.max("date")).first()[0]
    months = (spark.range(1, years * 12 + 1)
              .select(F.add_months(F.lit(last), F.col("id").cast("int")).alias("date")))
    t = F.year("date") + (F.month("date") - F.lit(0.5)) / 12.0 - t0
    trend = F.lit(float(beta[0])) + F.lit(float(beta[1])) * t + F.lit(float(beta[2])) * t * t
    return (months.withColumn("month", F.month("date"))
            .join(F.broadcast(seasonal), "month", "left")
            .select("date", trend.alias("forecast_trend"),
                    (trend + F.coalesce(F.col("mean_departure"), F.lit(0.0)))
                    .alias("forecast_interpolated"),
                    F.lit(r2).alias("trend_fit_r2"))
            .orderBy("date"))
