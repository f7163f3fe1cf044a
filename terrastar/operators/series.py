"""Climate time series: chart tables, yearly roll-ups, spans, baselines and smoothing.

The climate tables are monthly or yearly records whose size is bounded by the calendar, so
windows over one series stay small. Roll-ups are plain aggregates; tables of different grain
are combined by union and group-by rather than outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastar.functions.numeric import safe_ratio
from terrastar.functions.stats import ols_columns
from terrastar.operators.transforms import temperature_dimension


def align_series(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join of two series on ``on``, where NULL keys match each other.

    Every pairing is kept, so a key repeated on both sides multiplies; reduce each side to
    one row per key first when that is not wanted.
    """
    l_key, r_key = f"_l_{on}", f"_r_{on}"
    lhs = left.withColumnRenamed(on, l_key)
    rhs = right.withColumnRenamed(on, r_key)
    joined = lhs.join(rhs, lhs[l_key].eqNullSafe(rhs[r_key]), "inner")
    others = [c for c in lhs.columns if c != l_key] + [c for c in rhs.columns if c != r_key]
    return joined.select(F.col(l_key).alias(on), *others)


def temperature_series(raw: DataFrame) -> DataFrame:
    """Both sources side by side: rows of exactly ``GCAG`` paired with rows of exactly
    ``GISTEMP`` on equal date (NULL dates pair with NULL dates); every pairing is kept."""
    gcag = raw.where(F.col("source") == "GCAG").select("date", F.col("mean").alias("gcag"))
    gistemp = raw.where(F.col("source") == "GISTEMP").select("date",
                                                             F.col("mean").alias("gistemp"))
    return align_series(gcag, gistemp, "date").orderBy("date")


def co2_series(raw: DataFrame) -> DataFrame:
    return (raw.select(F.col("date").cast("timestamp_ntz").alias("date"), "interpolated")
            .orderBy("date"))


def glacier_series(raw: DataFrame) -> DataFrame:
    return raw.select("year", "mean_cumulative_mass_balance").orderBy("year")


def sealevel_series(raw: DataFrame) -> DataFrame:
    return (raw.select(F.col("time").cast("timestamp_ntz").alias("date"),
                       F.col("gmsl").alias("global_mean_sea_level"))
            .orderBy("date"))


def world_population_series(raw: DataFrame, name: str = "World") -> DataFrame:
    """The existing world rows (exact name match); countries are never summed."""
    return (raw.where(F.col("country_name") == F.lit(name))
            .select("year", F.col("value").alias("population"))
            .orderBy("year"))


CLIMATE_SERIES = ("gcag", "gistemp", "sealevel_mm", "co2_ppm", "glacier_mass")


def climate_by_year(temperature: DataFrame, glacier: DataFrame, sealevel: DataFrame,
                    co2: DataFrame) -> DataFrame:
    """One row per calendar year seen in any climate table, with yearly means.

    Temperature uses the monthly two-source dimension; glacier uses the year's distinct
    non-NULL balances. ``months_*`` count distinct months that contributed a value; like the
    values, they are NULL for a year without data of that series.
    """
    tdim = temperature_dimension(temperature, strict=False)
    t = tdim.select(F.year("date").alias("year"), "gcag", "gistemp",
                    F.when(F.col("gcag").isNotNull() | F.col("gistemp").isNotNull(),
                           F.trunc("date", "month")).alias("_tm"))
    s = sealevel.select(F.year("time").alias("year"), F.col("gmsl").alias("_s"),
                        F.when(F.col("gmsl").isNotNull(), F.trunc("time", "month")).alias("_sm"))
    c = co2.select(F.year("date").alias("year"), F.col("interpolated").alias("_c"),
                   F.when(F.col("interpolated").isNotNull(), F.trunc("date", "month")).alias("_cm"))
    g = glacier.select("year", F.col("mean_cumulative_mass_balance").alias("_g")).distinct()
    parts = [t, s, c, g]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return (union.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.avg("gcag").alias("gcag"), F.avg("gistemp").alias("gistemp"),
        F.avg("_s").alias("sealevel_mm"), F.avg("_c").alias("co2_ppm"),
        F.avg("_g").alias("glacier_mass"),
        _months("_tm").alias("months_temperature"),
        _months("_sm").alias("months_sealevel"),
        _months("_cm").alias("months_co2"))
        .select(F.col("year").cast("int").alias("year"), *CLIMATE_SERIES,
                "months_temperature", "months_sealevel", "months_co2"))


def _months(c: str) -> Column:
    n = F.count_distinct(c)
    return F.when(n > 0, n).cast("int")


def unpivot_series(wide: DataFrame, ids: list[str], series: tuple[str, ...],
                   name: str = "series", value: str = "value") -> DataFrame:
    """Wide columns to ``(ids..., series, value)`` rows, NULL values dropped."""
    return (wide.unpivot(ids, list(series), name, value)
            .where(F.col(value).isNotNull()))


def change_over_span(points: DataFrame, by: list[str], time: str, value: str) -> DataFrame:
    """First and last observation per group and the change between them.

    NULL values are dropped; a time with several values counts once with their mean.
    Produces ``first_time, last_time, first_value, last_value, change, ratio,
    percent_change``.
    """
    pts = (points.where(F.col(value).isNotNull())
           .groupBy(*by, time).agg(F.avg(value).alias("_v")))
    return (pts.groupBy(*by).agg(
        F.min(time).alias("first_time"), F.max(time).alias("last_time"),
        F.min_by("_v", time).alias("first_value"), F.max_by("_v", time).alias("last_value"))
        .withColumn("change", F.col("last_value") - F.col("first_value"))
        .withColumn("ratio", safe_ratio("last_value", "first_value"))
        .withColumn("percent_change", F.lit(100.0) * (F.col("ratio") - F.lit(1.0))))


def _time_text(c: Column, yearly: bool) -> Column:
    return F.lpad(c.cast("string"), 4, "0") if yearly else F.date_format(c, "yyyy-MM-dd")


def climate_change_over_span(temperature: DataFrame, glacier: DataFrame, sealevel: DataFrame,
                             co2: DataFrame, population: DataFrame) -> DataFrame:
    """Headline changes of the global series from their first to their last observation."""
    temp = temperature_series(temperature)
    world = world_population_series(population)
    parts = [
        temp.select(F.lit("gcag").alias("series"), _time_text(F.col("date"), False).alias("t"),
                    F.col("gcag").alias("v")),
        temp.select(F.lit("gistemp"), _time_text(F.col("date"), False), F.col("gistemp")),
        glacier.select(F.lit("glacier"), _time_text(F.col("year"), True),
                       F.col("mean_cumulative_mass_balance")),
        sealevel.select(F.lit("sealevel"), _time_text(F.col("time"), False), F.col("gmsl")),
        co2.select(F.lit("co2"), _time_text(F.col("date"), False), F.col("interpolated")),
        world.select(F.lit("world_population"), _time_text(F.col("year"), True),
                     F.col("population")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.union(p)
    union = union.where(F.col("t").isNotNull())
    out = change_over_span(union, ["series"], "t", "v")
    return out.select("series", F.col("first_time"), F.col("last_time"), "first_value",
                      "last_value", "change", "ratio", "percent_change")


def linear_trend_by_span(yearly: DataFrame, series: tuple[str, ...] = CLIMATE_SERIES,
                         since: int = 1960) -> DataFrame:
    """Least-squares trend per decade of each yearly series, over all years and since ``since``."""
    long = unpivot_series(yearly, ["year"], series)
    spans = (long.withColumn("span", F.lit("all"))
             .unionByName(long.where(F.col("year") >= since)
                          .withColumn("span", F.lit(f"since_{since}"))))
    fit = spans.groupBy("series", "span").agg(*ols_columns("value", "year"))
    return (fit.where(F.col("n") >= 2)
            .select("series", "span", "n", (F.col("slope") * 10).alias("slope_per_decade"), "r2"))


def change_from_baseline(df: DataFrame, time: str, values: dict[str, str], start: int,
                         end: int) -> DataFrame:
    """Each value minus the mean of its non-NULL values in years ``start``..``end``.

    ``values`` maps input columns to output delta names. The baselines are one small
    aggregate; an empty base gives NULL deltas.
    """
    in_base = F.year(F.col(time)).between(start, end)
    base = df.agg(*[F.avg(F.when(in_base, F.col(c))).alias(c) for c in values]).first()
    return df.select("*", *[(F.col(c) - F.lit(base[c]).cast("double")).alias(out)
                            for c, out in values.items()])


def rolling_monthly_mean(df: DataFrame, by: str, date: str, value: str,
                         months: int = 12) -> DataFrame:
    """Trailing mean over the last ``months`` calendar months that have a value.

    One value per (group, month) first (the mean of the month's non-NULL values); the
    result is NULL until ``months`` months contribute.
    """
    monthly = (df.where(F.col(value).isNotNull())
               .groupBy(by, (F.year(date) * 12 + F.month(date)).alias("_m"))
               .agg(F.avg(value).alias("_v"), F.min(date).alias(date)))
    w = Window.partitionBy(by).orderBy("_m").rangeBetween(-(months - 1), 0)
    return (monthly
            .withColumn("months_used", F.count("_v").over(w).cast("int"))
            .withColumn("rolling_mean", F.when(F.col("months_used") >= months,
                                               F.avg("_v").over(w)))
            .select(by, date, "rolling_mean", "months_used"))


def seasonal_cycle(co2: DataFrame) -> DataFrame:
    """Per calendar month: rows and the mean, least and greatest departure from the trend."""
    dep = F.col("interpolated") - F.col("trend")
    return (co2.groupBy(F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("months"), F.avg(dep).alias("mean_departure"),
        F.min(dep).alias("min_departure"), F.max(dep).alias("max_departure")))


def monthly_gaps(series: DataFrame) -> DataFrame:
    """Missing, repeated and marked months of monthly series between their first and last month.

    ``series`` has ``series, date`` and a boolean ``marker`` (a row that marks its month as
    missing). The calendar of each series is generated from its first to its last month.
    """
    monthly = (series.where(F.col("date").isNotNull())
               .withColumn("month", F.trunc("date", "month"))
               .groupBy("series", "month")
               .agg(F.count(F.lit(1)).alias("rows"), F.max("marker").alias("marked")))
    calendar = (monthly.groupBy("series")
                .agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
                .select("series", F.explode(F.sequence("_a", "_b", F.expr("interval 1 month")))
                        .alias("month")))
    full = calendar.join(monthly, ["series", "month"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    issue = (F.when(rows == 0, "missing").when(rows > 1, "repeated")
             .when(F.col("marked"), "marker"))
    return (full.select("series", F.col("month").cast("date").alias("month"),
                        rows.alias("rows"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def decade_summary(yearly: DataFrame, series: tuple[str, ...] = CLIMATE_SERIES) -> DataFrame:
    """Per series and decade: years with a value, their mean, and the change of that mean
    from the series' previous decade with data."""
    long = unpivot_series(yearly, ["year"], series)
    per = (long.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
           .groupBy("series", "decade")
           .agg(F.count(F.lit(1)).cast("int").alias("years"),
                F.avg("value").alias("mean_value")))
    w = Window.partitionBy("series").orderBy("decade")
    return per.withColumn("change_from_previous",
                          F.col("mean_value") - F.lag("mean_value").over(w))
