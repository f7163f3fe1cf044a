"""Indicator analyses over the long-format fact (area, indicator, year, value).

Most analyses start from ``yearly_points``: one point per (area, indicator, year), the mean
of that year's non-NULL values. It is a partial-then-final aggregate, so repeated rows and hot
keys collapse inside each task before the shuffle, and every later step works on at most one
row per key and year. Windows then partition by (area, indicator) or (indicator, year),
whose sizes are bounded by the number of years or of areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastar.functions.numeric import nan_to_null, safe_ratio
from terrastar.functions.stats import ols_columns, pearson_columns
from terrastar.operators.joins import (attach_population, country_codes,
                                      country_regions, population_by_key)
from terrastar.operators.series import CLIMATE_SERIES

AREA_SERIES = ["country_code", "indicator_code"]


def yearly_points(fact: DataFrame, keys: list[str] | None = None, reduce: str = "avg",
                  count_as: str | None = None) -> DataFrame:
    """One point per (keys, year) from the non-NULL values: their mean (or max)."""
    keys = keys or AREA_SERIES
    agg = F.avg("value") if reduce == "avg" else F.max("value")
    aggs = [agg.alias("value")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return fact.where(F.col("value").isNotNull()).groupBy(*keys, "year").agg(*aggs)


def latest_values(fact: DataFrame) -> DataFrame:
    """The latest year with a value per (area, indicator), its mean value and report count."""
    pts = yearly_points(fact, count_as="reports")
    return (pts.groupBy(*AREA_SERIES)
            .agg(F.max("year").alias("year"), F.max_by("value", "year").alias("value"),
                 F.max_by("reports", "year").alias("reports")))


def change_by_area(fact: DataFrame) -> DataFrame:
    """First and last reported year per (area, indicator) and the change between them."""
    pts = yearly_points(fact)
    return (pts.groupBy(*AREA_SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"),
        F.max_by("value", "year").alias("last_value"),
        F.count(F.lit(1)).cast("int").alias("years"))
        .select(*AREA_SERIES, "first_year", "last_year", "first_value", "last_value",
                (F.col("last_value") - F.col("first_value")).alias("change"),
                safe_ratio("last_value", "first_value").alias("ratio"), "years"))


def year_over_year(fact: DataFrame) -> DataFrame:
    """Change of each point from the nearest earlier point of the same area and indicator."""
    pts = yearly_points(fact)
    w = Window.partitionBy(*AREA_SERIES).orderBy("year")
    prev = (pts.withColumn("previous_year", F.lag("year").over(w))
            .withColumn("previous_value", F.lag("value").over(w))
            .where(F.col("previous_year").isNotNull()))
    change = F.col("value") - F.col("previous_value")
    return prev.select(*AREA_SERIES, "year", "previous_year", "value", "previous_value",
                       change.alias("change"),
                       (F.lit(100.0) * safe_ratio(change, F.col("previous_value")))
                       .alias("pct_change"))


def linear_trend(fact: DataFrame) -> DataFrame:
    """Least-squares line value = intercept + slope * year per (area, indicator), n >= 2."""
    pts = yearly_points(fact)
    return (pts.groupBy(*AREA_SERIES).agg(*ols_columns("value", "year"))
            .where(F.col("n") >= 2)
            .select(*AREA_SERIES, "n", "slope", "intercept", "r2"))


def fill_year_gaps(fact: DataFrame) -> DataFrame:
    """Every year from each series' first to last point; gaps linearly interpolated.

    Each point emits itself and the missing years up to the next point, so the output per
    series is bounded by its span of years.
    """
    pts = yearly_points(fact)
    w = Window.partitionBy(*AREA_SERIES).orderBy("year")
    nxt = (pts.withColumn("_ny", F.lead("year").over(w))
           .withColumn("_nv", F.lead("value").over(w)))
    span_end = F.coalesce(F.col("_ny") - 1, F.col("year"))
    rows = nxt.select(*AREA_SERIES, F.col("year").alias("_y0"), F.col("value").alias("_v0"),
                      "_ny", "_nv", F.explode(F.sequence(F.col("year"), span_end)).alias("year"))
    frac = (F.col("year") - F.col("_y0")).cast("double") / (F.col("_ny") - F.col("_y0"))
    value = F.when(F.col("year") == F.col("_y0"), F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_nv") - F.col("_v0")) * frac)
    return rows.select(*AREA_SERIES, F.col("year").cast("int").alias("year"), value.alias("value"),
                       (F.col("year") != F.col("_y0")).alias("filled"))


def country_points(fact: DataFrame, countries: DataFrame, reduce: str,
                   with_region: bool = False) -> DataFrame:
    """Yearly points of countries proper (codes with a region)."""
    pts = yearly_points(fact, reduce=reduce)
    dim = country_regions(countries) if with_region else country_codes(countries)
    return pts.join(dim, "country_code", "inner")


def top_areas(fact: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest value per (indicator, year).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per group inside each task
    before the shuffle (a group limit), so the window never sees a whole hot group.
    """
    pts = country_points(fact, countries, "max")
    w = Window.partitionBy("indicator_code", "year").orderBy(F.col("value").desc(),
                                                            F.col("country_code").asc())
    return (pts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("indicator_code", "year", "rank", "country_code", "value"))


def rank_in_region(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank of each country within its region per (indicator, year); ties share a rank."""
    pts = country_points(fact, countries, "max", with_region=True)
    grp = Window.partitionBy("region", "indicator_code", "year")
    w = grp.orderBy(F.col("value").desc())
    return pts.select("country_code", "indicator_code", "year", "region", "value",
                      F.rank().over(w).cast("int").alias("rank"),
                      F.count(F.lit(1)).over(grp).cast("int").alias("countries"))


def share_of_world(fact: DataFrame, countries: DataFrame, world: str = "WLD") -> DataFrame:
    """Each country's value as a share of the world aggregate's value, same indicator and year."""
    pts = yearly_points(fact)
    ctry = pts.join(country_codes(countries),
                    "country_code", "inner")
    wld = (pts.where(F.col("country_code") == F.lit(world))
           .select("indicator_code", "year", F.col("value").alias("world_value")))
    return (ctry.join(wld, ["indicator_code", "year"], "inner")
            .select("country_code", "indicator_code", "year", "value", "world_value",
                    (F.lit(100.0) * safe_ratio("value", "world_value")).alias("share_pct")))


def by_region_income(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (indicator, region, income group, year) over countries proper: reporting areas,
    observations and the mean, least and greatest value. Aggregated per area first, so the
    distinct area count needs no separate pass."""
    area = country_regions(countries)
    per_area = (fact.where(F.col("value").isNotNull())
                .groupBy("indicator_code", "country_code", "year")
                .agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"),
                     F.min("value").alias("_lo"), F.max("value").alias("_hi"))
                .join(area, "country_code", "inner"))
    return (per_area.groupBy("indicator_code", "region", "income_group", "year").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("_n").alias("observations"),
        (F.sum("_s") / F.sum("_n")).alias("mean_value"),
        F.min("_lo").alias("min_value"), F.max("_hi").alias("max_value")))


def coverage(fact: DataFrame, area_count: int) -> DataFrame:
    """How well each indicator is reported over the possible (area, year) grid."""
    per_key = fact.groupBy("indicator_code", "country_code", "year").agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_key.groupBy("indicator_code").agg(
        F.sum("_n").alias("rows"), F.count_distinct("country_code").alias("areas"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("distinct_keys"))
        .withColumn("fill_ratio", safe_ratio(
            "distinct_keys",
            F.lit(area_count) * (F.col("last_year") - F.col("first_year") + 1)))
        .select("indicator_code", F.col("rows").cast("long"), "areas", "first_year",
                "last_year", "distinct_keys", "fill_ratio"))


def key_conflicts(fact: DataFrame) -> DataFrame:
    """Natural keys reported more than once: exact repeats versus conflicting values."""
    key = ["country_code", "indicator_code", "year"]
    per_value = fact.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_n"))
    out = (per_value.groupBy(*key).agg(
        F.sum("_n").alias("rows"), F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .where(F.col("rows") > 1))
    kind = F.when(F.col("distinct_values") <= 1, "repeat").otherwise("conflict")
    return out.select(*key, "rows", "distinct_values", kind.alias("kind"), "min_value",
                      "max_value")


def wide_panel(fact: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Chosen indicator codes pivoted into columns per (area, year), largest value per cell."""
    chosen = fact.where(F.col("indicator_code").isin(list(columns)))
    return (chosen.groupBy("country_code", "year").agg(*[
        F.max(F.when(F.col("indicator_code") == F.lit(code), F.col("value"))).alias(name)
        for code, name in columns.items()]))


def most_reported_codes(fact: DataFrame, k: int) -> list[str]:
    """The ``k`` indicator codes with the most rows (ties by code); a small top-k result."""
    top = (fact.groupBy("indicator_code").count()
           .orderBy(F.col("count").desc(), F.col("indicator_code").asc()).limit(k).collect())
    return [r["indicator_code"] for r in top]


def approx_distinct_areas(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per indicator: exact rows and HyperLogLog estimates of distinct areas and area-years
    (NULL values count as a value). Sketches merge across tasks in fixed memory."""
    return fact.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("country_code"), rsd).alias("areas_est"),
        F.approx_count_distinct(F.struct("country_code", "year"), rsd).alias("keys_est"))


def approx_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per indicator: count of values and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` returns actual values within ``1/accuracy`` of the exact rank.
    """
    v = nan_to_null("value")
    q = F.percentile_approx(v, [0.05, 0.5, 0.95], accuracy)
    return (fact.groupBy("indicator_code").agg(F.count(v).alias("n"), q.alias("_q"))
            .where(F.col("n") > 0)
            .select("indicator_code", "n", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def per_capita(fact: DataFrame, population: DataFrame) -> DataFrame:
    """Value divided by the area's population in the same year (NULL when either is missing
    or the population is zero)."""
    joined = attach_population(fact, population)
    return joined.withColumn("per_capita", safe_ratio("value", "population"))


def world_climate_correlation(fact: DataFrame, yearly_climate: DataFrame,
                              world: str = "WLD") -> DataFrame:
    """Pearson correlation of each indicator's yearly world value with each climate series."""
    wld = yearly_points(fact.where(F.col("country_code") == F.lit(world)), ["indicator_code"])
    climate = (yearly_climate.select("year", *CLIMATE_SERIES)
               .unpivot(["year"], list(CLIMATE_SERIES), "climate_series", "climate_value"))
    paired = wld.join(F.broadcast(climate), "year", "inner")
    return (paired.groupBy("indicator_code", "climate_series")
            .agg(*pearson_columns("value", "climate_value"))
            .where(F.col("n") > 0))


def volatility(fact: DataFrame) -> DataFrame:
    """Per (area, indicator): how erratic the series is, from its year-over-year changes.

    ``changes`` counts changes with a defined percentage; ``mean_abs_pct`` and
    ``stddev_pct`` (sample standard deviation, NULL below two changes) describe their size
    and spread; ``largest_abs_pct`` is the biggest single move.
    """
    yoy = year_over_year(fact).where(F.col("pct_change").isNotNull())
    pct = F.col("pct_change")
    return yoy.groupBy(*AREA_SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("changes"),
        F.avg(F.abs(pct)).alias("mean_abs_pct"),
        F.stddev_samp(pct).alias("stddev_pct"),
        F.max(F.abs(pct)).alias("largest_abs_pct"))


def population_weighted(fact: DataFrame, countries: DataFrame,
                        population: DataFrame) -> DataFrame:
    """Population-weighted mean of each indicator per region and year over countries proper.

    Each country contributes its yearly point weighted by its population of that year; a
    country without a positive population that year does not contribute.
    """
    pts = yearly_points(fact).join(country_regions(countries)
                                                      .select("country_code", "region"),
                                   "country_code", "inner")
    pop = population_by_key(population).where(F.col("population") > 0)
    weighted = pts.join(pop, ["country_code", "year"])
    return weighted.groupBy("indicator_code", "region", "year").agg(
        (F.sum(F.col("value") * F.col("population")) / F.sum("population"))
        .alias("weighted_mean"),
        F.count(F.lit(1)).alias("countries"),
        F.sum("population").alias("population_covered"))


def region_income_trend(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Least-squares trend per (region, income group, indicator) of the yearly mean over the
    group's countries, with the number of years fitted (at least two)."""
    pts = yearly_points(fact).join(country_regions(countries), "country_code")
    yearly = (pts.groupBy("region", "income_group", "indicator_code", "year")
              .agg(F.avg("value").alias("value")))
    return (yearly.groupBy("region", "income_group", "indicator_code")
            .agg(*ols_columns("value", "year"))
            .where(F.col("n") >= 2)
            .select("region", "income_group", "indicator_code", "n", "slope", "intercept", "r2"))


def outlier_flags(fact: DataFrame, k: float = 3.0, accuracy: int = 1000) -> DataFrame:
    """Yearly points far outside their indicator's spread: below ``q1 - k * IQR`` or above
    ``q3 + k * IQR``, with the quartiles estimated by a mergeable quantile sketch per
    indicator (so one very large indicator costs no more than a small one)."""
    v = nan_to_null("value")
    quartiles = (fact.where(v.isNotNull()).groupBy("indicator_code")
                 .agg(F.percentile_approx(v, [0.25, 0.75], accuracy).alias("_q")))
    spread = F.col("_q")[1] - F.col("_q")[0]
    fences = quartiles.select("indicator_code",
                              (F.col("_q")[0] - F.lit(k) * spread).alias("lower_bound"),
                              (F.col("_q")[1] + F.lit(k) * spread).alias("upper_bound"))
    pts = yearly_points(fact)
    flagged = pts.join(fences, "indicator_code")
    direction = (F.when(F.col("value") < F.col("lower_bound"), "low")
                 .when(F.col("value") > F.col("upper_bound"), "high"))
    return (flagged.withColumn("direction", direction)
            .where(F.col("direction").isNotNull())
            .select("country_code", "indicator_code", "year", "value", "lower_bound",
                    "upper_bound", "direction"))
