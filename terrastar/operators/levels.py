"""Level breaks: the year in which a series jumps to another level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastar.operators.indicators import AREA_SERIES
from terrastar.operators.peers import finite


def level_breaks(fact: DataFrame, min_part: int = 5, tolerance: float = 1e-9) -> DataFrame:
    """Split each (area, indicator) series where two constant levels fit it best.

    Both parts have at least ``min_part`` reported years. ``explained`` is the share of the
    series' variance that the two levels account for; of splits within ``tolerance`` of the
    best, the earliest counts. Series that are shorter or constant give no row. Values are
    centred and scaled first, so that large levels cost no precision.
    """
    series = Window.partitionBy(*AREA_SERIES)
    earlier = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    yearly = finite(fact).groupBy(*AREA_SERIES, "year").agg(
        # The mean of equal values can differ from them in the last digit.
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value")).alias("value"))
    points = (yearly
              .select("*", F.count(F.lit(1)).over(series).alias("n"), F.avg("value").over(series).alias("mean"),
                      (F.max("value").over(series) - F.min("value").over(series)).alias("span"))
              .where((F.col("n") >= 2 * min_part) & (F.col("span") > 0))
              .withColumn("z", (F.col("value") - F.col("mean")) / F.col("span")))
    splits = (points.select("*", F.count(F.lit(1)).over(earlier).alias("n1"), F.sum("z").over(earlier).alias("s1"),
                            F.sum("z").over(series).alias("s"), F.sum(F.col("z") * F.col("z")).over(series).alias("squares"))
              .withColumn("n2", F.col("n") - F.col("n1")).withColumn("s2", F.col("s") - F.col("s1"))
              .where((F.col("n1") >= min_part) & (F.col("n2") >= min_part)))
    common = F.col("s") * F.col("s") / F.col("n")
    between = F.col("s1") * F.col("s1") / F.col("n1") + F.col("s2") * F.col("s2") / F.col("n2") - common
    scored = (splits.withColumn("explained", between / (F.col("squares") - common))
              .withColumn("best", F.max("explained").over(series))
              .where(F.col("explained") >= F.col("best") - tolerance))
    first = scored.groupBy(*AREA_SERIES).agg(
        F.min("year").alias("break_year"),
        *[F.min_by(c, "year").alias(c) for c in ("n", "mean", "span", "n1", "n2", "s1", "s2", "explained")])
    return first.select(*AREA_SERIES, F.col("n").cast("int").alias("years"), "break_year",
                        (F.col("mean") + F.col("span") * F.col("s1") / F.col("n1")).alias("mean_before"),
                        (F.col("mean") + F.col("span") * F.col("s2") / F.col("n2")).alias("mean_after"),
                        "explained")
