"""Comparing countries with each other: standings, peer groups and regional aggregates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrastar.operators.indicators import fill_year_gaps, latest_values, yearly_points
from terrastar.operators.joins import population_by_key


def finite(df: DataFrame, column: str = "value") -> DataFrame:
    """Rows whose ``column`` is a number: neither NULL, NaN nor infinite."""
    return df.where(F.abs(F.col(column)) < F.lit(float("inf")))


def first_region(countries: DataFrame) -> DataFrame:
    """The region of each country proper; of several, the first by code point."""
    return (countries.where(F.col("region") != "").groupBy("country_code")
            .agg(F.min("region").alias("region")))


def standings(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Where each country stands among all that report an indicator, from 0 (lowest) to 1.

    A country's value is its latest one; countries with an equal value count half. An
    indicator that only one country reports gives no standing. Ranks don't depend on an
    indicator's unit, and no group is larger than the number of countries.
    """
    latest = latest_values(finite(fact)).join(first_region(countries), "country_code", "left_semi")
    all_of = Window.partitionBy("indicator_code")
    lower = F.rank().over(all_of.orderBy("value")) - 1
    equal = F.count(F.lit(1)).over(Window.partitionBy("indicator_code", "value")) - 1
    return (latest.select("indicator_code", "country_code", lower.alias("lower"), equal.alias("equal"),
                          (F.count(F.lit(1)).over(all_of) - 1).alias("others"))
            .where("others > 0")
            .select("indicator_code", "country_code",
                    ((F.col("lower") + F.col("equal") / 2) / F.col("others")).alias("standing")))


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch of indicators: each pair's summed difference and number of shared indicators."""
    for batch in batches:
        rows = pd.DataFrame({"indicator": np.repeat(np.arange(len(batch)), batch["reports"].map(len)),
                             "report": [r for reports in batch["reports"] for r in reports]})
        rows["country"] = [r["country_code"] for r in rows["report"]]
        rows["standing"] = [r["standing"] for r in rows["report"]]
        table = rows.pivot(index="indicator", columns="country", values="standing")
        codes, values = table.columns.to_numpy(), table.to_numpy()
        for i, code in enumerate(codes):
            apart = np.abs(values - values[:, i:i + 1])
            shared = np.count_nonzero(~np.isnan(apart), axis=0)
            out = pd.DataFrame({"country_code": code, "peer_code": codes,
                                "total": np.nansum(apart, axis=0), "shared": shared})
            yield out[(shared > 0) & (codes != code)]


def nearest_peers(fact: DataFrame, countries: DataFrame, peers: int = 5,
                  min_shared: int = 5) -> DataFrame:
    """The ``peers`` countries whose standings are closest to each country's own.

    The distance of two countries is the mean difference of their standings over the
    indicators both report; pairs that share fewer than ``min_shared`` are left out. Tasks add
    up pairs over many indicators before the shuffle, so that it carries one row per pair and
    batch, not one per pair and indicator.
    """
    reports = standings(fact, countries).groupBy("indicator_code").agg(
        F.collect_list(F.struct("country_code", "standing")).alias("reports"))
    pairs = (reports.select("reports")
             .mapInPandas(_pair_sums, "country_code string, peer_code string, total double, shared bigint")
             .groupBy("country_code", "peer_code")
             .agg((F.sum("total") / F.sum("shared")).alias("distance"),
                  F.sum("shared").alias("shared_indicators"))
             .where(F.col("shared_indicators") >= min_shared))
    nearest = Window.partitionBy("country_code").orderBy(F.round("distance", 9), "peer_code")
    return (pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= peers)
            .select("country_code", "peer_code", "rank", "distance", "shared_indicators"))


METHODS = ["sum", "gap-filled total", "median", "simple average", "unweighted average",
           "weighted average"]


def aggregate_by_method(fact: DataFrame, series: DataFrame, countries: DataFrame,
                        population: DataFrame) -> DataFrame:
    """Regional values of each indicator, combined the way its own metadata prescribes.

    Methods are those of ``METHODS``; indicators with another one are left out. A gap-filled
    total first fills a country's missing years between reported ones on a straight line. A
    weighted average leaves out countries without a positive population in that year.
    """
    method = F.lower(F.trim("aggregation_method"))
    methods = (series.select(F.col("series_code").alias("indicator_code"), method.alias("method"))
               .where(F.col("method").isin(METHODS))
               .groupBy("indicator_code").agg(F.min("method").alias("method")))
    regions = first_region(countries)
    used = finite(fact).join(methods, "indicator_code").join(regions, "country_code")
    keys = ["country_code", "indicator_code"]
    filled = F.col("method") == "gap-filled total"
    points = (yearly_points(used.where(~filled)).select(*keys, "year", "value")
              .unionByName(fill_year_gaps(used.where(filled)).select(*keys, "year", "value")))
    people = population_by_key(finite(population)).where("population > 0")
    weighted = F.col("method") == "weighted average"
    rows = (points.join(methods, "indicator_code").join(regions, "country_code")
            .join(people, ["country_code", "year"], "left")
            .where(~weighted | F.col("population").isNotNull()))
    value = (F.when(F.col("method").isin("sum", "gap-filled total"), F.col("_sum"))
             .when(F.col("method") == "median", F.col("_median"))
             .when(weighted, F.col("_weighted")).otherwise(F.col("_mean")))
    return (rows.groupBy("indicator_code", "region", "year", "method")
            .agg(F.count(F.lit(1)).alias("countries"), F.sum("value").alias("_sum"),
                 F.avg("value").alias("_mean"),
                 F.median(F.when(F.col("method") == "median", F.col("value"))).alias("_median"),
                 F.try_divide(F.sum(F.col("value") * F.col("population")), F.sum("population"))
                 .alias("_weighted"))
            .select("indicator_code", "region", "year", "method", "countries", value.alias("value")))
