"""Model jobs: country clusters and imputed indicator values.

The heavy steps (latest values, regional means, ratios) are distributed aggregates over the
fact. The models themselves work on tables bounded by the number of areas and a fixed
number of columns, and use Spark ML.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastar.operators.indicators import latest_values, yearly_points
from terrastar.operators.joins import country_regions
from terrastar.operators.projections import project_series
from terrastar.session import shared_dir
from terrastar.sources.raw import read_raw


def signed_log(c):
    """sign(v) * ln(1 + |v|): compresses indicators that span many orders of magnitude."""
    return F.signum(c) * F.log1p(F.abs(c))


def country_profiles(fact: DataFrame, countries: DataFrame, features: int) -> DataFrame:
    """Each country's standardised latest values of all indicators, added up in ``features`` columns.

    An indicator enters every column with a sign taken from its code's hash. Such a random
    projection roughly keeps the distances between countries, however many indicators there
    are. ``indicators_used`` counts those that the country reports.
    """
    latest = (latest_values(fact.join(country_regions(countries), "country_code", "left_semi"))
              .select("country_code", "indicator_code", signed_log(F.col("value")).alias("v"))
              .where(F.abs("v") < float("inf")))
    of_indicator = Window.partitionBy("indicator_code")
    spread = F.stddev_pop("v").over(of_indicator)
    z = latest.select("country_code", F.xxhash64("indicator_code").alias("hash"),
                      F.when(spread > 0, (F.col("v") - F.avg("v").over(of_indicator)) / spread).otherwise(0.0).alias("z"))
    signed = [F.sum(F.when(F.getbit("hash", F.lit(i)) == 1, F.col("z")).otherwise(-F.col("z"))) for i in range(features)]
    return z.groupBy("country_code").agg(F.count(F.lit(1)).cast("int").alias("indicators_used"),
                                         *[(c / features ** 0.5).alias(f"f{i}") for i, c in enumerate(signed)])


def cluster_country_profiles(spark: SparkSession, data_dir: str, k: int = 5,
                             features: int = 32, seed: int = 7) -> DataFrame:
    """Group countries into ``k`` clusters by their standardised latest indicator profiles.

    Every indicator counts; one that a country lacks counts as the average. The output has
    each country's region, income group, cluster, how many indicators it reports and its
    distance to the cluster centre.
    """
    return cluster_profiles(read_raw(spark, data_dir, "indicators_raw"),
                            read_raw(spark, data_dir, "countries_raw"), k, features, seed)


def cluster_profiles(fact: DataFrame, countries: DataFrame, k: int = 5, features: int = 32,
                     seed: int = 7) -> DataFrame:
    """K-means clusters of countries' standardised latest indicator profiles.

    The profiles, a row per country, are stored first: clustering goes over them many times.
    """
    shared_dir(fact.sparkSession)  # checkpoints go to the cluster's shared folder
    filled = country_profiles(fact, countries, features).checkpoint()
    cols = [f"f{i}" for i in range(features)]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    centres = model.clusterCenters()
    scored = model.transform(vec)
    centre_cols = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    values = F.array(*[F.col(c) for c in cols])
    centre = F.element_at(centre_cols, F.col("cluster") + 1)
    squares = F.zip_with(values, centre, lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))
    regions = country_regions(countries)
    return (scored.select("country_code", F.col("cluster").cast("int").alias("cluster"),
                          "indicators_used", distance.alias("distance"))
            .join(regions, "country_code", "left")
            .select("country_code", "region", "income_group", "cluster", "indicators_used",
                    "distance"))


def impute_missing_values(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Predict values for (area, indicator, year) cells an area did not report.

    Neighbouring areas are the countries of the same region. For each region, indicator and
    year the regional mean is known; each country's series has a typical ratio to the mean of
    its regional neighbours (the median over years, leaving the country itself out). A
    missing cell is predicted as the regional mean times that ratio, or the regional mean
    alone when no ratio is known. Candidates are the years its region reports an indicator
    the country reports in some other year, so the output per series is bounded by its years.

    All this looks at one indicator in one region, at most its countries times its years. So the
    yearly points are dealt out by these two once, and every step works where they then are.
    """
    regions = country_regions(countries).select("country_code", "region")
    area = ["indicator_code", "region"]
    pts = (yearly_points(fact.where(F.col("indicator_code").isNotNull()).join(regions, "country_code"), ["country_code", *area])
           .repartition(*area))
    of_year = Window.partitionBy(*area, "year")
    known = (pts.withColumn("_sum", F.sum("value").over(of_year)).withColumn("reporters", F.count(F.lit(1)).over(of_year))
             .withColumn("_first", F.min("country_code").over(of_year)))
    others = F.try_divide(F.col("_sum") - F.col("value"), (F.col("reporters") - 1).cast("double"))
    ratio = F.when(F.col("year").isNotNull(), F.try_divide(F.col("value"), others))
    series = known.groupBy(*area, "country_code").agg(
        F.percentile_approx(ratio, 0.5, 1000).alias("ratio"), F.collect_list("year").alias("reported"),
        # One country of each year tells the region's figures.
        F.collect_list(F.when(F.col("country_code") == F.col("_first"), F.struct("year", "_sum", "reporters"))).alias("_told"))
    cells = (series.groupBy(*area).agg(F.collect_list(F.struct("country_code", "ratio", "reported")).alias("_series"),
                                       F.flatten(F.collect_list("_told")).alias("_years"))
             .select("indicator_code", "_years", F.explode("_series").alias("_s")).select("indicator_code", "_years", "_s.*"))
    missing = F.filter("_years", lambda y: ~F.coalesce(F.array_contains(F.col("reported"), y["year"]), F.lit(False)))
    mean = F.col("_sum") / F.col("reporters")
    return (cells.select("country_code", "indicator_code", "ratio", F.explode(missing).alias("_y"))
            .select("country_code", "indicator_code", "ratio", "_y.*")
            .select("country_code", "indicator_code", F.col("year").cast("int").alias("year"),
                    F.when(F.col("ratio").isNotNull(), mean * F.col("ratio")).otherwise(mean)
                    .alias("predicted_value"),
                    F.when(F.col("ratio").isNotNull(), "regional_ratio")
                    .otherwise("regional_mean").alias("method"),
                    mean.alias("regional_mean"),
                    F.col("reporters").cast("int").alias("neighbours")))


def impute_missing_indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted indicator values for area-years that did not report them."""
    return impute_missing_values(read_raw(spark, data_dir, "indicators_raw"),
                                 read_raw(spark, data_dir, "countries_raw"))


def project_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area's indicators five years beyond their last report, with ranges and tested errors."""
    return project_series(read_raw(spark, data_dir, "indicators_raw"))
