"""The indicators fact in versions: loads at the same time, partial releases, restores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastar.operators.contracts import bucket_of, rejection_reason
from terrastar.operators.versions import Layout, VersionedTables
from terrastar.specs import PRODUCTION

FACT, REFUSED, SUMMARY = "indicators_fact", "refused_rows", "regional_summary"
KEY = ["indicator_code", "country_code", "year"]
_KEYS = "indicator_code string, country_code string, year int"
FACT_LAYOUTS = {
    FACT: Layout(f"indicator_id int, {_KEYS}, value bigint"),
    REFUSED: Layout(f"delivery string, {_KEYS}, value double, copies bigint, reason string"),
}
RELEASE_LAYOUTS = {
    FACT: Layout(f"{_KEYS}, value double"),
    SUMMARY: Layout("indicator_code string, region string, year int, countries bigint, mean_value double"),
}


def _rows(tables: VersionedTables, state: dict) -> int:
    return sum(p["rows"] for p in tables.latest(state).get(FACT, []))


def load_fact(tables: VersionedTables, rows: DataFrame, replace: bool = False) -> int:
    """Make the next version of the fact, with ``rows`` appended or in place of all others.

    Values are rounded to whole numbers, halves to the even one; rows that break the fact's rules
    are left out. Ids are dense from 0 on. Returns the version's number.
    """
    good = (rows.filter(rejection_reason(PRODUCTION[FACT]).isNull())
            .select(*KEY, F.bround("value", 0).cast("bigint").alias("value")))

    def make(state: dict) -> dict:
        old = [] if replace else tables.latest(state).get(FACT, [])
        return tables.with_version(state, {FACT: old + tables.write(FACT, good, "indicator_id", sum(p["rows"] for p in old))})

    return tables.change(make)["next_version"] - 1


def stored_keys(tables: VersionedTables, parts: list[dict], rows: DataFrame) -> DataFrame:
    """The fact's keys in ``parts``, of the years (a short list) that ``rows`` have."""
    years = rows.select("year").distinct()
    return tables.read_parts(FACT, parts).select(*KEY).join(F.broadcast(years), "year", "left_semi")


def append_new_keys(tables: VersionedTables, rows: DataFrame, delivery: str) -> None:
    """Append a delivery so that each (indicator, country, year) enters the fact once.

    A stored key keeps its value; of the delivery's own rows the largest value counts. All other
    rows go to the table of refused rows with their reason. Any number of deliveries may be
    appended at the same time: each is checked against what the others stored before it enters,
    reading only files whose bucket and years it shares. Ids stay dense. Fact and refused rows
    enter together or, if the append fails, not at all.
    """
    spark, work = tables.spark, f"{tables.root}/appends/{uuid.uuid4().hex}"

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    # Dealt out by key once, the rows are counted and compared where they then are.
    counted = (rows.repartition(*KEY).groupBy(*KEY, F.col("value").cast("double").alias("value")).agg(F.count("*").alias("copies"))
               .withColumn("reason", rejection_reason(PRODUCTION[FACT])))
    best = F.row_number().over(Window.partitionBy("bad", *KEY).orderBy(F.desc("value"))) == 1
    judged = kept(counted.withColumn("bad", F.col("reason").isNotNull()).withColumn("enters", best & ~F.col("bad")), "judged")
    repeats = judged.filter("not enters or copies > 1").select(
        *KEY, "value", (F.col("copies") - F.col("enters").cast("int")).alias("copies"),
        F.coalesce("reason", F.lit("another row of the delivery has this key")).alias("reason"))
    entering = judged.filter("enters").select(*KEY, "value")
    fresh, compared, taken = entering, set(), []

    def make(state: dict) -> dict | None:
        nonlocal fresh, compared, taken
        old = tables.latest(state).get(FACT, [])
        if not compared <= {p["path"] for p in old}:  # replaced meanwhile
            fresh, compared, taken = entering, set(), []
        new = [p for p in old if p["path"] not in compared]
        if holding := tables.may_hold(FACT, new, fresh):
            step = uuid.uuid4().hex
            found = kept(fresh.join(stored_keys(tables, holding, fresh), KEY, "left_semi"), f"taken-{step}")
            taken, fresh = [*taken, found], kept(fresh.join(found.select(*KEY), KEY, "left_anti"), f"fresh-{step}")
        compared = {p["path"] for p in old}
        refused = repeats
        for part in taken:
            refused = refused.union(part.select("*", F.lit(1).cast("bigint"), F.lit("the key is already stored")))
        entered = fresh.withColumn("value", F.bround("value", 0).cast("bigint"))
        return tables.with_version(state, {
            FACT: old + tables.write(FACT, entered, "indicator_id", _rows(tables, state)),
            REFUSED: tables.latest(state).get(REFUSED, []) + tables.write(REFUSED, refused.withColumn("delivery", F.lit(delivery)))})

    tables.change(make)


def regions_of(countries: DataFrame) -> DataFrame:
    """Each country code's region: the first by code point, where it has any."""
    return countries.filter("region != ''").groupBy("country_code").agg(F.min("region").alias("region"))


def summarise_by_region(values: DataFrame, regions: DataFrame) -> DataFrame:
    """Per indicator, region and year: countries with a value, and the mean of their means."""
    numbers = values.filter(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    per_country = numbers.groupBy(*KEY).agg(F.avg("value").alias("value"))
    return (per_country.join(regions, "country_code").groupBy("indicator_code", "region", "year")
            .agg(F.count("*").alias("countries"), F.avg("value").alias("mean_value")))


def take_in_release(tables: VersionedTables, release: DataFrame, regions: DataFrame) -> None:
    """Put a release in place of all stored rows of its indicators, and update the regional summary.

    Only files that hold one of these indicators are written anew. Fact and summary change in
    one version. Taking in the same release again gives the same rows.
    """
    codes = release.select("indicator_code").distinct()
    bucket = bucket_of("indicator_code", tables.layouts[FACT].buckets)
    touched = {r[0] for r in codes.select(bucket).distinct().collect()}

    def swapped(state: dict, name: str, incoming: DataFrame) -> list[dict]:
        old = tables.latest(state).get(name, [])
        near = [p for p in old if p["bucket"] in touched]
        holding = set()
        if near:
            holding = {r[0] for r in tables.read_parts(name, near).select("indicator_code", F.col("_metadata.file_path").alias("path"))
                       .join(codes, "indicator_code", "left_semi").select("path").distinct().collect()}
        others = tables.read_parts(name, [p for p in old if p["path"] in holding]).join(codes, "indicator_code", "left_anti")
        return [p for p in old if p["path"] not in holding] + tables.write(name, others.unionByName(incoming))

    def make(state: dict) -> dict:
        values = release.select(*KEY, F.col("value").cast("double").alias("value"))
        return tables.with_version(state, {FACT: swapped(state, FACT, values),
                                           SUMMARY: swapped(state, SUMMARY, summarise_by_region(values, regions))})

    tables.change(make)


def open_fact(spark: SparkSession, root: str) -> VersionedTables:
    return VersionedTables(spark, root, FACT_LAYOUTS)
