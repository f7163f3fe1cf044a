"""Streaming jobs over arriving files.

``*_stream`` functions turn a streaming DataFrame into a streaming result; ``run_*``
functions start the query with a checkpoint and an idempotent sink, drain what is available
and stop, so that a scheduler can run them repeatedly (or keep them running with a
processing-time trigger). Stateful aggregations keep one row per key whose count is bounded
by the calendar (months, years x areas), so their state stays small; no watermark drops late
readings, which must still update old months and years. The aggregations run in update mode:
each micro-batch writes only the keys it changed, and readers take the newest row per key,
so the work per batch follows the batch, not the size of the state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.operators.contracts import add_ids_by_hash, cast_to_schema, rejection_reason
from terrastar.operators.tables import Warehouse
from terrastar.operators.transforms import TEMPERATURE_SOURCES, pivot_max
from terrastar.specs import PRODUCTION
from terrastar.streaming.sinks import latest_by_key, read_batch, read_batches, write_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and output (a shared folder)."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def arriving_files(spark: SparkSession, source: str, schema: T.StructType,
                   files_per_batch: int = 64) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream, at most ``files_per_batch`` files
    per micro-batch (a backlog is drained in several bounded batches)."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def _drain(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------------ temperature pivot
TEMPERATURE_PIVOT_SCHEMA = "date date, gcag double, gistemp double"


def temperature_pivot_stream(readings: DataFrame) -> DataFrame:
    """Largest non-NULL mean per month for each of the two sources, updated as readings come."""
    return pivot_max(readings, "date", "source", "mean", TEMPERATURE_SOURCES)


def run_temperature_pivot(spark: SparkSession, readings: DataFrame, paths: StreamPaths) -> DataFrame:
    """Drain the readings into the pivot and return the current monthly table."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, paths.output, batch_id)

    writer = (temperature_pivot_stream(readings).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(sink))
    _drain(writer)
    return latest_by_key(spark, paths.output, TEMPERATURE_PIVOT_SCHEMA, ["date"])


# ------------------------------------------------------------------ counts per year
COUNTS_STATE_SCHEMA = "year int, country_code string, rows bigint, valued_rows bigint"


def counts_by_year_area_stream(observations: DataFrame) -> DataFrame:
    """Running rows and valued rows per (year, area); the areas per year follow from it."""
    return observations.groupBy("year", "country_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("valued_rows"))


def counts_by_year(state: DataFrame) -> DataFrame:
    """Per year: all rows, rows with a value and the number of distinct areas."""
    return state.groupBy("year").agg(F.sum("rows").alias("rows"),
                                     F.sum("valued_rows").alias("valued_rows"),
                                     F.count(F.lit(1)).alias("areas"))


def run_counts_by_year(spark: SparkSession, observations: DataFrame,
                       paths: StreamPaths) -> DataFrame:
    """Drain the observations into the running counts and return the per-year table."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, paths.output, batch_id)

    writer = (counts_by_year_area_stream(observations).writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint).foreachBatch(sink))
    _drain(writer)
    return counts_by_year(latest_by_key(spark, paths.output, COUNTS_STATE_SCHEMA,
                                        ["year", "country_code"]))


# ------------------------------------------------------------------ stream into the fact
REJECTED_SCHEMA = ("country_name string, country_code string, indicator_name string, "
                   "indicator_code string, year int, value double, reason string")
BATCH_SCHEMA = "first_id bigint, rows bigint"


def ingest_fact_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, warehouse: Warehouse) -> None:
    """Append one micro-batch to the fact table (valid rows, with ids) and store the rejected rows.

    The batch's rows get their ids after the table's largest one and are stored beside it first.
    The table then takes the ids that it lacks. So a batch that runs again after a stop, even one
    that came part-way into the table, adds what is missing and nothing twice.
    """
    spec = PRODUCTION["indicators_fact"]
    recorded = read_batch(warehouse.spark, paths.ledger, batch_id, BATCH_SCHEMA).first()
    if recorded is None:
        reason = rejection_reason(spec)
        write_batch(batch.withColumn("reason", reason).where(F.col("reason").isNotNull()), paths.rejected, batch_id)
        good = (batch.where(reason.isNull())
                .select("indicator_code", "country_code", "year", F.bround("value", 0).cast("long").alias("value")))
        top = warehouse.max_value(spec.name, spec.identity)
        first = 0 if top is None else top + 1
        with_ids = add_ids_by_hash(good, spec.identity, spec.distribution_key, spec.buckets, first, spread=list(spec.sort_key))
        write_batch(cast_to_schema(with_ids, spec), paths.output, batch_id)
        rows = read_batch(warehouse.spark, paths.output, batch_id, spec.struct()).count()
        recorded = warehouse.spark.createDataFrame([(first, rows)], BATCH_SCHEMA)
        write_batch(recorded.coalesce(1), paths.ledger, batch_id)
        recorded = recorded.first()
    ids = F.col(spec.identity).between(recorded["first_id"], recorded["first_id"] + recorded["rows"] - 1)
    there = warehouse.table(spec.name).where(ids).select(spec.identity)
    missing = read_batch(warehouse.spark, paths.output, batch_id, spec.struct())
    held = there.count()
    if held < recorded["rows"]:
        warehouse.append(spec, missing.join(there, spec.identity, "left_anti") if held else missing, check=False)


def run_stream_to_fact(observations: DataFrame, paths: StreamPaths, warehouse: Warehouse) -> DataFrame:
    """Drain arriving observations into the warehouse's fact table; returns that table."""
    spec = PRODUCTION["indicators_fact"]
    warehouse.create(spec)
    writer = (observations.writeStream
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, bid: ingest_fact_batch(df, bid, paths, warehouse)))
    _drain(writer)
    return warehouse.table(spec.name)


def stream_rejected(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.rejected, REJECTED_SCHEMA).drop("batch_id")
