"""Idempotent micro-batch sinks.

Each micro-batch is written to its own folder named after the batch id, replacing any earlier
attempt of the same batch. Together with the query's checkpoint (which records the offsets of
every batch) a restart neither skips nor repeats rows: a replayed batch overwrites its own
folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches of a sink (empty with ``schema`` if none yet)."""
    return _read(spark, root, schema + ", batch_id long")


def read_batch(spark: SparkSession, root: str, batch_id: int, schema: str | StructType) -> DataFrame:
    """One batch of a sink, empty if it was not written."""
    return _read(spark, batch_path(root, batch_id), schema)


def _read(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_by_key(spark: SparkSession, root: str, schema: str, key: list[str]) -> DataFrame:
    """The current table of an update-mode sink: for each key, the row written by the
    newest batch that changed it. One aggregate over the written batches."""
    batches = read_batches(spark, root, schema)
    values = [c for c in batches.columns if c not in key and c != "batch_id"]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
    return (batches.groupBy(*key).agg(newest)
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]))
