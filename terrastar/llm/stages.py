"""Intermediate results of multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of 8 MB at most, unless the session asks for smaller ones.

    Spark's own limit is 64 MB, of which every running task holds several copies. The setting
    stays, as operators return frames that run later.
    """
    now = str(spark.conf.get(_BATCH, "64m")).lower().rstrip("b")
    size = int(now.rstrip("kmg")) << {"k": 10, "m": 20, "g": 30}.get(now[-1:], 0)
    if not 0 < size <= _BATCH_BYTES:
        spark.conf.set(_BATCH, str(_BATCH_BYTES))


def stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back: later steps don't depend on executors.

    The step's shuffle files are released as soon as it ends, so that a chain of steps needs the
    disk of its largest one and not of all together.
    """
    small_batches(spark)
    before = spark.conf.get(_RELEASE, "false")
    spark.conf.set(_RELEASE, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE, before)
    return spark.read.schema(rows.schema).parquet(path)
