"""Session and shared-folder helpers.

Jobs that materialise intermediate results (checkpoints, landed files, warehouse tables) put
them under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "terrastar", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Return a session configured for the warehouse jobs (UTC, adaptive execution, no UI).

    ``driver_memory`` matters in local mode, where the driver's heap is the executors' heap;
    it takes effect only when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a fresh temporary
    folder. A cluster session without it is an error: a machine-local folder would not survive
    the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="terrastar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/terrastar-runs/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str, location: str) -> str:
    """Create a fresh database whose managed tables live under ``location``."""
    safe = "".join(ch if ch.isalnum() else "_" for ch in label)
    name = f"ts_{safe}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


@contextmanager
def job_step(spark: SparkSession, description: str):
    """Label the Spark jobs started inside the block (shown in event logs and history)."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous)
