"""Streaming jobs over the raw tables: each table's files are read as an arriving stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastar.plans.pipeline import fresh_workspace
from terrastar.session import new_run_dir
from terrastar.sources.raw import read_raw
from terrastar.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The table's Parquet file or folder as an arriving stream.

    The path is given as a glob (``[.]`` matches the dot), which lets the file source watch a
    single file as well as a folder of parts.
    """
    schema = read_raw(spark, data_dir, table).schema
    return jobs.arriving_files(spark, f"{data_dir.rstrip('/')}/{table}[.]parquet", schema)


def stream_temperature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly two-source temperature table kept current from arriving readings.

    The job is run twice against the same checkpoint: the second run finds nothing new,
    so the result is neither lost nor double-counted across restarts.
    """
    paths = jobs.StreamPaths(new_run_dir(spark, "stream-temperature"))
    for _ in range(2):
        out = jobs.run_temperature_pivot(spark, _stream(spark, data_dir, "temperature_raw"), paths)
    return out


STREAM_TEMPERATURE_PIVOT_SQL = """
SELECT date, max(CASE WHEN source = 'GCAG' THEN mean END) AS gcag,
       max(CASE WHEN source = 'GISTEMP' THEN mean END) AS gistemp
FROM temperature_raw GROUP BY date
"""


def stream_indicator_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running observations, valued observations and reporting areas per year."""
    paths = jobs.StreamPaths(new_run_dir(spark, "stream-counts"))
    for _ in range(2):
        out = jobs.run_counts_by_year(spark, _stream(spark, data_dir, "indicators_raw"), paths)
    return out


STREAM_INDICATOR_COUNTS_BY_YEAR_SQL = """
SELECT year, count(*) AS rows, count(value) AS valued_rows,
       count(DISTINCT country_code) AS areas
FROM indicators_raw GROUP BY year
"""


def stream_indicators_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving indicator rows appended to the fact table with ids, exactly once across restarts."""
    ws = fresh_workspace(spark, "stream-fact")
    paths = jobs.StreamPaths(f"{ws.root}/stream")
    for _ in range(2):
        fact = jobs.run_stream_to_fact(_stream(spark, data_dir, "indicators_raw"), paths, ws.warehouse)
    return fact.withColumn("indicator_id", fact["indicator_id"].cast("bigint"))
