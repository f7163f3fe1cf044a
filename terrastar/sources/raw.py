"""Raw input tables, one Parquet file (or folder) per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("indicators_raw", "series_raw", "countries_raw", "population_raw",
              "temperature_raw", "glacier_raw", "sealevel_raw", "co2_raw", "datapackages")


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table lazily; filters and projections reach the Parquet scan."""
    return spark.read.parquet(raw_path(data_dir, name))

