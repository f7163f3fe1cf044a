"""File jobs: landing, strict staging, schema inference, CSV round trips and package listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastar.operators.landing import csv_write, parse_staging, select_staging
from terrastar.plans.pipeline import fresh_workspace
from terrastar.session import new_run_dir
from terrastar.sources.csv import csv_strict, csv_text, infer_schema_report
from terrastar.sources.packages import list_package_resources as _list_resources
from terrastar.sources.raw import read_raw
from terrastar.specs import STAGING


def land_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered indicator rows in the lake as CSV (twice: the second landing
    replaces the first) and read the landing back as text."""
    raw = read_raw(spark, data_dir, "indicators_raw")
    dest = f"{new_run_dir(spark, 'land')}/lake/indicators"
    csv_write(raw, dest, packed=True)
    csv_write(raw, dest, packed=True)
    return csv_text(spark, dest)


def stage_indicators_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the indicator rows, then stage the landing twice into an empty staging table,
    which appends: every row appears twice. Any malformed line fails the whole file."""
    ws = fresh_workspace(spark, "stage")
    spec = STAGING["indicators_staging"]
    dest = ws.lake_path("indicators")
    csv_write(read_raw(spark, data_dir, "indicators_raw"), dest, packed=True)
    for _ in range(2):
        ws.warehouse.append(spec, select_staging(parse_staging(spark, dest, spec), spec),
                            check=False)
    return ws.warehouse.table(spec.name)


STAGE_INDICATORS_CSV_SQL = """
SELECT * FROM indicators_raw UNION ALL SELECT * FROM indicators_raw
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the indicator rows and infer each column's type from every field of the file."""
    dest = f"{new_run_dir(spark, 'infer')}/lake/indicators"
    csv_write(read_raw(spark, data_dir, "indicators_raw"), dest, packed=True)
    return infer_schema_report(spark, dest)


INFER_CSV_SCHEMA_SQL = """
SELECT * FROM (VALUES (0, 'country_name', 'string'), (1, 'country_code', 'string'),
                      (2, 'indicator_name', 'string'), (3, 'indicator_code', 'string'),
                      (4, 'year', 'int'), (5, 'value', 'double'))
  AS t(position, column_name, inferred_type)
"""


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series table as CSV (twice, replacing) and read it back with its own types."""
    raw = read_raw(spark, data_dir, "series_raw")
    dest = f"{new_run_dir(spark, 'roundtrip')}/series"
    csv_write(raw, dest, packed=True)
    csv_write(raw, dest, packed=True)
    back = csv_strict(spark, dest, raw.schema)
    return back.select("series_code", "topic", "indicator_name", "long_definition",
                       "base_period", "other_notes", "license_type")


CSV_ROUND_TRIP_SQL = """
SELECT series_code, topic, indicator_name, long_definition, base_period, other_notes,
       license_type
FROM series_raw
"""


def list_package_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resources of every data-package descriptor, in descriptor order.

    Descriptors that are not valid JSON are stored, by package and version, in a folder of the run.
    """
    return list_with_rejected(read_raw(spark, data_dir, "datapackages"), f"{new_run_dir(spark, 'packages')}/rejected")


def list_with_rejected(descriptors: DataFrame, rejected: str) -> DataFrame:
    """List all resources; store the descriptors that are not valid JSON under ``rejected``."""
    listing = _list_resources(descriptors)
    listing.rejected.write.mode("overwrite").parquet(rejected)
    return listing.resources


LIST_PACKAGE_RESOURCES_SQL = """
WITH d AS (SELECT DISTINCT package_name, version, descriptor FROM datapackages
           WHERE json_valid(descriptor)),
r AS (SELECT package_name, version,
             json_extract(descriptor, '$.resources') AS res FROM d
      WHERE json_type(descriptor, '$.resources') = 'ARRAY'),
e AS (SELECT package_name, version, unnest(generate_series(0, CAST(json_array_length(res) AS BIGINT) - 1)) AS i,
             res FROM r WHERE json_array_length(res) > 0)
SELECT package_name, version, CAST(i AS INT) AS position,
       json_extract_string(res, '$[' || i || '].name') AS resource_name,
       json_extract_string(res, '$[' || i || '].format') AS format,
       json_extract_string(res, '$[' || i || '].path') AS path,
       CAST(json_array_length(json_extract(res, '$[' || i || '].schema.fields')) AS INT)
         AS field_count
FROM e
"""
