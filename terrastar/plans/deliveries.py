"""Delivered files with mistakes in them: load what is sound, and say where the rest is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastar.plans.pipeline import Workspace
from terrastar.sources.records import (RECORD_OPTIONS, csv_records, header_fields, malformed_records, parse_records,
                                       well_formed_records)
from terrastar.specs import TableSpec


def stage_sound_records(ws: Workspace, path: str, spec: TableSpec, rejected: str) -> DataFrame:
    """Append a delivery's well-formed records to a staging table, and report the others.

    Fields bind to the table's columns by position. Malformed records are stored under ``rejected``
    as received, with the file and line where each starts. The report, read back from there,
    has one row for each: ``file``, ``line``, ``fields`` and ``first``, its first field.
    """
    records = csv_records(ws.spark, path)
    columns = len(header_fields(ws.spark, records))
    if columns != len(spec.columns):
        raise ValueError(f"{columns} delivered columns for the {len(spec.columns)} of {spec.name}")
    malformed_records(records, columns).write.mode("append").parquet(rejected)
    ws.warehouse.append(spec, parse_records(well_formed_records(records, columns), spec.struct()), check=False)
    first = F.from_csv("record", F.lit("first string"), {**RECORD_OPTIONS, "mode": "PERMISSIVE"})
    return ws.spark.read.schema(records.schema).parquet(rejected).select("file", "line", "fields", first["first"].alias("first"))
