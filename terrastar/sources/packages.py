"""Data packages: JSON descriptors that name tabular resources.

A descriptor has a ``name`` and an ordered ``resources`` list; each resource has a ``name``, a
``path`` relative to the package folder, a ``format`` and optionally ``schema.fields`` with a
``name`` and ``type`` per column. Descriptors arrive as rows of text, so listing resources of
any number of packages is one distributed ``from_json`` + ``posexplode``. To read one resource, the
executors find the package's newest valid descriptor; only that one reaches the driver, which takes the
path and field types from it. The resource file is then scanned on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.sources.csv import csv_strict

DESCRIPTOR_SCHEMA = (
    "name string, resources array<struct<name string, path string, format string, "
    "schema struct<fields array<struct<name string, type string>>>>>"
)

# Descriptor field types and the Spark types their values load as.
FIELD_TYPES = {
    "string": T.StringType(),
    "number": T.DoubleType(),
    "integer": T.LongType(),
    "year": T.IntegerType(),
    "date": T.DateType(),
}


@dataclass
class PackageListing:
    resources: DataFrame
    rejected: DataFrame


def list_package_resources(descriptors: DataFrame) -> PackageListing:
    """List every resource entry of every distinct descriptor row, in descriptor order.

    ``descriptors`` has ``package_name``, ``version`` and ``descriptor`` (JSON text). Exact
    repeated rows count once. Descriptors that are not valid JSON go to ``rejected``; a valid
    descriptor without a resources list contributes no rows and is not rejected.
    """
    distinct = descriptors.select("package_name", "version", "descriptor").distinct()
    parsed = distinct.select(
        "package_name", "version",
        # As the only element of a list: text after the JSON value makes the list invalid or longer.
        (F.coalesce(F.json_array_length(F.concat(F.lit("["), "descriptor", F.lit("]"))), F.lit(0)) != 1).alias("_invalid"),
        F.from_json("descriptor", DESCRIPTOR_SCHEMA).alias("_d"))
    rejected = (parsed.where("_invalid")
                .select("package_name", "version",
                        F.lit("descriptor is not valid JSON").alias("reason")))
    resources = (parsed.where(~F.col("_invalid"))
                 .select("package_name", "version",
                         F.posexplode("_d.resources").alias("position", "_r"))
                 .select("package_name", "version",
                         F.col("position").cast("int").alias("position"),
                         F.col("_r.name").alias("resource_name"),
                         F.col("_r.format").alias("format"),
                         F.col("_r.path").alias("path"),
                         F.when(F.col("_r.schema.fields").isNotNull(),
                                F.size("_r.schema.fields")).cast("int").alias("field_count")))
    return PackageListing(resources, rejected)


@dataclass(frozen=True)
class Resource:
    package: str
    name: str
    path: str
    format: str | None
    fields: tuple[tuple[str, str], ...]

    def normalized_names(self) -> list[str]:
        return [normalize_field_name(n) for n, _ in self.fields]

    def schema(self, names: list[str] | None = None) -> T.StructType:
        names = names or self.normalized_names()
        return T.StructType([T.StructField(n, FIELD_TYPES.get(t, T.StringType()), True)
                             for n, (_, t) in zip(names, self.fields)])


def normalize_field_name(name: str) -> str:
    """Lower-case a field name and turn each run of characters other than letters and
    digits (any script) into one ``_``."""
    return re.sub(r"[\W_]+", "_", name.lower())


def _version_order(version: str | None) -> list[str]:
    """The version's numbers as texts that sort like the numbers, however long they are."""
    numbers = [n.lstrip("0") for n in re.findall(r"[0-9]+", version or "")]
    return [f"{len(n):09d}{n}" for n in numbers]


def _has_resource(doc: object, resource: str) -> bool:
    entries = doc.get("resources") if isinstance(doc, dict) else None
    return isinstance(entries, list) and any(isinstance(e, dict) and e.get("name") == resource for e in entries)


def resolve_resource(descriptors: DataFrame, package: str, resource: str,
                     version: str | None = None) -> Resource:
    """Find one resource of one package, in ``version`` or else the highest with a valid descriptor.

    Unknown packages, versions or resources raise ``LookupError``, as does a package without a
    valid descriptor.
    """
    rows = descriptors.where(F.col("package_name") == F.lit(package)).select("version", "descriptor")
    if version is not None:
        rows = rows.where(F.col("version") == F.lit(version))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per descriptor: is it valid, has it the resource, and (only then) its text."""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                try:
                    doc = json.loads(row["descriptor"])
                except (TypeError, ValueError, RecursionError):
                    found.append((False, False, [], None))
                    continue
                has = _has_resource(doc, resource)
                found.append((True, has, _version_order(row["version"]), row["descriptor"] if has else None))
            if found:
                types = (pa.bool_(), pa.bool_(), pa.list_(pa.string()), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["valid", "has", "order", "descriptor"])

    newest = (rows.mapInArrow(judge, "valid boolean, has boolean, order array<string>, descriptor string")
              .orderBy(F.desc("valid"), F.desc("order"), F.desc("has"), F.desc("descriptor")).first())
    if newest is None:
        raise LookupError(f"unknown data package: {package!r}")
    if not newest["valid"]:
        raise LookupError(f"descriptor of {package!r} is not valid JSON")
    if not newest["has"]:
        raise LookupError(f"unknown resource {resource!r} in data package {package!r}")
    return _resource_of(json.loads(newest["descriptor"]), package, resource)


def _resource_of(doc: dict, package: str, resource: str) -> Resource | None:
    for entry in doc.get("resources") or []:
        if isinstance(entry, dict) and entry.get("name") == resource:
            fields = tuple((f.get("name"), f.get("type", "string"))
                           for f in ((entry.get("schema") or {}).get("fields") or []))
            return Resource(package, resource, entry.get("path"), entry.get("format"), fields)
    return None


def resource_location(packages_root: str, res: Resource) -> str:
    return f"{packages_root.rstrip('/')}/{res.package}/{res.path}"


def read_package_resource(spark: SparkSession, descriptors: DataFrame, packages_root: str,
                          package: str, resource: str) -> DataFrame:
    """Read every row of a named resource, typed by the descriptor's field types.

    Columns are named by the descriptor's field names, normalised; a bad value fails the read.
    """
    res = resolve_resource(descriptors, package, resource)
    if not res.fields:
        raise ValueError(f"resource {resource!r} of {package!r} declares no fields")
    return csv_strict(spark, resource_location(packages_root, res), res.schema())
