"""Merging a newer release of a dataset into its stored table by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastar.operators.contracts import check_contract
from terrastar.operators.tables import by_key_ranges
from terrastar.plans.pipeline import Workspace
from terrastar.specs import TableSpec


def compare_release(stored: DataFrame, release: DataFrame, key: list[str], value: str) -> DataFrame:
    """One row per key of either side: its merged value, the stored one and what happened.

    ``status`` is ``kept`` for keys that the release lacks, else ``added``, ``revised`` or
    ``same``. Both sides have each key once.
    """
    old = stored.select(*key, F.col(value).alias("old_value"), F.lit(True).alias("_stored"))
    new = release.select(*key, F.col(value).alias("_new"), F.lit(True).alias("_released"))
    status = (F.when(F.col("_released").isNull(), "kept").when(F.col("_stored").isNull(), "added")
              .when(F.col("_new").eqNullSafe(F.col("old_value")), "same").otherwise("revised"))
    merged = F.when(F.col("_released"), F.col("_new")).otherwise(F.col("old_value"))
    return old.join(new, key, "full").select(*key, merged.alias(value), "old_value", status.alias("status"))


def merge_release(ws: Workspace, spec: TableSpec, release: DataFrame) -> DataFrame:
    """Merge ``release`` into the stored table and return what happened to each key.

    Readers see the table before or after the merge. Merging the same release again changes
    no value, so a merge that was stopped can be run again.

    The merged rows are stored once, in the table's order: its files also hold what happened to
    each key, which the table does not show. Only a bucketed table gets files of its own.
    """
    ws.warehouse.create(spec)
    value = next(c for c in spec.column_names if c not in spec.key)
    folder = f"{ws.root}/merged/{spec.name}-{uuid.uuid4().hex[:12]}"
    merged = compare_release(ws.warehouse.table(spec.name), release, list(spec.key), value)
    merged = merged.withColumns({c.name: F.col(c.name).cast(c.data_type) for c in spec.columns})
    if spec.sort_key and not spec.distribution_key:
        merged = by_key_ranges(merged, spec.sort_key)
    merged.write.parquet(folder)
    merged = ws.spark.read.parquet(folder)
    if spec.distribution_key:
        ws.warehouse.replace(spec, merged.select(*spec.column_names))
    else:
        check_contract(merged, spec)
        ws.warehouse.point_to(spec.name, folder)
    return merged
