"""Warehouse tables: DDL from specs, safe replacement, appends and physical layout.

Tables are Parquet tables in one database. Declared keys, required columns, length limits,
sort and distribution keys are kept in table properties (Parquet tables cannot enforce keys
or NOT NULL, so the loaders check them). Length limits are also declared as ``VARCHAR(n)``,
which Spark enforces on write. A replacement is written to its own folder, checked, and only
then becomes the table's, so a failed batch never leaves the target empty or half-written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastar.operators.contracts import check_contract
from terrastar.operators.quality import EmptyTableError
from terrastar.specs import ColumnSpec, TableSpec

PROP = "terrastar"


class Warehouse:
    """One database of staging and production tables."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # ----- DDL -----
    def create(self, spec: TableSpec, name: str | None = None) -> None:
        """Create the table if absent; an existing table and its rows are left alone."""
        name = name or spec.name
        layout = ""
        if spec.distribution_key and spec.buckets:
            sort = f" SORTED BY ({', '.join(spec.sort_key)})" if spec.sort_key else ""
            layout = f" CLUSTERED BY ({spec.distribution_key}){sort} INTO {spec.buckets} BUCKETS"
        props = {
            f"{PROP}.kind": spec.kind,
            f"{PROP}.key": ",".join(spec.key),
            f"{PROP}.sort_key": ",".join(spec.sort_key),
            f"{PROP}.distribution_key": spec.distribution_key or "",
            f"{PROP}.identity": spec.identity or "",
            f"{PROP}.required": ",".join(spec.required),
            f"{PROP}.max_length": json.dumps({c.name: c.max_length for c in spec.limited}),
        }
        prop_sql = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({spec.ddl_schema()}) "
                       f"USING parquet{layout} TBLPROPERTIES ({prop_sql})")

    def drop(self, name: str) -> bool:
        """Drop the table if present; return whether it existed."""
        existed = self.exists(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        return existed

    def truncate(self, name: str) -> None:
        """Remove all rows, keeping the definition."""
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(name)}")

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def describe(self, name: str) -> list[ColumnSpec]:
        """The columns read back from the catalog, with the declared limits and rules."""
        props = self.properties(name)
        limits = json.loads(props.get(f"{PROP}.max_length", "{}") or "{}")
        required = set(filter(None, props.get(f"{PROP}.required", "").split(",")))
        cols = self.spark.catalog.listColumns(f"{self.database}.{name}")
        return [ColumnSpec(c.name, _simple_type(c.dataType), c.name in required,
                           limits.get(c.name)) for c in cols]

    # ----- writes -----
    def _write(self, spec: TableSpec, df: DataFrame, name: str, in_ranges: bool = False) -> None:
        """Insert by position into ``name`` with the spec's physical layout."""
        df = df.select(*spec.column_names)
        if not (spec.distribution_key and spec.buckets) and spec.sort_key:
            df = df.sortWithinPartitions(*spec.sort_key) if in_ranges else by_key_ranges(df, spec.sort_key)
        df.write.insertInto(self.qualified(name))

    def append(self, spec: TableSpec, df: DataFrame, check: bool = True) -> None:
        """Check the batch, then append it. A failing check writes nothing; a failing write
        is aborted by the commit protocol, leaving the table as it was."""
        self.create(spec)
        if check:
            check_contract(df, spec)
        self._write(spec, df, spec.name)

    def replace(self, spec: TableSpec, df: DataFrame, check: bool = True,
                min_rows: int = 0, in_ranges: bool = False) -> int:
        """Replace the table's rows with ``df``, in one step for readers.

        The batch is written to a folder of its own, checked and counted; only then is the
        table pointed at that folder. A load that fails or stops before leaves the table as it
        was, as do fewer than ``min_rows`` rows. Nothing is renamed or copied. The previous
        folder stays for queries that still read it. Returns the new row count.

        ``in_ranges`` says that each partition of ``df`` already holds one range of the sort
        key, so that no further exchange is added.
        """
        if check and spec.limited:  # the write itself would fail on a text over its limit
            check_contract(df, spec)
        self.create(spec)
        version = uuid.uuid4().hex[:12]
        folder = f"{self.spark.catalog.getDatabase(self.database).locationUri}/{spec.name}-{version}"
        incoming = f"{spec.name}__incoming_{version}"
        self.spark.sql(f"CREATE TABLE {self.qualified(incoming)} LIKE {self.qualified(spec.name)} "
                       f"LOCATION '{folder}'")
        try:
            self._write(spec, df, incoming, in_ranges)
            if check and not spec.limited:  # on stored rows, as ``df`` may be costly to work out again
                check_contract(self.table(incoming), spec)
            rows = self.table(incoming).count()
        finally:
            self.drop(incoming)  # only the name: a table with its own location keeps its files
        if rows < min_rows:
            raise EmptyTableError(f"no rows in: {spec.name} (a batch of {rows} rows was refused)")
        self.point_to(spec.name, folder)
        return rows

    def point_to(self, name: str, folder: str) -> None:
        """Let the table read another folder from now on."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")

    def save_partitioned(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Store ``df`` as a table partitioned by ``column`` (replacing it) and return it.

        ``df`` should already be laid out by ``partition_for_write`` so that each task
        writes few partition folders.
        """
        df.write.mode("overwrite").partitionBy(column).saveAsTable(self.qualified(name))
        return self.table(name)

    def max_value(self, name: str, column: str) -> int | None:
        if not self.exists(name):
            return None
        return self.table(name).agg(F.max(column)).first()[0]


def _simple_type(type_text: str) -> str:
    t = type_text.lower()
    if t.startswith("varchar") or t.startswith("char"):
        return "string"
    return {"integer": "int", "long": "bigint", "short": "smallint"}.get(t, t)


def by_key_ranges(df: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Deal rows to partitions that each hold one range of ``sort_key``, sorted.

    A random tie-breaker splits a repeated key value over tasks, so ranges may meet at their bounds.
    """
    return (df.withColumn("_tie", F.rand(11))
            .repartitionByRange(*[F.col(c) for c in sort_key], F.col("_tie"))
            .sortWithinPartitions(*sort_key, "_tie")
            .drop("_tie"))


def write_sorted(df: DataFrame, dest: str, sort_key: list[str], files: int | None = None) -> None:
    """Write Parquet files that each hold one range of ``sort_key``, sorted within the file.

    ``files`` defaults to ``spark.sql.shuffle.partitions``, the setting sized to the data.

    Range partitioning samples the key to pick boundaries; a random tie-breaker lets a run of
    equal keys span two files, so a hot key never lands in a single task. Files then overlap
    at most at their boundary keys, which is what lets readers skip files by key.
    """
    keyed = df.withColumn("_tie", F.rand(7))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (keyed.repartitionByRange(n, *[F.col(c) for c in sort_key], F.col("_tie"))
     .sortWithinPartitions(*sort_key, "_tie")
     .drop("_tie")
     .write.mode("overwrite").parquet(dest))


def partition_for_write(df: DataFrame, column: str, spread: list[str] | None = None,
                        tasks: int | None = None) -> DataFrame:
    """Range-partition rows on ``column`` plus a hash of ``spread`` columns for a write
    partitioned by ``column``.

    Range boundaries follow the data, so a large value of ``column`` is split over as many
    tasks as its size needs while a small one shares a task; each task then opens only a
    few partition folders. ``tasks`` defaults to ``spark.sql.shuffle.partitions``, the
    setting sized to the data; an explicit count also keeps adaptive execution from merging
    the write tasks.
    """
    tie = F.xxhash64(*[F.col(c) for c in (spread or df.columns)])
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, F.col(column), tie)


def write_partitioned(df: DataFrame, dest: str, column: str, spread: list[str] | None = None,
                      prepartitioned: bool = False) -> None:
    """Write Parquet partitioned by ``column``.

    ``prepartitioned`` says ``df`` already went through ``partition_for_write`` (possibly
    before narrow steps such as broadcast joins), so no further exchange is added.
    """
    if not prepartitioned:
        df = partition_for_write(df, column, spread)
    df.write.mode("overwrite").partitionBy(column).parquet(dest)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                   sort_key: list[str] | None = None) -> None:
    """Save ``df`` as a table co-located by ``key`` into ``buckets`` buckets, each sorted.

    Rows are hash-partitioned on the key first, so each task writes whole buckets; joins
    and aggregations on the key then read the table without another exchange.
    """
    writer = df.repartition(buckets, F.col(key)).write.mode("overwrite").bucketBy(buckets, key)
    if sort_key:
        writer = writer.sortBy(*sort_key)
    writer.saveAsTable(table)
