"""End-to-end dataset loads: land, stage, transform, check, replace, verify.

Each dataset moves through the same steps:

    delivered rows -> CSV in the lake -> staging table -> production table -> non-empty check

Landing replaces the dataset's lake folder; staging replaces the staging table; the
production table is replaced only after the new rows are written beside it and checked, so a
failed or interrupted run leaves the previous table in place and a rerun gives the same rows.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.operators.contracts import (ContractViolation, add_ids_by_hash, slice_columns,
                                           check_contract, check_long_range,
                                           long_range_violation, violation_rules)
from terrastar.operators.landing import (land_files, parse_staging, rename_positional,
                                         select_staging)
from terrastar.operators.quality import check_not_empty
from terrastar.operators.tables import Warehouse
from terrastar.operators.transforms import RANGE_CHECKED, SOURCES, TRANSFORMS
from terrastar.session import job_step, new_database, new_run_dir
from terrastar.sources.packages import read_package_resource
from terrastar.sources.records import csv_delivery
from terrastar.specs import DATASETS, PRODUCTION, STAGING, DatasetSpec, TableSpec

STEPS = ("land", "stage", "load")
ID_LIMITS = {"smallint": 1 << 15, "int": 1 << 31, "bigint": 1 << 63}  # whole numbers stay below
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_log = logging.getLogger(__name__)


@dataclass
class Workspace:
    """A lake folder and a warehouse database for one deployment (or one test run).

    ``production`` holds the production table specs in use; a deployment may override one,
    for example to give a very large fact more buckets (``specs.with_buckets``).
    """
    spark: SparkSession
    root: str
    warehouse: Warehouse
    production: dict[str, TableSpec] = field(default_factory=lambda: dict(PRODUCTION))

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    def lake_path(self, dataset_id: str) -> str:
        return f"{self.lake}/{dataset_id}"


def _specs(overrides: dict[str, TableSpec] | None) -> dict[str, TableSpec]:
    return {**PRODUCTION, **(overrides or {})}


def open_workspace(spark: SparkSession, root: str, database: str,
                   overrides: dict[str, TableSpec] | None = None) -> Workspace:
    """Use ``root`` for the lake and ``database`` (created under ``root`` if absent)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
    return Workspace(spark, root, Warehouse(spark, database), _specs(overrides))


def fresh_workspace(spark: SparkSession, label: str,
                    overrides: dict[str, TableSpec] | None = None) -> Workspace:
    """A new, never reused workspace under the shared folder."""
    root = new_run_dir(spark, label)
    db = new_database(spark, label, f"{root}/warehouse")
    return Workspace(spark, root, Warehouse(spark, db), _specs(overrides))


def land(ws: Workspace, dataset: DatasetSpec, delivered: DataFrame) -> str:
    dest = ws.lake_path(dataset.dataset_id)
    land_files(delivered, dest)
    return dest


def stage(ws: Workspace, dataset: DatasetSpec) -> int:
    """Parse the landed CSV strictly and replace the staging table with it.

    Every column is written, so every field is parsed; one malformed line fails the step
    and the previous staging table stays.
    """
    spec = STAGING[dataset.staging]
    parsed = parse_staging(ws.spark, ws.lake_path(dataset.dataset_id), spec,
                           dataset.multiline, dataset.bind_by_name)
    return ws.warehouse.replace(spec, select_staging(parsed, spec), check=False)


def with_ids(rows: DataFrame, spec: TableSpec, start: int,
             counts: list[tuple[int, int, int]]) -> DataFrame:
    """Add the table's generated ids, from ``start`` on; refuse more than their type can hold."""
    id_type = spec.column(spec.identity).data_type
    total = sum(n for _, _, n in counts)
    if start + total > ID_LIMITS[id_type]:
        raise ContractViolation(spec.name, [(spec.identity, f"range of {id_type}", total)])
    out = add_ids_by_hash(rows, spec.identity, spec.distribution_key, spec.buckets, start, counts,
                          list(spec.sort_key))
    return out.withColumn(spec.identity, out[spec.identity].cast(id_type))


def next_id(ws: Workspace, spec: TableSpec) -> int:
    top = ws.warehouse.max_value(spec.name, spec.identity)
    return 0 if top is None else int(top) + 1


def production_rows(staged: DataFrame, spec: TableSpec, start: int = 0,
                    counts: list[tuple[int, int, int]] | None = None) -> DataFrame:
    """The transform of the dataset, with generated ids for the fact."""
    out = TRANSFORMS[spec.name](staged, strict=True)
    return with_ids(out, spec, start, counts) if spec.identity else out


def checked_counts(frame: DataFrame, spec: TableSpec,
                   rules: list[tuple[str, str, Column]]) -> list[tuple[int, int, int]]:
    """One pass over the rows to load: every rule and, for a table with generated ids, the row
    count of each slice of its buckets. Raises ``ContractViolation`` when any rule breaks."""
    keys = slice_columns(spec.distribution_key, spec.buckets, list(spec.sort_key)) if spec.identity else []
    rows = (frame.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"),
                 *[agg.alias(f"_r{i}") for i, (_, _, agg) in enumerate(rules)])
            .collect())
    broken = [(col, rule, sum(int(r[f"_r{i}"]) for r in rows)) for i, (col, rule, _) in enumerate(rules)]
    report = [entry for entry in broken if entry[2]]
    if report:
        raise ContractViolation(spec.name, report)
    return [(r["_bucket"], r["_slice"], r["_n"]) for r in rows] if keys else []


def checked_fact_counts(staged: DataFrame, spec: TableSpec) -> list[tuple[int, int, int]]:
    """``checked_counts`` of staged rows that a projection turns into the table's."""
    ranged = RANGE_CHECKED.get(spec.name, {})
    frame = staged.select(*[F.col(src).alias(tgt) for tgt, src in SOURCES[spec.name].items()],
                          *[F.col(src).alias(f"_src_{src}") for src in ranged])
    rules = violation_rules(frame, spec)
    rules += [(target, "64-bit range", long_range_violation(f"_src_{src}"))
              for src, target in ranged.items()]
    return checked_counts(frame, spec, rules)


def load_report(staged: DataFrame, spec: TableSpec) -> list[tuple[str, str, int]]:
    """Every contract violation the load would meet, without writing anything."""
    report = check_long_range(staged, RANGE_CHECKED.get(spec.name, {}), spec.name,
                              raise_on_violation=False)
    lenient = TRANSFORMS[spec.name](staged, strict=False)
    report += check_contract(lenient, spec, raise_on_violation=False)
    return report


def load(ws: Workspace, dataset: DatasetSpec, check_empty: bool = True) -> int:
    """Transform staging into the production table, replacing it only if every check passes."""
    spec = ws.production[dataset.production]
    staged = ws.warehouse.table(dataset.staging)
    counts = None
    if spec.identity and spec.name in SOURCES:
        counts = checked_fact_counts(staged, spec)
    else:
        report = load_report(staged, spec)
        if report:
            raise ContractViolation(spec.name, report)
    rows = ws.warehouse.replace(spec, production_rows(staged, spec, 0, counts), check=False,
                                min_rows=1 if check_empty else 0)
    if check_empty:
        report = check_not_empty(ws.spark, {spec.name: ws.warehouse.table(spec.name)}).first()
        _log.info("%s loaded with %d rows", report["table_name"], report["rows"])
    return rows


def stage_csv(ws: Workspace, path: str, table: str, mode: str = "append",
              multiline: bool = True, bind_by_name: bool = False) -> None:
    """Parse a lake CSV strictly into a staging table, appending (default) or replacing.

    Every column is parsed and written, so one malformed line fails the whole file and
    nothing from it is staged.
    """
    spec = STAGING[table]
    rows = select_staging(parse_staging(ws.spark, path, spec, multiline, bind_by_name), spec)
    if mode == "append":
        ws.warehouse.append(spec, rows, check=False)
    else:
        ws.warehouse.replace(spec, rows, check=False)


def user_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a user's SELECT with standard SQL quoting: ``"name"`` is an identifier, not text."""
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.sql(query)
    finally:
        spark.conf.set(key, before)


def load_query(ws: Workspace, table: str, query: str | DataFrame, columns: list[str],
               mode: str = "append") -> None:
    """Load the result of any SELECT (SQL text or a DataFrame) into a production table.

    Result columns bind by position to ``columns``. They take the declared types: numbers with
    a fraction are rounded to whole ones where the table has those, halves to the even one.
    Generated ids that aren't listed are made, other unlisted columns are NULL. A value that
    doesn't fit or breaks a rule refuses the whole load, naming its column. ``mode`` is
    ``append`` or ``replace``.

    The SELECT runs once; its rows are stored, so that checks, ids and table see the same.
    """
    spec = ws.production[table]
    result = user_sql(ws.spark, query) if isinstance(query, str) else query
    if len(result.columns) != len(columns) or len(set(columns)) != len(columns):
        raise ValueError(f"{len(result.columns)} result columns for the target columns {columns} of {table}")
    unknown = [c for c in columns if c not in spec.column_names]
    if unknown:
        raise ValueError(f"{table} has no columns {unknown}")
    made = spec.identity if spec.identity not in columns else None
    named, fitted, unfit = result.toDF(*columns), [], []
    for col in spec.columns:
        if col.name in columns:
            value = F.col(col.name)
            if col.data_type in ID_LIMITS and isinstance(named.schema[col.name].dataType, FRACTIONAL):
                value = F.bround(value, 0)
            value = value.try_cast(col.data_type)
            unfit.append((F.col(col.name).isNotNull() & value.isNull()).alias(f"_unfit_{col.name}"))
            fitted.append(value.alias(col.name))
        elif col.name != made:
            fitted.append(F.lit(None).cast(col.data_type).alias(col.name))
    folder = f"{ws.root}/selected/{table}-{uuid.uuid4().hex[:12]}"
    named.select(*fitted, *unfit).write.parquet(folder)
    rows = ws.spark.read.parquet(folder)
    rules = violation_rules(rows, spec) + [(c, f"fits {spec.column(c).data_type}", F.count_if(f"_unfit_{c}"))
                                           for c in columns]
    counts = checked_counts(rows, spec, rules)
    rows = rows.select(*[c for c in spec.column_names if c != made])
    ws.warehouse.create(spec)
    if made:
        rows = with_ids(rows, spec, next_id(ws, spec) if mode == "append" else 0, counts)
    if mode == "append":
        ws.warehouse.append(spec, rows, check=False)
        check_not_empty(ws.spark, {spec.name: ws.warehouse.table(spec.name)})
    else:
        ws.warehouse.replace(spec, rows, check=False, min_rows=1)


def append_load(ws: Workspace, dataset: DatasetSpec) -> None:
    """Append the staged rows to the production table instead of replacing it.

    Generated ids continue after the current maximum. The batch is checked first, so a
    violation writes nothing; a write that fails part-way is aborted by the commit protocol.
    """
    spec = ws.production[dataset.production]
    staged = ws.warehouse.table(dataset.staging)
    counts, start = None, 0
    if spec.identity and spec.name in SOURCES:
        counts = checked_fact_counts(staged, spec)
        start = next_id(ws, spec)
    else:
        report = load_report(staged, spec)
        if report:
            raise ContractViolation(spec.name, report)
    ws.warehouse.append(spec, production_rows(staged, spec, start, counts), check=False)


def run_dataset(ws: Workspace, dataset: DatasetSpec, delivered: DataFrame | None,
                steps: tuple[str, ...] = STEPS, mode: str = "replace") -> int | None:
    """Run the chosen steps of one dataset load, in order; returns the production row count.

    ``delivered`` holds the rows as delivered (a file read or a package resource), in file
    column order; it is needed only when landing. ``mode`` is ``replace`` (the default) or
    ``append``. Rerunning any step is safe: landing and staging replace their previous output.
    """
    ws.warehouse.create(STAGING[dataset.staging])
    ws.warehouse.create(ws.production[dataset.production])
    rows = None
    name = dataset.dataset_id
    if "land" in steps:
        with job_step(ws.spark, f"{name}: land"):
            land(ws, dataset, delivered)
    if "stage" in steps:
        with job_step(ws.spark, f"{name}: stage"):
            stage(ws, dataset)
    if "load" in steps:
        with job_step(ws.spark, f"{name}: {mode} {dataset.production}"):
            if mode == "append":
                append_load(ws, dataset)
            else:
                rows = load(ws, dataset)
    return rows


def run_package_pipeline(ws: Workspace, dataset: DatasetSpec, descriptors: DataFrame,
                         packages_root: str, steps: tuple[str, ...] = STEPS) -> int | None:
    """Load a dataset delivered as a data-package resource.

    The resource is read typed by its descriptor, renamed to the dataset's headers and then
    goes through the same land, stage and load steps as any delivery.
    """
    delivered = None
    if "land" in steps:
        frame = read_package_resource(ws.spark, descriptors, packages_root, dataset.package,
                                      dataset.resource)
        delivered = rename_positional(frame, list(dataset.headers))
    return run_dataset(ws, dataset, delivered, steps)


def run_file_pipeline(ws: Workspace, dataset: DatasetSpec, source: str,
                      steps: tuple[str, ...] = STEPS) -> int | None:
    """Load a dataset delivered as CSV files (a file, folder or glob).

    The delivery is read with every field as text, so landing copies values exactly;
    staging then parses them strictly. One record with more or fewer fields than the header
    refuses the delivery before anything is landed.
    """
    delivered = csv_delivery(ws.spark, source) if "land" in steps else None
    return run_dataset(ws, dataset, delivered, steps)


def create_all(ws: Workspace) -> None:
    for spec in list(STAGING.values()) + list(ws.production.values()):
        ws.warehouse.create(spec)


def drop_all(ws: Workspace) -> list[tuple[str, bool]]:
    return [(name, ws.warehouse.drop(name)) for name in list(STAGING) + list(PRODUCTION)]


def rebuild_warehouse(ws: Workspace, delivered: dict[str, DataFrame],
                      parallelism: int = 8) -> DataFrame:
    """Drop and recreate all sixteen tables, load every dataset and report row counts.

    Datasets load concurrently (independent Spark jobs from driver threads). A failed load
    leaves its freshly created production table empty and does not stop the others.
    """
    drop_all(ws)
    create_all(ws)

    def one(dataset_id: str) -> tuple[str, bool]:
        ds = DATASETS[dataset_id]
        try:
            run_dataset(ws, ds, delivered[dataset_id])
            return ds.production, True
        except Exception as exc:  # any failed step marks this dataset as not loaded
            _log.warning("load of %s failed: %s", dataset_id, exc)
            return ds.production, False

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = dict(pool.map(one, [d for d in DATASETS if d in delivered]))
    spark = ws.spark
    counts = None
    for ds in DATASETS.values():
        if ds.dataset_id not in delivered:
            continue
        part = ws.warehouse.table(ds.production).groupBy().count().selectExpr(
            f"'{ds.production}' AS table_name", "count AS rows",
            f"{str(outcomes[ds.production]).lower()} AS loaded")
        counts = part if counts is None else counts.unionByName(part)
    return spark.createDataFrame(counts.collect(), "table_name string, rows bigint, loaded boolean")
