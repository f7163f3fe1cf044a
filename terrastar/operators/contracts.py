"""Load contracts: casts, NOT NULL and length checks, key checks and generated dense ids."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastar.functions.numeric import LONG_LIMIT
from terrastar.session import shared_dir
from terrastar.specs import TableSpec


class ContractViolation(ValueError):
    """A batch broke its table's contract; ``report`` lists (column, rule, rows)."""

    def __init__(self, table: str, report: list[tuple[str, str, int]]):
        self.table = table
        self.report = report
        detail = ", ".join(f"{col} ({rule}: {n} rows)" for col, rule, n in report)
        super().__init__(f"load into {table} rejected: {detail}")


def cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name and cast each to its declared type (ANSI casts)."""
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in spec.columns])


def violation_rules(df: DataFrame, spec: TableSpec) -> list[tuple[str, str, Column]]:
    """``(column, rule, count)`` per rule: NULL in a required column, text over its limit."""
    rules = []
    present = set(df.columns)
    for c in spec.columns:
        if c.name not in present:
            continue
        if c.required:
            rules.append((c.name, "not null", F.count_if(F.col(c.name).isNull())))
        if c.max_length is not None:
            rules.append((c.name, f"max length {c.max_length}",
                          F.count_if(F.length(c.name) > c.max_length)))
    return rules


def violation_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """One aggregate column per rule, named ``column|rule``."""
    return [agg.alias(f"{col}|{rule}") for col, rule, agg in violation_rules(df, spec)]


def check_contract(df: DataFrame, spec: TableSpec,
                   raise_on_violation: bool = True) -> list[tuple[str, str, int]]:
    """Evaluate every rule in one aggregate pass; raise ``ContractViolation`` on any breach."""
    cols = violation_columns(df, spec)
    if not cols:
        return []
    row = df.agg(*cols).first()
    report = []
    for key, n in row.asDict().items():
        column, rule = key.split("|", 1)
        if n:
            report.append((column, rule, int(n)))
    if report and raise_on_violation:
        raise ContractViolation(spec.name, report)
    return report


def key_repeats(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that occur more than once, with the number of occurrences.

    NULL key parts group together. The result is ``key..., occurrences``.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def key_text(cols: list[str]) -> Column:
    """The key's values as text joined by ``|``, NULL parts written as ``NULL``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def bucket_of(key: str, partitions: int) -> Column:
    """The hash partition (and bucket) a key value goes to among ``partitions``."""
    return F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")


def _local_index() -> Column:
    """Position of a row within its partition (the low 33 bits of the monotonic id)."""
    return (F.monotonically_increasing_id()
            - F.spark_partition_id().cast("long") * F.lit(1 << 33))


# A bucket's rows fall into this many slices, the most tasks that can write one bucket.
SLICES = 32


def slice_columns(key: str, buckets: int, spread: list[str]) -> list[Column]:
    """A row's bucket (by ``key``) and its slice within the bucket (by the ``spread`` columns)."""
    return [bucket_of(key, buckets).alias("_bucket"),
            F.pmod(F.xxhash64(*spread), F.lit(SLICES)).cast("int").alias("_slice")]


def tasks_per_bucket(counts: list[tuple[int, int, int]], buckets: int) -> list[int]:
    """One task for most buckets; more for those that hold over twice the mean."""
    sizes = [0] * buckets
    for bucket, _, rows in counts:
        sizes[bucket] += rows
    fair = max(1.0, 2 * sum(sizes) / buckets)
    return [min(SLICES, 1 << math.ceil(math.log2(max(1.0, size / fair)))) for size in sizes]


def add_ids_by_hash(df: DataFrame, id_col: str, key: str, buckets: int, start: int = 0,
                    counts: list[tuple[int, int, int]] | None = None,
                    spread: list[str] | None = None) -> DataFrame:
    """Dense ids ``start .. start+n-1`` in an open order, laid out for a write bucketed on ``key``.

    The slices of all buckets are counted first by a partial aggregate (at most ``SLICES``
    small rows per bucket reach the driver; ``counts`` may give them as bucket, slice, rows).
    One exchange then deals the rows to tasks: a bucket that a hot key makes large is written
    by several. Every task has a fixed id range, so a recomputed one gives the same ids.
    """
    spread = spread or df.columns
    if counts is None:
        counts = [tuple(r) for r in df.groupBy(*slice_columns(key, buckets, spread)).count().collect()]
    splits = tasks_per_bucket(counts, buckets)
    first_task = [0, *accumulate(splits)]
    rows = [0] * first_task[-1]
    for bucket, part, n in counts:
        rows[first_task[bucket] + part % splits[bucket]] += n
    first_id = F.array(*[F.lit(start + n).cast("long") for n in [0, *accumulate(rows)]])
    bucket, part = slice_columns(key, buckets, spread)

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), bucket + 1)

    task = of_bucket(first_task) + F.pmod(part, of_bucket(splits))
    return (df.repartitionById(len(rows), task)
            .withColumn(id_col, F.element_at(first_id, F.spark_partition_id() + 1) + _local_index()))


def add_ordered_ids(df: DataFrame, id_col: str, order: list[Column],
                    partitions: int | None = None, start: int = 0) -> DataFrame:
    """Dense ids ``start .. start+n-1`` following ``order``, without a single-partition sort.

    The rows are range-partitioned and sorted within partitions (a random tie-breaker splits
    runs of equal keys, which are interchangeable), then checkpointed to the shared folder so
    that the size count and the numbering see the same partitions. Each partition gets the
    ids after those of all earlier partitions.
    """
    shared_dir(df.sparkSession)  # checkpoints go to the cluster's shared folder
    salt = F.rand(17).alias("_salt")
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_salt", salt)
    ranged = (keyed.repartitionByRange(n, *order, F.col("_salt"))
              .sortWithinPartitions(*order, F.col("_salt"))
              .drop("_salt")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", _local_index()))
    stable = ranged.checkpoint(eager=True)
    counts = [(r[0], r[1]) for r in stable.groupBy("_part").count().collect()]
    sizes = dict(counts)
    firsts, total = [], start
    for part in range(n):
        firsts.append(total)
        total += int(sizes.get(part, 0))
    table = F.array(*[F.lit(v).cast("long") for v in firsts])
    return (stable.withColumn(id_col, F.element_at(table, F.col("_part") + 1) + F.col("_idx"))
            .drop("_part", "_idx"))


def long_range_violation(c: str) -> Column:
    """Count of values that cannot become 64-bit integers (NaN, infinite, out of range)."""
    v = F.col(c)
    return F.count_if(v.isNotNull() & (F.isnan(v) | (F.abs(v) >= F.lit(LONG_LIMIT))))


def check_long_range(df: DataFrame, columns: dict[str, str], table: str,
                     raise_on_violation: bool = True) -> list[tuple[str, str, int]]:
    """Count doubles that cannot become 64-bit integers (NaN, infinite, out of range).

    ``columns`` maps a source column of ``df`` to the target column it feeds, which is the
    name the report uses.
    """
    if not columns:
        return []
    aggs = []
    for src, target in columns.items():
        v = F.col(src)
        bad = v.isNotNull() & (F.isnan(v) | (F.abs(v) >= F.lit(LONG_LIMIT)))
        aggs.append(F.count_if(bad).alias(target))
    row = df.agg(*aggs).first().asDict()
    report = [(target, "64-bit range", int(n)) for target, n in row.items() if n]
    if report and raise_on_violation:
        raise ContractViolation(table, report)
    return report


def contract_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every rule of the table's contract with its violation count, as rows
    ``(table_name, column_name, rule, violations)``, computed in one aggregate pass."""
    rules = violation_rules(df, spec)
    wide = df.agg(*[agg.alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
    entries = [F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                        F.col(f"r{i}").cast("long").alias("violations"))
               for i, (col, rule, _) in enumerate(rules)]
    return (wide.select(F.explode(F.array(*entries)).alias("_e"))
            .select(F.lit(spec.name).alias("table_name"), "_e.column_name", "_e.rule",
                    "_e.violations"))


def rejection_reason(spec: TableSpec) -> Column:
    """Why a row cannot enter the fact (NULL, overlong code, unconvertible value), or NULL."""
    v = F.col("value")
    reasons = []
    for c in ("indicator_code", "country_code", "year", "value"):
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"{c} is NULL")))
    for c in spec.limited:
        reasons.append(F.when(F.length(c.name) > c.max_length,
                              F.lit(f"{c.name} longer than {c.max_length}")))
    reasons.append(F.when(F.isnan(v) | (F.abs(v) >= F.lit(LONG_LIMIT)),
                          F.lit("value outside the 64-bit range")))
    return F.coalesce(*reasons)
