"""Data-quality checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.functions.numeric import nan_to_null


class EmptyTableError(ValueError):
    """One or more checked tables have no rows."""


def check_not_empty(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows of each table; raise naming every empty one, else return ``(rows, table_name)``.

    The counts run as one Spark job over the union of per-table aggregates.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(name).alias("table_name"))
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.collect()
    empty = [r["table_name"] for r in counts if r["rows"] < 1]
    if empty:
        raise EmptyTableError(f"no rows in: {', '.join(empty)}")
    return spark.createDataFrame([(int(r["rows"]), r["table_name"]) for r in counts],
                                 "rows bigint, table_name string")


def _is_floating(t: T.DataType) -> bool:
    return isinstance(t, (T.DoubleType, T.FloatType))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, non-NULL count, rows and fill ratio.

    One aggregate pass over the table; NaN counts as missing, an empty string as present.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = nan_to_null(F.col(f"`{f.name}`")) if _is_floating(f.dataType) else F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("dtype"),
                        F.col(f"_nn{i}").cast("long").alias("non_null"))
               for i, f in enumerate(fields)]
    return (wide.select(F.col("_rows").cast("long").alias("rows"),
                        F.explode(F.array(*entries)).alias("_e"))
            .select("_e.position", "_e.column_name", "_e.dtype", "_e.non_null", "rows",
                    F.try_divide(F.col("_e.non_null").cast("double"), F.col("rows"))
                    .alias("fill_ratio")))


def approx_column_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column in one pass: exact non-NULL count, exact rows and an approximate distinct count.

    Distinct counts use HyperLogLog++ sketches (mergeable, fixed memory per column); ``rsd`` is
    the target relative standard deviation.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = nan_to_null(F.col(f"`{f.name}`")) if _is_floating(f.dataType) else F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(i).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                        F.col(f"_nn{i}").cast("long").alias("non_null"),
                        F.col(f"_d{i}").cast("long").alias("distinct_est"))
               for i, f in enumerate(fields)]
    return (wide.select(F.col("_rows").cast("long").alias("rows"),
                        F.explode(F.array(*entries)).alias("_e"))
            .select("_e.position", "_e.column_name", "_e.non_null", "rows", "_e.distinct_est"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (ascending, NULLs first), ranked from 1.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a merge of ``n`` rows
    per partition, never a full sort.
    """
    order = [F.col(c).asc_nulls_first() for c in (order_by or df.columns)]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL included once); order is open."""
    return df.select(column).distinct()
