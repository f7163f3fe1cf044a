"""Landing: store rows in the lake as CSV, and stage lake CSV into staging tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.sources.csv import CSV_OPTIONS, csv_strict
from terrastar.sources.packages import read_package_resource
from terrastar.specs import TableSpec


#: Rows of one file of the lake. Such a file is read by one task, as quoted fields may hold line breaks.
FILE_ROWS = 250_000


def csv_write(df: DataFrame, dest: str, packed: bool = False) -> None:
    """Write ``df`` as CSV with one header line per part, replacing what is at ``dest``.

    NULL is written as an empty unquoted field, an empty string as ``""``; fields with a
    comma, quote or line break are quoted; spaces are kept; doubles are written in a form that
    reads back to the same value. In a table of one column a NULL is a blank line.

    ``packed`` is for the lake: the files are compressed, as texts repeat in most rows, and a
    task starts another one after ``FILE_ROWS`` rows (tables of one column: one per task).
    """
    options = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd"}
    writing = {"compression": "gzip" if packed else "none"}
    if len(df.columns) > 1:
        df.write.mode("overwrite").options(**options, **writing, maxRecordsPerFile=FILE_ROWS if packed else 0).csv(dest)
        return
    # Spark's CSV writer leaves out rows without any content.
    as_text = {k: str(v) for k, v in options.items()}
    text = lambda col: F.when(F.col(col).isNull(), "").otherwise(F.to_csv(F.struct(col), as_text))
    line = lambda rows: rows.toDF("c").select(text("c").alias("value"))
    header = line(df.sparkSession.createDataFrame([(df.columns[0],)], "name string")).first()["value"]

    def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [header]})
        yield from batches

    line(df).mapInArrow(headed, "value string").write.mode("overwrite").options(**writing).text(dest)


def land_files(df: DataFrame, dest: str, min_parts: int | None = None) -> None:
    """Copy delivered rows into the lake keeping every field value.

    The source is any DataFrame (a file read as text keeps values exactly). The landing is
    written as at least ``min_parts`` CSV parts (default: the cluster's parallelism) because
    a CSV with quoted line breaks is read one task per file. A source with fewer partitions
    is spread by a hash of each row's position (no sort needed, unlike round-robin), which
    also splits runs of identical rows. The parts are compressed and of bounded size.
    """
    parts = min_parts or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parts:
        df = df.repartition(parts, F.xxhash64(F.monotonically_increasing_id()))
    csv_write(df, dest, packed=True)


def land_package(spark: SparkSession, descriptors: DataFrame, packages_root: str, package: str,
                 resource: str, headers: list[str], dest: str) -> None:
    """Read one data-package resource, rename its columns to ``headers`` and land it.

    A header count different from the resource's field count fails before anything is written.
    """
    frame = read_package_resource(spark, descriptors, packages_root, package, resource)
    if len(headers) != len(frame.columns):
        raise ValueError(f"{len(headers)} headers given for {len(frame.columns)} fields of "
                         f"{package}/{resource}")
    csv_write(frame.toDF(*headers), dest, packed=True)


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace all column names; the counts must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the landed CSV (reads only the first lines)."""
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", True)
            .option("inferSchema", False).csv(path).columns)


def parse_staging(spark: SparkSession, path: str, spec: TableSpec, multiline: bool = True,
                  bind_by_name: bool = False) -> DataFrame:
    """Parse landed CSV strictly into the staging layout.

    By default fields bind by position after the header. With ``bind_by_name`` the header
    decides which field feeds which column, so an extra column in the file shifts nothing;
    extra columns are still parsed (as text) so that a malformed line fails the load.
    """
    if not bind_by_name:
        return csv_strict(spark, path, spec.struct(), multiline)
    header = header_of(spark, path)
    known = {c.name: c for c in spec.columns}
    missing = [c for c in spec.column_names if c not in header]
    if missing:
        raise ValueError(f"landed file lacks columns {missing} of {spec.name}")
    file_schema = T.StructType([
        T.StructField(h, spec.struct()[h].dataType if h in known else T.StringType(), True)
        for h in header])
    return csv_strict(spark, path, file_schema, multiline)


def select_staging(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """The staging columns of a parsed file, by name, in staging order."""
    return parsed.select(*[F.col(c) for c in spec.column_names])
