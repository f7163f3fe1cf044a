"""CSV readers for the lake.

Landed files use standard CSV quoting: a double quote escapes a double quote, fields holding a
comma, quote or line break are quoted, a NULL is an empty unquoted field and an empty string is
``""``. Readers therefore set ``escape='"'`` and a null marker that no text holds (so that
``""`` stays an empty string while an empty unquoted field stays NULL), and never trim spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.sources.records import READ_NULL, csv_records, parse_records, well_formed_records

# Options shared by every lake reader and writer.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def _reader(spark: SparkSession, multiline: bool):
    return (spark.read.options(**CSV_OPTIONS)
            .option("nullValue", READ_NULL)
            .option("multiLine", multiline))


def csv_strict(spark: SparkSession, path: str, schema: T.StructType,
               multiline: bool = True) -> DataFrame:
    """Parse CSV binding fields to ``schema`` by position after one header line.

    Any malformed line (too many or too few fields, a value that does not parse as its type)
    fails the read. Only columns that are read get parsed, so callers that validate a file must
    consume every column, as staging does.

    In a file of one column a blank line is a NULL; Spark's own reader would skip it.
    """
    if len(schema) == 1:
        return parse_records(well_formed_records(csv_records(spark, path), 1), schema)
    return (_reader(spark, multiline).schema(schema)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path))


def csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with names from the header and every column as text."""
    return _reader(spark, multiline).option("inferSchema", False).csv(path)


_INFERRED_NAMES = {T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double",
                   T.FloatType: "double", T.DecimalType: "double"}


def csv_infer(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with names from the header and types inferred from every field of every file.

    Inference is a distributed pass over the files. Inferred types other than integers and
    floating point numbers are reported as text.
    """
    return (_reader(spark, multiline)
            .option("inferSchema", True)
            .option("samplingRatio", 1.0)
            .option("preferDate", False)
            .option("prefersDecimal", False)
            .csv(path))


def inferred_type_name(data_type: T.DataType) -> str:
    for cls, name in _INFERRED_NAMES.items():
        if isinstance(data_type, cls):
            return name
    return "string"


def infer_schema_report(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """One row per column of a CSV file: position, header name and inferred type."""
    fields = csv_infer(spark, path, multiline).schema.fields
    rows = [(i, f.name, inferred_type_name(f.dataType)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def csv_first_rows(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first ``n`` data rows of one CSV file in file order, as text, numbered from 0.

    The file is read as one unsplit stream (which also keeps quoted line breaks intact), and
    the scan stops once ``n`` rows are produced, so the cost does not grow with the file.
    """
    numbered = (csv_text(spark, path, multiline=True)
                .withColumn("_pos", F.monotonically_increasing_id())
                .limit(n))
    w = Window.orderBy("_pos")
    return (numbered
            .withColumn("row_number", (F.row_number().over(w) - 1).cast("int"))
            .drop("_pos")
            .select("row_number", *[c for c in numbered.columns if c != "_pos"]))
