"""Delivered CSV files cut into records in parallel, each with the line it starts on.

A quoted field may hold line breaks, so whether a line starts a record depends on the quotes
before it. Every block of a file first counts its quotes and lines; running totals over these few
counts then tell each block whether it starts inside a quoted field, and on which line. All blocks
are cut at once, however large the file, and a record that spans blocks is put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastar.session import new_run_dir

_PIECE = "file string, line bigint, record string, begins boolean, ends boolean"
#: Two noncharacters, which no text holds: any field with content is then kept as it is.
READ_NULL = "\uffff\uffff"
#: How one record is parsed; line breaks inside quotes stay as they are.
RECORD_OPTIONS = {"escape": '"', "quote": '"', "nullValue": READ_NULL, "multiLine": "true"}


class MalformedDelivery(ValueError):
    """A delivered file has records that its header doesn't fit."""


def _joined(lines: list[pa.Array]) -> str:
    return "\n".join(line for part in lines for line in part.to_pylist())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of lines that come block by block, as (file, block, inside, first, value)."""
    block, held, held_line, begins, inside, line = None, [], 0, True, 0, 0

    def piece(ends: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(file=block[0], line=held_line, record=_joined(held), begins=begins, ends=ends)], schema)

    schema = pa.schema([("file", pa.string()), ("line", pa.int64()), ("record", pa.string()), ("begins", pa.bool_()), ("ends", pa.bool_())])
    for batch in batches:
        starts = pc.run_end_encode(batch.column(1)).run_ends.to_numpy()
        files = pc.run_end_encode(pc.dictionary_encode(batch.column(0)).indices).run_ends.to_numpy()
        cuts = np.unique(np.concatenate([[0], starts, files]))
        for at, to in zip(cuts, cuts[1:]):
            own = (batch.column(0)[at].as_py(), batch.column(1)[at].as_py())
            if own != block:
                if held:  # the record goes on in the next block
                    yield piece(ends=False)
                block, held = own, []
                inside, line = batch.column(2)[at].as_py(), batch.column(3)[at].as_py()
                held_line, begins = line, not inside
            lines = batch.column(4).slice(at, to - at)
            after = (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            before = np.concatenate([[inside], after[:-1]])
            first = np.flatnonzero(before == 0)  # lines that start a record
            upto = first[0] if len(first) else len(lines)
            if upto:
                held.append(lines.slice(0, upto))
            if held and (len(first) or after[-1] == 0):
                yield piece(ends=True)
                held, begins = [], True
            if len(first):
                last = len(lines) if after[-1] == 0 else first[-1]
                whole = first[first < last]
                offsets = pa.array(np.append(whole, last), pa.int32())
                text = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
                yes = pa.array(np.ones(len(whole), bool))
                yield pa.RecordBatch.from_arrays([pa.array([own[0]] * len(whole), pa.string()), pa.array(line + whole), text, yes, yes], schema=schema)
                if last < len(lines):
                    held, held_line, begins = [lines.slice(last)], line + int(last), True
            inside, line = int(after[-1]), line + len(lines)
    if held:
        yield piece(ends=False)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of CSV files, the header included: ``file``, ``line``, ``record``, ``fields``, ``closed``.

    ``line`` is the number of the line it starts on, from 1; every line feed ends a line, also
    inside quotes. ``record`` is its text as received without the line end, ``fields`` how many fields
    it has, and ``closed`` is false where a quote is never closed. Fields with a comma, quote or line
    break must stand in quotes, quotes inside doubled.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    counts = lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.sum(F.length(F.regexp_replace("value", '[^"]', ""))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each block that a task reads, some hundred bytes for 128 MB of text.
    starts = counts.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside"),
                           (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).alias("first"))
    placed = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "inside", "first", "value")
    folder = new_run_dir(spark, "records")
    placed.mapInArrow(_cut, _PIECE).write.parquet(folder)
    pieces = spark.read.schema(_PIECE).parquet(folder)
    # At most two pieces a block belong to records that span blocks.
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("line"))
    spanning = (pieces.filter(~(F.col("begins") & F.col("ends"))).withColumn("number", number).groupBy("file", "number")
                .agg(F.array_sort(F.collect_list(F.struct("line", "record"))).alias("parts"))
                .select("file", F.col("parts")[0]["line"].alias("line"), F.array_join("parts.record", "\n").alias("record")))
    records = pieces.filter("begins and ends").select("file", "line", "record").unionByName(spanning)
    bare = F.regexp_replace("record", '"[^"]*"', "")
    return (records.withColumn("record", F.regexp_replace("record", "\r$", ""))
            .withColumn("fields", F.length(F.regexp_replace(bare, "[^,]", "")) + 1).withColumn("closed", ~bare.contains('"')))


def header_fields(spark: SparkSession, records: DataFrame) -> list[str]:
    """The column names of the delivered files, which must all have the same."""
    found = records.filter("line = 1").select("record", "fields").distinct().limit(2).collect()
    if len(found) != 1:
        raise MalformedDelivery("the delivered files have different headers" if found else "the delivery has no header line")
    names = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(found[0]["fields"])])
    return list(parse_records(spark.createDataFrame(found), names).first())


def _expected(records: DataFrame, columns: int) -> DataFrame:
    """Records below the header. Blank lines count only where a record has a single field."""
    return records.filter("line > 1" if columns == 1 else "line > 1 and record != ''")


def malformed_records(records: DataFrame, columns: int) -> DataFrame:
    """Records with more or fewer fields than ``columns``, or with a quote that is never closed."""
    return _expected(records, columns).filter((F.col("fields") != columns) | ~F.col("closed"))


def well_formed_records(records: DataFrame, columns: int) -> DataFrame:
    return _expected(records, columns).filter((F.col("fields") == columns) & F.col("closed"))


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of well-formed records by position; a value that doesn't fit its type fails.

    An empty field is NULL, an empty quoted one an empty string.
    """
    places = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    parsed = F.when(F.col("record") != "", F.from_csv("record", F.lit(places.toDDL()), {**RECORD_OPTIONS, "mode": "FAILFAST"}))
    return records.select(parsed.alias("r")).select("r.*").toDF(*schema.names)


def csv_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as text columns named by their header.

    One malformed record refuses the delivery: the error names the first one and their number.
    """
    records = csv_records(spark, path)
    names = header_fields(spark, records)
    bad = malformed_records(records, len(names)).agg(F.count("*").alias("n"), F.min(F.struct("file", "line", "fields")).alias("first")).first()
    if bad["n"]:
        first = bad["first"]
        raise MalformedDelivery(f"{bad['n']} malformed records in the delivery; the first, on line {first['line']} of {first['file']}, "
                                f"has {first['fields']} fields where the header has {len(names)}")
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    return parse_records(well_formed_records(records, len(names)), schema).toDF(*names)
