"""Packing documents into sequences of a fixed number of tokens, as few as can be.

Only the lengths of pieces matter for packing, and there are at most ``capacity`` different
ones. So Spark counts the pieces of each length, the counts are packed (a table of bounded size
whatever the corpus), and each piece finds its place by its rank among pieces of its length.

Large pieces, over a third of the capacity, fit at most twice in a sequence: they are matched
greedily, each with the longest partner that fits. Smaller pieces then go, longest first, into
the tightest gap that holds them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from terrastar.llm.stages import stored
from terrastar.llm.tokens import encoder
from terrastar.session import new_run_dir

#: Ranks within a length are counted in this many groups, so that a common length is no hot key.
RANK_GROUPS = 256

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def match_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack ``counts[length]`` pieces of each length: how many sequences hold which lengths."""
    left = {size: n for size, n in counts.items() if n > 0}
    large = sorted(size for size in left if 3 * size > capacity)
    gaps: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    while large:
        size = large[-1]
        if left[size] == 0:
            large.pop()
            continue
        at = bisect_left(large, capacity - size + 1) - 1
        while at >= 0 and left[large[at]] == 0:
            at -= 1
        if at < 0 or (large[at] == size and left[size] == 1):
            at = next((k for k in range(min(at, len(large) - 2), -1, -1) if left[large[k]]), -1)
        if at < 0:
            n, held = left[size], (size,)
            left[size] = 0
        elif large[at] == size:
            n, held = left[size] // 2, (size, size)
            left[size] -= 2 * n
        else:
            n, held = min(left[size], left[large[at]]), (size, large[at])
            left[size] -= n
            left[large[at]] -= n
        gaps[capacity - sum(held)].append((n, held))
    free = sorted(gaps)

    def put(n: int, held: tuple[int, ...]) -> None:
        gap = capacity - sum(held)
        if gap not in gaps or not gaps[gap]:
            if gap not in free:
                insort(free, gap)
        gaps[gap].append((n, held))

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect_left(free, size)
            if at == len(free):  # no gap holds it: new sequences of this length alone
                each = capacity // size
                if n // each:
                    put(n // each, (size,) * each)
                if n % each:
                    put(1, (size,) * (n % each))
                break
            gap = free[at]
            bins, held = gaps[gap].pop()
            if not gaps[gap]:
                free.pop(at)
            each = gap // size  # the tightest gap stays the tightest until it is full
            full = min(bins, n // each)
            if full:
                put(full, held + (size,) * each)
                n -= full * each
            if full < bins:
                rest = bins - full
                if n:
                    put(1, held + (size,) * n)
                    n, rest = 0, rest - 1
                if rest:
                    put(rest, held)
    return [x for group in gaps.values() for x in group]


def _cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            names, at = batch.column(0), 0
            for ids, counts in encode.encode(batch.column(1)):
                raw = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                sizes = counts + 1
                begins = np.cumsum(sizes) - sizes
                number = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
                first = sizes - (number - 1) * capacity  # the first piece takes what is over
                start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[row], capacity)
                at_ = begins[row] + start
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at_, at_ + length)]
                yield pa.RecordBatch.from_arrays(
                    [names.slice(at, len(sizes)).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(crc, pa.int64())], schema=schema)
                at += len(sizes)

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(pieces, _PIECES))


def _places(packed: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Runs of ranks: (length, first rank, last rank, sequence of the first rank, offset there)."""
    runs, ranks, sequence = [], defaultdict(int), 0
    for n, held in packed:
        offset = 0
        for size in held:
            runs.append((size, ranks[size], ranks[size] + n - 1, sequence, offset))
            ranks[size] += n
            offset += size
        sequence += n
    return runs


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's tokens (its text's ids, then ``end_id``) into sequences.

    Only documents longer than ``capacity`` are cut: the first piece may be shorter, all others
    are full. Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence. A
    null or empty text is one piece with the end id alone; repeated ids are packed apart.
    """
    cut = stored(spark, _cut(docs, tokenizer, end_id, capacity, id_col, text_col), new_run_dir(spark, "packing"))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    pieces = cut.withColumn("part", group)
    # At most capacity x RANK_GROUPS rows of counts, however many documents there are.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(_places(match_lengths(totals, capacity)),
                                   "length bigint, low bigint, high bigint, sequence bigint, offset bigint")
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1)
              .join(F.broadcast(groups), ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))
    return (ranked.join(F.broadcast(places), (ranked["length"] == places["length"])
                        & ranked["rank"].between(places["low"], places["high"]))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset"))
