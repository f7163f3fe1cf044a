"""Token ids in compact files: Simple-8b words in blocks, written in document order.

The format. A folder of Parquet files; each row is a block of whole documents:

* ``part``, ``start``: the file part (in document order) and the ids before the block in it;
* ``doc_ids``, ``ends``: the block's documents and the ids of the block up to each one's end;
* ``words``: little-endian 64-bit words. The top four bits select how many ids the other 60
  bits hold (60 of one bit, 30 of two, ... one of 60). Selector 15 is an escape: the payload is
  a place in ``escapes``, which has the ids that need more than 60 bits;
* ``offsets``: the ids before each group of ``GROUP`` words, so that a reader can begin anywhere.

Blocks decode without a loop over words: all words of one selector are unpacked at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from terrastar.llm.tokens import encoder

#: Ids per word by selector; each id then has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
GROUP = 256
BLOCK_IDS = 1 << 16

_BLOCK = ("part int, start bigint, doc_ids array<bigint>, ends array<bigint>, words binary, "
          "escapes binary, offsets array<int>")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words and escaped ids of an array of unsigned ids; each word takes as many as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    width = np.zeros(n + 60, np.uint8)  # bits of each id; 61 and more need an escape
    for k in range(int(ids.max()).bit_length()):
        width[:n] += ids >= np.uint64(1 << k)
    # most[c][i]: the widest of the c ids from i on, by doubling.
    most = {1: width}
    for c in (2, 4, 8, 16, 32):
        half = most[c // 2]
        most[c] = np.maximum(half, np.concatenate([half[c // 2:], np.zeros(c // 2, np.uint8)]))
    chosen = np.full(n, ESCAPE, np.uint8)
    for selector in reversed(range(len(COUNTS))):
        count = int(COUNTS[selector])
        base = 1 << (count.bit_length() - 1)
        widest = most[base][:n]
        if count > base:
            widest = np.maximum(widest, most[base][count - base:count - base + n])
        chosen[widest <= 60 // count] = selector
    takes = np.append(COUNTS, [1, 1])[chosen]
    # The words begin where a walk from 0 by these steps lands; found by doubling the steps.
    step = np.append(np.minimum(np.arange(n) + takes, n), n).astype(np.int32)
    begins = np.zeros(1, np.int32)
    while begins[-1] < n:
        begins = np.concatenate([begins, step[begins]])  # the next as many steps of the walk
        step = step[step]
    begins = begins[begins < n]
    selectors = chosen[begins]
    words = selectors.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            escapes = ids[begins[rows]]
            continue
        count = int(COUNTS[selector])
        for k in range(count):
            words[rows] |= padded[begins[rows] + k] << np.uint64(k * (60 // count))
    return words, escapes if ESCAPE in selectors else np.zeros(0, np.uint64)


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of the words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selectors]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        payload = words[rows] & np.uint64((1 << 60) - 1)
        if selector == ESCAPE:
            out[ends[rows] - 1] = escapes[payload.astype(np.int64)]
            continue
        count = int(COUNTS[selector])
        bits = 60 // count
        for k in range(count):
            out[ends[rows] - count + k] = (payload >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out[:n]


def _block(part: int, start: int, docs: list[int | None], sizes: list[int], ids: np.ndarray) -> dict:
    words, escapes = pack(ids)
    before = np.cumsum(np.append(COUNTS, [1, 1])[(words >> np.uint64(60)).astype(np.int64)])
    return {"part": part, "start": start, "doc_ids": docs, "ends": np.cumsum(sizes).tolist(),
            "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes(),
            "offsets": [0, *before[GROUP - 1::GROUP].tolist()]}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write all ids in ascending id order.

    ``tokenizer`` is a tokenizer file that every executor can open; environment variables in
    it are filled in there. Null and empty texts have the end id alone. Rows with a null id
    come first; rows with the same id stay apart, in any order.
    """
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary()),
                        ("offsets", pa.list_(pa.int32()))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        docs_, sizes, held, n = [], [], [], 0
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for ids, counts in encode.encode(batch.column(1)):
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)  # after each text
                own, cut = counts + 1, 0
                lasts = np.cumsum(own)
                while cut < len(own):
                    before = lasts[cut - 1] if cut else 0
                    to = min(len(own), int(np.searchsorted(lasts, before + BLOCK_IDS - n)) + 1)
                    docs_ += names[at + cut:at + to]
                    sizes += own[cut:to].tolist()
                    held.append(ids[before:lasts[to - 1]])
                    n += int(lasts[to - 1] - before)
                    cut = to
                    if n >= BLOCK_IDS:
                        yield pa.RecordBatch.from_pylist([_block(part, start, docs_, sizes, np.concatenate(held))], schema)
                        start, docs_, sizes, held, n = start + n, [], [], [], 0
                at += len(own)
        if docs_:
            yield pa.RecordBatch.from_pylist([_block(part, start, docs_, sizes, np.concatenate(held))], schema)

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, _BLOCK)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked, ``ids``.

    ``start`` counts the ids of all documents before it in the whole folder.
    """
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # One row for each part, which is a task's output: far fewer than documents or blocks.
    parts = blocks.groupBy("part").agg(F.sum(F.coalesce(F.element_at("ends", -1), F.lit(0))).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int64()))] * with_ids)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                start, names, ends, words, escapes = (batch.column(k)[at] for k in range(5))
                ends = ends.values.to_numpy()
                ids = unpack(np.frombuffer(words.as_py(), "<u8"), np.frombuffer(escapes.as_py(), "<u8"), int(ends[-1]))
                starts = np.concatenate([[0], ends[:-1]])
                raw = ids.astype("<u4")
                columns = [names.values, pa.array(starts + start.as_py()), pa.array(ends - starts),
                           pa.array([zlib.crc32(raw[a:b]) for a, b in zip(starts, ends)], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return (blocks.join(F.broadcast(parts), "part")
            .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "ends", "words", "escapes")
            .mapInArrow(rows, columns))
