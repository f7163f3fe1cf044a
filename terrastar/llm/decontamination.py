"""Benchmark passages in documents, found by Aho-Corasick automata.

Test questions and answers are cut into windows of consecutive words. The windows go into one
automaton, which every process builds once and runs over each document's normalised words. The
place of each normalised word in the original text is kept, so matches come back as spans of
the original.

An automaton needs some 25 bytes of memory for each byte of its windows. A large benchmark is cut
into blocks of windows; the documents are scanned once for each block, and what the scans found is
merged by document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastar.llm.stages import small_batches, stored
from terrastar.llm.textops import kept_model, slices, text_bytes
from terrastar.session import new_run_dir

#: What a word's bytes become: a-z, 0-9 and all non-ascii bytes stay, A-Z fold, the rest separates.
_FOLD = np.full(256, 32, np.uint8)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _FOLD[_low:_high + 1] = np.arange(_low, _high + 1)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

#: Runs of hit words: the numbers of the first word and of the one after the last, and their byte bounds.
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")]))
_RUNS_TYPE = "array<struct<first:bigint,last:bigint,start:bigint,end:bigint>>"
_SCANNED = f"struct<n_words:bigint,items:array<bigint>,runs:{_RUNS_TYPE}>"


def _words(raw: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Normalised words, each followed by one space and the first preceded by one; their bounds in ``raw``."""
    low = _FOLD[raw]
    edge = np.diff(np.concatenate([[0], (low != 32).view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    kept = low != 32
    kept[ends[ends < len(raw)]] = True
    text = low[kept].tobytes().decode("latin-1")
    return f" {text}" if text.endswith(" ") else f" {text} ", starts, ends


def windows(text: str, size: int) -> set[str]:
    """All runs of ``size`` words, or the whole text where it has fewer; none without words."""
    joined, starts, _ = _words(np.frombuffer(text.encode("utf-8", "replace"), np.uint8))
    words = [w for w in joined.split(" ") if w]
    if not len(starts):
        return set()
    return {f" {' '.join(words[i:i + size])} " for i in range(max(1, len(words) - size + 1))}


def _automaton(name: str, shared: Broadcast):
    """The process's automaton of the given windows: window -> (its number of words, its items)."""
    import ahocorasick

    def make():
        made = ahocorasick.Automaton()
        for window, items in shared.value.items():
            made.add_word(window, (window.count(" ") - 1, items))
        made.make_automaton()
        return made

    return kept_model(("windows", name), make)


def _scan(automaton, raw: np.ndarray) -> tuple[int, list[int], list[dict]]:
    text, starts, ends = _words(raw)
    n = len(starts)
    if not n or not len(automaton):
        return n, [], []
    last = None
    hit, items = np.zeros(n + 1, np.int64), set()
    for at, (size, found) in automaton.iter(text):
        if last is None:
            last = np.cumsum(ends - starts + 1)
        end = int(np.searchsorted(last, at)) + 1
        hit[end - size] += 1
        hit[end] -= 1
        items.update(found)
    if last is None:
        return n, [], []
    covered = np.cumsum(hit[:-1]) > 0
    edge = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
    runs = [{"first": int(a), "last": int(b), "start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]
    return n, sorted(items), runs


def cut_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``window`` and ``items``: each distinct window with the ids of the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = sorted(windows(text.as_py(), size))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([item] * len(found), pa.int64())], ["window", "item"])

    rows = benchmark.select(F.col(id_col).cast("bigint").alias("item"), F.col(text_col).alias("text")).dropna()
    return (rows.mapInArrow(cut, "window string, item bigint").groupBy("window")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def _scanned(name: str, shared: Broadcast, text: Column) -> Column:
    @F.arrow_udf(_SCANNED)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(name, shared)
        for batch in batches:
            rows = []
            for part in slices(batch):
                raw, bounds = text_bytes(part)
                rows += [_scan(automaton, raw[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.array([dict(zip(("n_words", "items", "runs"), r)) for r in rows],
                           pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.int64())), ("runs", _RUNS)]))

    return scan.asNondeterministic()(text)


def _merged(column: pa.Array) -> pa.Array:
    """Sorted runs of several scans as maximal runs."""
    rows = []
    for runs in column.to_pylist():
        rows.append([])
        for run in runs:
            if rows[-1] and run["first"] <= rows[-1][-1]["last"]:
                rows[-1][-1]["last"] = max(rows[-1][-1]["last"], run["last"])
                rows[-1][-1]["end"] = max(rows[-1][-1]["end"], run["end"])
            else:
                rows[-1].append(run)
    return pa.array(rows, _RUNS)


def benchmark_hits(spark: SparkSession, benchmark: DataFrame, docs: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   window: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with one more column, ``hits``: what each row's ``text_col`` shares with the benchmark.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window; ``items``,
    the sorted ids of the items found; ``spans``, maximal runs of hit words as byte bounds in
    the original UTF-8 text. An item shorter than a window is one window; items without words,
    text or id are never found. Null and empty texts have no words and no hits.

    Windows are searched in blocks of about ``block_bytes``. With more than one block, the
    documents are stored once and scanned for each.
    """
    small_batches(spark)
    folder = new_run_dir(spark, "benchmark")
    held = stored(spark, cut_windows(benchmark, id_col, text_col, window), f"{folder}/windows")
    total = held.agg(F.sum(F.octet_length("window") + 8 * F.size("items")).alias("n")).first()["n"] or 0
    blocks = max(1, -(-total // block_bytes))

    def share(block: int) -> tuple[str, Broadcast]:
        rows = held.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).toArrow()
        return uuid.uuid4().hex, spark.sparkContext.broadcast(dict(zip(rows["window"].to_pylist(), map(tuple, rows["items"].to_pylist()))))

    rows = docs.select(F.struct("*").alias("doc"))
    if blocks == 1:
        found = rows.withColumn("found", _scanned(*share(0), F.col(f"doc.{text_col}")))
    else:
        rows = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")
        for block in range(blocks):
            name, shared = share(block)
            part = rows.select("row", _scanned(name, shared, F.col(f"doc.{text_col}")).alias("found"))
            # The first scan keeps every document's number of words.
            stored(spark, part if block == 0 else part.filter(F.size("found.runs") > 0), f"{folder}/found/block={block}")
            shared.destroy()
        every = lambda field: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"found.{field}"))))
        parts = spark.read.schema(part.schema).parquet(f"{folder}/found").groupBy("row").agg(
            F.max("found.n_words").alias("n_words"), every("items").alias("items"), every("runs").alias("runs"))
        runs = F.arrow_udf(_merged, _RUNS_TYPE)("runs").alias("runs")
        found = rows.join(parts.select("row", F.struct("n_words", "items", runs).alias("found")), "row")
    n_hit = F.aggregate("found.runs", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"])
    spans = F.transform("found.runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return found.select("doc.*", F.struct("found.n_words", n_hit.alias("n_hit"), "found.items", spans.alias("spans")).alias("hits"))
