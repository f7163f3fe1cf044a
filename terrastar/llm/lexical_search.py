"""Exact ranked search of few queries in many documents by max-sketches.

A document's impact for a term is what the term adds to the score. Each document folds its impacts
into a short row of hashed places, keeping the largest at each. For a query, the places of its terms
add up to a bound that the document's score can't exceed. Documents are scored exactly in the order
of falling bounds until no bound reaches the worst score kept.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from terrastar.llm.stages import small_batches, stored
from terrastar.llm.textops import kept_model, slices, text_bytes
from terrastar.session import new_run_dir

#: Places of a sketch, and documents held at once.
PLACES = 2048
_ROWS = 1024
#: What each byte becomes: letters, digits and all bytes beyond ASCII stay, A-Z lower-cased; others part terms.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_FOUND = "item string, doc bigint, score bigint"


class Vocabulary:
    """A block of queries in a worker process: their terms, and which terms each has."""

    def __init__(self, items: list[str], terms: list[list[str]], weights: dict[str, int] | None):
        self.items = items
        self.terms = pa.array(sorted({t for own in terms for t in own}), pa.string())
        number = {t: i for i, t in enumerate(self.terms.to_pylist())}
        self.queries = [np.array(sorted(number[t] for t in own), np.int64) for own in terms]
        self.weights = np.array([weights.get(t, 0) for t in number], np.int64) if weights is not None else None


def _vocabulary(name: str, shared: Broadcast) -> Vocabulary:
    return kept_model(("vocabulary", name), lambda: Vocabulary(*shared.value))


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Each text's terms in order (empty ones between other characters too): runs of ASCII letters,
    digits and characters beyond ASCII, with only A-Z lower-cased."""
    raw, bounds = text_bytes(texts)
    plain = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(_TERM_BYTES[raw])])
    return pc.split_pattern(plain, " ")


def _counted(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and (term, row, count) of the vocabulary's terms, in that order."""
    words = split_terms(texts)
    bounds = words.offsets.to_numpy().astype(np.int64)
    coded = pc.dictionary_encode(words.flatten())
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    known = pc.fill_null(pc.index_in(coded.dictionary.cast(pa.string()), vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    code = coded.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    n = np.bincount(row[real[code]], minlength=len(texts)) if len(code) else np.zeros(len(texts), np.int64)
    term = known[code] if len(code) else np.zeros(0, np.int64)
    pairs, counts = np.unique(term[term >= 0] * len(texts) + row[term >= 0], return_counts=True)
    return n, *np.divmod(pairs, max(1, len(texts))), counts


def _blocks(texts: pa.Array, ids: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    at = 0
    for part in slices(texts):
        for first in range(0, len(part), _ROWS):
            own = part.slice(first, _ROWS)
            yield own, pc.fill_null(ids.slice(at + first, len(own)), 0).to_numpy()
        at += len(part)


class Best:
    """The best documents of one query so far: highest score first, equal ones by id."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to take part."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[order], scores[order]


def _search(block: tuple[np.ndarray, ...], ids: np.ndarray, queries: list[np.ndarray], best: list[Best]) -> None:
    """Bring the best documents of all queries up to date with a block's impacts (term, row, impact)."""
    term, row, impact = block
    sketch = np.zeros((PLACES, len(ids)), np.int64)
    np.maximum.at(sketch, (term % PLACES, row), impact)
    key = term * len(ids) + row
    for own, kept in zip(queries, best):
        bound = sketch[own % PLACES].sum(axis=0)
        rows = np.flatnonzero(bound >= kept.least)
        rows = rows[np.argsort(-bound[rows], kind="stable")]
        at = 0
        while at < len(rows) and bound[rows[at]] >= kept.least:
            some = rows[at:at + kept.top]
            wanted = own[:, None] * len(ids) + some
            place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            kept.add(ids[some], np.where(key[place] == wanted, impact[place], 0).sum(axis=0))
            at += len(some)


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item`` (its id as text) and ``terms``, the distinct terms of all rows with that id."""
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(own) - {""}) for own in split_terms(pc.fill_null(texts, "")).to_pylist()], pa.list_(pa.string()))

    return (queries.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("item"), F.explode(split(F.col(text_col))).alias("term"))
            .groupBy("item").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def search_documents(spark: SparkSession, queries: DataFrame, docs: DataFrame, top: int = 50, query_id: str = "item_id",
                     doc_id: str = "doc_id", text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """The ``top`` highest-scoring documents of every query: ``item``, ``rank`` from 1, ``doc``, ``score``.

    With N documents that have a term, L terms in all of them, n in one document and df documents
    holding a term, the term weighs floor(1000 * ln((2N + 2) / (2df + 1))). It adds that times
    (10**9 * tf) div (1000 * tf + 20 * m), with m = 50 + 50 * n * N div L, to the score of a document
    that holds it tf times. Only scores above 0 count; equal scores go by id. Queries or documents
    without an id take no part in the ranking, though such documents do count in N, L and df.

    Queries are sent to all tasks in blocks of about ``block_bytes`` of terms; each block reads
    the documents twice, once to count and once to rank.
    """
    small_batches(spark)
    folder = new_run_dir(spark, "search")
    asked = stored(spark, query_terms(queries, query_id, text_col), f"{folder}/queries")
    size = asked.agg(F.sum(F.aggregate("terms", F.lit(0), lambda n, t: n + F.octet_length(t) + 8))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text_col).alias("text"))

    def count(name: str, shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _vocabulary(name, shared)
            df, n_docs, n_terms = np.zeros(len(known.terms), np.int64), 0, 0
            for batch in batches:
                for part, _ in _blocks(batch.column(1), batch.column(0)):
                    n, term, _, _ = _counted(part, known.terms)
                    df += np.bincount(term, minlength=len(df))
                    n_docs, n_terms = n_docs + int((n > 0).sum()), n_terms + int(n.sum())
            held = np.flatnonzero(df)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([known.terms.take(pa.array(held)), pa.array([None], pa.string())]),
                                              pa.array([*df[held], n_docs], pa.int64()), pa.array([0] * len(held) + [n_terms], pa.int64())], ["term", "n", "terms"])
        return run

    def rank(name: str, shared: Broadcast, n_docs: int, n_terms: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _vocabulary(name, shared)
            best = [Best(top) for _ in known.queries]
            for batch in batches:
                named = batch.filter(pc.is_valid(batch.column(0)))
                for part, ids in _blocks(named.column(1), named.column(0)):
                    n, term, row, tf = _counted(part, known.terms)
                    if len(term):
                        m = 50 + 50 * n * n_docs // n_terms
                        impact = known.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
                        _search((term, row, impact), ids, known.queries, best)
            for item, kept in zip(known.items, best):
                if len(kept.ids):
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(kept.ids), pa.string()), pa.array(kept.ids), pa.array(kept.scores)], ["item", "doc", "score"])
        return run

    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow().to_pydict()
        shared = spark.sparkContext.broadcast((rows["item"], rows["terms"], None))
        counts = stored(spark, texts.mapInArrow(count(uuid.uuid4().hex, shared), "term string, n bigint, terms bigint").groupBy("term").agg(
            F.sum("n").alias("n"), F.sum("terms").alias("terms")), f"{folder}/counts/block={block}").collect()
        totals = next((r for r in counts if r["term"] is None), {"n": 0, "terms": 0})
        weights = {r["term"]: math.floor(1000 * math.log((2 * totals["n"] + 2) / (2 * r["n"] + 1))) for r in counts if r["term"] is not None}
        weighed = spark.sparkContext.broadcast((rows["item"], rows["terms"], weights))
        found = texts.mapInArrow(rank(uuid.uuid4().hex, weighed, totals["n"], totals["terms"]), _FOUND)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        stored(spark, ranked.select("item", "rank", "doc", "score"), f"{folder}/found/block={block}")
        shared.destroy()
        weighed.destroy()
    return spark.read.schema("item string, rank int, doc bigint, score bigint").parquet(f"{folder}/found/*")
