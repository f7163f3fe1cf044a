"""Removing passages that an earlier document also has, by distributed prefix doubling.

Two places of the corpus begin with the same ``length`` bytes if they begin with the same
shorter string and what follows it agrees too. So places are ranked by a short prefix first;
those whose prefix no other document has drop out; the rest are ranked again by the whole
length, which is past the threshold and decides. Spark sorts the places by rank in each round.

Ranks are 64-bit hashes, built up by doubling, so no round numbers them all in one order. Only
about every fourteenth place takes part: in each run of ``length`` bytes the short prefix with
the smallest hash. Equal runs pick the same place, so none is missed, and what surrounds a place
tells which of the runs through it occur earlier.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from terrastar.llm.stages import stored
from terrastar.llm.textops import forget_models, slices, text_bytes
from terrastar.session import new_run_dir

#: Bytes of the first round's prefix.
PREFIX = 24
#: Text in which equal surroundings are found before they are sorted with other tasks' ones.
SURROUNDED_BYTES = 4 << 20

_RANDOM = np.random.default_rng(10).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_ODD = np.random.default_rng(11).integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _prefix_ranks(raw: np.ndarray) -> np.ndarray:
    """The rank of every place by its first 24 bytes: from 1 to 2, 4, 8 and 16, then 16 and 8."""
    ranks, size = _RANDOM[raw], 1
    for k in range(4):
        eight = ranks
        ranks = ranks[:-size] * _ODD[k] + ranks[size:]
        size *= 2
    return _mixed(ranks[:len(raw) - PREFIX + 1] * _ODD[4] + eight[16:])


def _slide(x: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        x = best(x[:-size], x[size:])
        size *= 2
    return best(x[:len(x) - (width - size)], x[width - size:]) if size < width else x


def places(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places that take part and their ranks; every run of ``length`` bytes in a text has one."""
    width = length - PREFIX + 1
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ranks = _prefix_ranks(raw) | np.uint64(1)
    least = _slide(ranks, width, np.minimum)
    inside = np.zeros(len(raw) + 1, np.int32)  # runs that end within their text
    full = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, bounds[1:][full] - length + 1, -1)
    least = np.where(np.cumsum(inside)[:len(least)] > 0, least, np.uint64(0))
    # A place is chosen if one of the runs through it has it as its least: the greatest of
    # those leasts is then its own rank.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == ranks)
    return chosen, ranks[chosen]


def _sides(raw: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes before a prefix (nearest first) and after it, and how many of each the text has."""
    left, right = np.minimum(at - begin, reach), np.minimum(end - at - PREFIX, reach)
    step = np.arange(reach)
    before = raw[np.maximum(at[:, None] - 1 - step, 0)] * (step < left[:, None])
    after = raw[np.minimum(at[:, None] + PREFIX + step, len(raw) - 1)] * (step < right[:, None])
    return np.hstack([before, after]).astype(np.uint8), left, right


def _run_ranks(key: np.ndarray, around: np.ndarray, reach: int) -> np.ndarray:
    """Ranks by the whole length of the runs that begin 0, 1, ... ``reach`` bytes before each place."""
    value = _RANDOM[around]
    power = np.multiply.accumulate(np.full(reach, _ODD[5], np.uint64))
    zero = np.zeros((len(key), 1), np.uint64)
    before = np.hstack([zero, np.cumsum(value[:, :reach] * power, axis=1, dtype=np.uint64)])
    after = np.hstack([zero, np.cumsum(value[:, reach:] * power, axis=1, dtype=np.uint64)])
    offset = np.arange(reach + 1, dtype=np.uint64)
    return _mixed(_mixed(before * _ODD[6] + after[:, ::-1] + offset) + key[:, None])


def _earlier(batches: Iterator[pa.RecordBatch], reach: int, length: int) -> Iterator[pa.RecordBatch]:
    """For places sorted by rank and document: the bytes covered by runs that an earlier document has."""
    held_key, held, held_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        key, doc, at, left, right, known = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(6))
        begin, end = at - left, at + PREFIX + right
        covered = known.copy()
        rows = np.flatnonzero(~known)
        if len(rows):
            around = batch.column(6).take(pa.array(rows))
            around = np.frombuffer(b"".join(around.to_pylist()), np.uint8).reshape(len(rows), -1)
            ranks = _run_ranks(key[rows].astype(np.uint64), around, reach)
            offset = np.arange(reach + 1)
            valid = (offset <= left[rows, None]) & (reach - offset <= right[rows, None])
            row, column = np.nonzero(valid)
            if key[rows[0]] != held_key:
                held, held_doc = held[:0], held_doc[:0]
            every = np.concatenate([held, ranks[row, column]])
            docs = np.concatenate([held_doc, doc[rows][row]])
            order = np.argsort(every, kind="stable")  # documents stay in ascending order
            new = np.concatenate([[True], every[order][1:] != every[order][:-1]])
            first = np.empty(len(every), np.int64)
            first[order] = docs[order][new][np.cumsum(new) - 1]
            later = (first < docs)[len(held):]
            row, column = row[later], column[later]
            far, near = np.full(len(rows), -1), np.full(len(rows), reach + 1)
            np.maximum.at(far, row, column)
            np.minimum.at(near, row, column)
            some = far >= 0
            covered[rows[some]] = True
            begin[rows[some]] = at[rows[some]] - far[some]
            end[rows[some]] = at[rows[some]] - near[some] + length
            last = key[rows[-1]]
            same = np.concatenate([np.full(len(held), last == held_key), (key[rows] == last)[np.nonzero(valid)[0]]])
            same[order[~new]] = False
            held_key, held, held_doc = last, every[same], docs[same]
        yield pa.RecordBatch.from_arrays([pa.array(x[covered]) for x in (doc, begin, end)], ["id", "start", "end"])


def repeated_spans(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 50) -> DataFrame:
    """``id`` and ``spans``: byte ranges covered by runs of ``length`` bytes of an earlier document.

    Earlier means a smaller id; ranges may touch or overlap. Documents without such runs have no
    row. Null texts and ids take no part. Rows that share an id count as one document's parts,
    and ranges of both are given to each.
    """
    folder, reach = new_run_dir(spark, "suffix-dedup"), length - PREFIX
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).dropna()

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places by short prefix. Of those that documents at hand share, one is sorted with other tasks' places."""
        forget_models()
        for batch in batches:
            ids, row = batch.column(0).to_numpy(), 0
            for part in slices(batch.column(1)):
                raw, bounds = text_bytes(part)
                at, key = places(raw, bounds, length)
                text = np.searchsorted(bounds, at, side="right") - 1
                doc = ids[row + text]
                order = np.lexsort((doc, key))
                at, key, text, doc = at[order], key[order], text[order], doc[order]
                new = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
                begins = np.flatnonzero(new)
                several = np.repeat(doc[begins] != doc[np.append(begins[1:], len(doc))[:len(begins)] - 1], np.diff(np.append(begins, len(doc)))) if len(doc) else new
                alone = np.where(new | ~several, 0, doc | 1)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int64)), pa.array(alone), pa.array(doc),
                                                  pa.array((at - bounds[text]).astype(np.int32)), pa.array(several)],
                                                 ["key", "part", "id", "at", "several"])
                row += len(part)

    of_key = Window.partitionBy("key", "part")
    ranked = (texts.mapInArrow(rank, "key bigint, part bigint, id bigint, at int, several boolean")
              .withColumn("low", F.min("id").over(of_key)).withColumn("high", F.max("id").over(of_key))
              .filter("several OR low != high").select("id", "at"))
    shared = stored(spark, ranked, f"{folder}/places")

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around each place. Equal ones in several documents at hand are compared once."""
        for batch in batches:
            ids, row = batch.column(0).to_numpy(), 0
            for part in slices(batch.column(1), SURROUNDED_BYTES):
                raw, bounds = text_bytes(part)
                given = batch.column(2).slice(row, len(part))
                text = np.repeat(np.arange(len(part)), given.value_lengths().to_numpy())
                at = given.flatten().to_numpy() + bounds[text]
                inside = at + PREFIX <= bounds[text + 1]
                at, text = at[inside], text[inside]
                if len(at):
                    key = (_prefix_ranks(raw) | np.uint64(1))[at]
                    around, left, right = _sides(raw, at, bounds[text], bounds[text + 1], reach)
                    doc = ids[row + text]
                    whole = _mixed(_run_ranks(key, around, reach)[:, [0, -1]].sum(1, dtype=np.uint64) + (left * 64 + right).astype(np.uint64))
                    order = np.lexsort((doc, whole))
                    new = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
                    least = np.empty(len(doc), np.int64)
                    least[order] = doc[order][new][np.cumsum(new) - 1]
                    known = least < doc
                    kept = left + right >= reach
                    column = pa.array([None if k else a.tobytes() for k, a in zip(known, around)], pa.binary())
                    part_key = np.where(known, _mixed(doc.astype(np.uint64) + at.astype(np.uint64)), key).astype(np.int64)
                    table = pa.RecordBatch.from_arrays(
                        [pa.array(part_key), pa.array(doc), pa.array(at - bounds[text]), pa.array(left), pa.array(right), pa.array(known), column],
                        ["key", "id", "at", "left", "right", "known", "around"])
                    yield table.filter(pa.array(kept))
                row += len(part)

    by_doc = shared.groupBy("id").agg(F.collect_set("at").alias("at"))
    columns = "key bigint, id bigint, at bigint, left bigint, right bigint, known boolean, around binary"
    spans = (texts.join(by_doc, "id").select("id", "text", "at").mapInArrow(surround, columns)
             .repartition("key").sortWithinPartitions("key", "id")
             .mapInArrow(lambda batches: _earlier(batches, reach, length), "id bigint, start bigint, end bigint"))
    spans = stored(spark, spans, f"{folder}/spans")
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without(raw: bytes, spans: list) -> tuple[bytes, int, int]:
    """A text without its spans, the bytes removed and the number of runs they form."""
    gone = np.zeros(len(raw) + 1, np.int32)
    for span in spans:
        gone[min(span["start"], len(raw))] += 1
        gone[min(span["end"], len(raw))] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    runs = int((np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1).sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = [_without((t or "").encode(), s or []) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
    return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64()),
                                       pa.array([r[2] for r in rows], pa.int64())], ["kept", "n_removed", "n_spans"])


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   result: str = "deduplicated") -> DataFrame:
    """All rows and columns of ``docs`` and a column ``result``: ``kept``, ``n_removed``, ``n_spans``.

    ``kept`` are the text's UTF-8 bytes without every byte that lies in a run of ``length``
    bytes which an earlier document also has; a cut may fall inside a character. Null texts
    count as empty.
    """
    spans = repeated_spans(spark, docs, id_col, text_col, length).withColumnsRenamed({"id": "__id", "spans": "__spans"})
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>").asNondeterministic()
    return (docs.join(spans, F.col(id_col) == F.col("__id"), "left")
            .withColumn(result, cut(F.col(text_col), F.col("__spans"))).drop("__id", "__spans"))
