"""Language identification by prediction by partial matching (PPM) over bytes.

For every language, bounded training text gives counts of which byte followed which context of
up to ``order`` bytes. The frozen counts fix how many bits each byte of a text costs in each
language: the cost of the byte after its longest context, with the cost of an escape (method C)
for every shorter context it has to fall back to, down to eight bits for any byte. The language
that codes a text in the fewest bits wins.

The trees of all languages are laid out as tables by order, each row with the costs in every
language, so that whole batches are scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastar.llm.stages import small_batches
from terrastar.llm.textops import forget_models, hash_share, slices, text_bytes

UNDETERMINED = "und"
_LETTER = r"\p{L}"


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of lower-cased texts, it and its ``order`` predecessors as one number.

    Line breaks stand before a text's first byte. Also returns the rows' bounds.
    """
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    n = len(bounds) - 1
    at = np.arange(len(raw)) + order * (np.repeat(np.arange(n), np.diff(bounds)) + 1)
    padded = np.full(len(raw) + order * n, 10, np.uint8)
    padded[at] = raw
    grams = np.zeros(len(raw), np.uint64)
    for back in range(order, -1, -1):
        grams = (grams << np.uint64(8)) | padded[at - back]
    return grams, bounds


class _Table:
    """Rows of costs by key: a hashed table that holds nearly all keys, and a sorted rest."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.costs = np.vstack([costs, np.zeros((1, costs.shape[1]), np.float32)]).astype(np.float32)
        self.shift = np.uint64(64 - max(8, int(len(keys)).bit_length() + 2))
        spots = self._spot(keys)
        self.rows = np.full(1 << int(64 - self.shift), len(keys), np.int32)
        self.rows[spots] = np.arange(len(keys), dtype=np.int32)
        self.keys = np.append(keys, ~np.uint64(0))
        lost = np.flatnonzero(self.rows[spots] != np.arange(len(keys)))
        self.lost, self.lost_rows = keys[lost], lost.astype(np.int32)

    def _spot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' rows; the number of rows (a row of zero costs) for those not held."""
        rows = self.rows[self._spot(keys)]
        other = np.flatnonzero(self.keys[rows] != keys)
        if len(other):
            rows[other] = len(self.keys) - 1
            if len(self.lost):
                near = np.minimum(np.searchsorted(self.lost, keys[other]), len(self.lost) - 1)
                hit = self.lost[near] == keys[other]
                rows[other[hit]] = self.lost_rows[near[hit]]
        return rows


class ByteModel:
    """Code lengths under frozen context trees, one per language."""

    def __init__(self, languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray, order: int):
        """``counts`` of each gram (a byte after ``order`` others, as one number) in each language."""
        self.languages, self.order = languages, order
        n = len(languages)
        self.seen: list[_Table] = []  # by order: costs of the bytes seen after a context
        self.escapes: list[_Table] = []  # by order: costs of escaping from a context
        lower = None
        for k in range(order + 1):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            keys, row = np.unique(grams & mask, return_inverse=True)
            count = np.zeros((len(keys), n))
            np.add.at(count, (row, language), counts)
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, of, count)
            np.add.at(kinds, of, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                own = np.log2((total + kinds)[of] / count)
            shorter = 8.0 if lower is None else lower.costs[lower.find(keys & (mask >> np.uint64(8)))]
            lower = _Table(keys, np.where(count > 0, own, escape[of] + shorter))
            self.seen.append(lower)
            self.escapes.append(_Table(contexts, escape))

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text in each language."""
        grams, bounds = _grams(texts, self.order)
        costs = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for k in range(self.order, -1, -1):
            keys = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1) if k < self.order else grams
            rows = self.seen[k].find(keys)
            found = self.seen[k].costs[rows]
            missing = np.flatnonzero(rows == len(self.seen[k].keys) - 1)
            if len(left) == len(grams) and k == self.order:
                costs = found
            else:
                costs[left] += found
            if not len(missing):
                return self._sums(costs, bounds)
            escape = self.escapes[k]
            left = left[missing]
            costs[left] += escape.costs[escape.find(keys[missing] >> np.uint64(8))]
        costs[left] += 8.0
        return self._sums(costs, bounds)

    @staticmethod
    def _sums(costs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        out = np.zeros((len(bounds) - 1, costs.shape[1]))
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            out[full] = np.add.reduceat(costs, bounds[full], axis=0, dtype=np.float64)
        return out


def train_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         order: int = 4, texts_per_language: int = 600) -> ByteModel:
    """Count byte contexts over about ``texts_per_language`` whole texts of each language.

    Which texts are taken depends on a hash of their ids alone. Rows with a null language, text
    or id teach nothing. Counting runs in Spark; what comes to the driver is the table of
    distinct contexts of the bounded sample.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return ByteModel([], np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0), order)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, texts_per_language / totals[lang])).otherwise(share)
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_models()
        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                for part in slices(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                    grams, n = np.unique(_grams(part, order)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.array(grams.astype(np.int64)), pa.array(n)], schema=schema)

    found = (rows.filter(hash_share("id", share)).select("lang", "text")
             .mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    language = np.searchsorted(np.array(languages), found["lang"].to_numpy())
    return ByteModel(languages, language, found["gram"].to_numpy().astype(np.uint64), found["n"].to_numpy(), order)


def predict_language(spark: SparkSession, model: ByteModel, text: Column) -> Column:
    """A column with ``lang`` and ``score`` for any DataFrame of texts.

    The score is the language's probability, if each is equally likely before the text is read
    (0 to 1). Texts that are null or have no letter are ``und`` with score 0, as are all texts
    if the model knows no language. Equal code lengths go to the first language by name.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_models()
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for part in slices(batch):
                lettered = pc.match_substring_regex(part, _LETTER).to_numpy(zero_copy_only=False)
                if not known.languages:
                    lettered = np.zeros(len(part), bool)
                    bits = np.zeros((len(part), 1))
                else:
                    bits = known.bits(part)
                chances = np.exp2(bits.min(1, keepdims=True) - bits)
                best.append(np.where(lettered, bits.argmin(1), len(names) - 1))
                score.append(np.where(lettered, 1 / chances.sum(1), 0.0))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], ["lang", "score"])

    return predict.asNondeterministic()(text)
