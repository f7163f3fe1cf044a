"""Text quality by ordinal regression on graded ratings (a cumulative-link model).

Ratings are grades in order, 0 the lowest. One linear score over hashed features of a text's
words is shared by all grades; ordered thresholds cut it, so that the chance of a grade above k
is ``sigmoid(score - threshold[k])``. That gives an expected grade for ranking and the chance of
reaching a grade for selection. A word counts by its share of the text, so length is no merit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastar.llm.hashed_text import BITS, Adam, Rows, examples, score_rows
from terrastar.llm.stages import small_batches
from terrastar.llm.textops import hash_share


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chances of a grade above 0, 1, ... by row."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -60, 60)))


def fit_ordinal(rows: Rows, grade: np.ndarray, grades: int, seed: int = 0, epochs: int = 15,
                rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and the ordered thresholds that make the given grades likeliest."""
    rng = np.random.default_rng(seed)
    theta = np.zeros(len(rows.kept) + 1)
    # The thresholds are a first one and the logarithms of the steps between them.
    shape = np.zeros(grades - 1)
    steps, shape_steps = Adam(rate), Adam(rate)
    size = min(256, len(grade))
    for _ in range(epochs * -(-len(grade) // size)):
        which = rng.choice(len(grade), size, replace=False)
        batch, y, at = rows.batch(which), grade[which], np.arange(size)
        thresholds = shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))])
        above = np.hstack([np.ones((size, 1)), _above(rows.scores(theta, batch, size), thresholds), np.zeros((size, 1))])
        low, high = above[at, y], above[at, y + 1]
        chance = np.maximum(low - high, 1e-9)
        by_threshold = np.zeros(grades + 1)
        np.add.at(by_threshold, y, low * (1 - low) / chance / size)
        np.add.at(by_threshold, y + 1, -high * (1 - high) / chance / size)
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        theta -= steps.step(rows.gradient(batch, (low + high - 1) / size) + 1e-6 * theta)
        shape -= shape_steps.step(np.concatenate([later[:1], later[1:] * np.exp(shape[1:])]))
    return theta, shape[0] + np.concatenate([[0.0], np.cumsum(np.exp(shape[1:]))])


def train_quality(docs: DataFrame, ratings: DataFrame, grades: int, id_col: str = "doc_id", text_col: str = "text",
                  grade_col: str = "grade", max_rated: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on about ``max_rated`` rated whole texts, chosen by a hash of their ids.

    Ratings outside ``0 .. grades - 1``, null ones and those without a text are left out; of
    several for one id the lowest counts. Without ratings every grade is equally likely.
    """
    rated = (ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade")).dropna()
             .filter(F.col("grade").between(0, grades - 1)).groupBy("id").agg(F.min("grade").alias("grade")))
    n = rated.count()
    schema = pa.schema([("id", pa.int64()), ("grade", pa.int32()), ("features", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(examples(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array([f for f, _ in found], pa.list_(pa.int32())),
                 pa.array([c for _, c in found], pa.list_(pa.int32()))], schema=schema)

    # The sampled ratings are bounded by max_rated, so sending them to all tasks is safe.
    sample = rated.filter(hash_share("id", min(1.0, max_rated / max(1, n))))
    table = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
             .join(F.broadcast(sample), "id").select("id", "grade", "text")
             .mapInArrow(featurise, "id bigint, grade int, features array<int>, counts array<int>").toArrow().sort_by("id"))
    if not table.num_rows:
        chances = np.arange(grades - 1, 0, -1) / grades
        return np.zeros(1 << BITS, np.float32), -np.log(chances / (1 - chances))
    counts = [c.values.to_numpy() for c in table["counts"]]
    grade = table["grade"].to_numpy().astype(np.int64)
    rows = Rows([f.values.to_numpy() for f in table["features"]], [c / max(1, c.sum()) for c in counts], grade.astype(float))
    theta, thresholds = fit_ordinal(rows, grade, grades)
    return rows.spread(theta), thresholds


def grade_texts(spark: SparkSession, model: tuple[np.ndarray, np.ndarray], text: Column) -> Column:
    """``expected`` grade and ``reaches`` (chances of at least grade 1, 2, ...) for any texts.

    Null and empty texts have no words and a score of 0.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<expected:double,reaches:array<double>>")
    def grade(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        theta, thresholds = shared.value
        for batch in batches:
            above = _above(score_rows(batch, theta, mean=True), thresholds)
            bounds = np.arange(len(above) + 1, dtype=np.int32) * len(thresholds)
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.ListArray.from_arrays(bounds, above.ravel())], ["expected", "reaches"])

    return grade.asNondeterministic()(text)
