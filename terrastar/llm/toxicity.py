"""Toxicity from confirmed examples and unlabelled text: non-negative positive-unlabelled learning.

Only toxic texts are confirmed; all others are unlabelled, toxic ones among them. With the
share of toxic texts known (the class prior), the risk on harmless texts is the risk on
unlabelled ones less the toxic part of it. That difference can fall below zero when a
classifier memorises its rows; a step then undoes the overfit instead of following it.

The classifiers are linear over hashed features of a text's distinct words and written in
numpy. Several are trained from different orders of the rows, and their scores averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastar.llm.hashed_text import BITS, PER_WORD, Adam, Rows, examples, score_rows
from terrastar.llm.stages import small_batches
from terrastar.llm.textops import hash_share


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_positive_unlabelled(rows: Rows, positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            seed: int = 0, steps: int = 250, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights by feature and the bias of one classifier; rows are given by their numbers."""
    rng = np.random.default_rng(seed)
    theta, bias = np.zeros(len(rows.kept) + 1), np.log(prior / (1 - prior))
    theta_steps, bias_steps = Adam(rate), Adam(rate)
    # Large batches: the risk on harmless rows is a small difference of two noisy means.
    n_p, n_u = min(1024, len(positive)), min(4096, len(unlabelled))
    for _ in range(steps):
        which = np.concatenate([rng.choice(positive, n_p, replace=False), rng.choice(unlabelled, n_u, replace=False)])
        batch = rows.batch(which)
        toxic = _sigmoid(rows.scores(theta, batch, len(which)) + bias)
        loss = -np.log(np.maximum(1 - toxic, 1e-12))  # of calling the row harmless
        harmless_risk = loss[n_p:].mean() - prior * loss[:n_p].mean()
        slope = np.concatenate([-prior * toxic[:n_p] / n_p, toxic[n_p:] / n_u])
        if harmless_risk >= 0:
            slope[:n_p] -= prior * (1 - toxic[:n_p]) / n_p
        else:
            slope = -slope
        theta -= theta_steps.step(rows.gradient(batch, slope) + 1e-6 * theta)
        bias -= float(bias_steps.step(np.array(slope.sum())))
    return theta, bias


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
                   max_confirmed: int = 3000, max_unlabelled: int = 8000, members: int = 3) -> tuple[np.ndarray, float]:
    """Train on texts whose ids are in ``confirmed`` (toxic) and on a sample of all ``docs``.

    At most about ``max_confirmed`` and ``max_unlabelled`` whole texts are used, chosen by a
    hash of their ids. Without confirmed rows the classifier knows only the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    ids = confirmed.select(F.col(id_col).alias("id")).dropna().distinct()
    n, total = ids.count(), docs.count()
    if not n or not total:
        return np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior)))
    # The sampled ids are bounded by max_confirmed, so sending them to all tasks is safe.
    ids = ids.filter(hash_share("id", min(1.0, max_confirmed / n))).withColumn("known", F.lit(True))
    taken = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
             .join(F.broadcast(ids), "id", "left")
             .select("id", "text", F.col("known").isNotNull().alias("known"),
                     hash_share(F.hash("id"), min(1.0, max_unlabelled / total)).alias("open"))
             .filter("known OR open"))
    schema = pa.schema([("id", pa.int64()), ("known", pa.bool_()), ("open", pa.bool_()), ("features", pa.list_(pa.int32()))])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for f, _ in examples(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(2), batch.column(3),
                                              pa.array(found, pa.list_(pa.int32()))], schema=schema)

    table = taken.mapInArrow(featurise, "id bigint, known boolean, open boolean, features array<int>").toArrow().sort_by("id")
    features = [f.values.to_numpy() for f in table["features"]]
    known, unlabelled = (np.flatnonzero(table[c].to_numpy()) for c in ("known", "open"))
    if not len(known) or not len(unlabelled):
        return np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior)))
    rows = Rows(features, [np.ones(len(f) // PER_WORD) for f in features], table["known"].to_numpy().astype(float), least=7.0)
    fitted = [fit_positive_unlabelled(rows, known, unlabelled, prior, seed) for seed in range(members)]
    return rows.spread(np.mean([t for t, _ in fitted], axis=0)), float(np.mean([b for _, b in fitted]))


def toxicity_score(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """The chance that each text is toxic, for any DataFrame of texts; null counts as empty."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        theta, bias = shared.value
        for batch in batches:
            yield pa.array(_sigmoid(score_rows(batch, theta, mean=False) + bias))

    return score.asNondeterministic()(text)
