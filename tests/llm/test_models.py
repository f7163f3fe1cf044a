"""Trained operators on invented rows: held-out accuracy, odd rows and empty tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrastar.llm import language_id, quality, toxicity

#: Invented vocabularies; "grumble" and "sneer" stand for insults.
PLAIN = "river stone cloud window garden market letter summer kitchen bridge engine paper".split()
OTHER = "fenêtre été jardin où élève marché lettre âge cuisine forêt moteur papier".split()
ODD = [None, "", " \n ", "12 34 !!", "x", "river " * 30_000]


def _texts(seed, n, words, extra=(), share=0.0):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(extra) if len(extra) and rng.random() < share else rng.choice(words) for _ in range(40)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(t, "en") for t in _texts(0, 150, PLAIN)] + [(t, "fr") for t in _texts(1, 150, OTHER)] + [("river", None), (None, "de")]
    docs = spark.createDataFrame([(i, t, l, 0.5) for i, (t, l) in enumerate(rows)], "doc_id bigint, text string, lang string, score double")
    model = language_id.train_language_model(docs.filter("doc_id % 3 != 0"))
    assert model.languages == ["en", "fr"]
    got = docs.select("doc_id", "lang", language_id.predict_language(spark, model, F.col("text")).alias("p")).filter("doc_id % 3 = 0 AND lang IS NOT NULL")
    assert got.filter("p.lang != lang OR p.score NOT BETWEEN 0.5 AND 1").count() == 0
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string")
    found = [r["p"]["lang"] for r in odd.select("id", language_id.predict_language(spark, model, F.col("text")).alias("p")).orderBy("id").collect()]
    assert found[:4] == ["und"] * 4 and found[5] == "en" and found[4] in ("en", "fr")
    none = language_id.train_language_model(docs.limit(0))
    assert {r["p"]["lang"] for r in odd.select(language_id.predict_language(spark, none, F.col("text")).alias("p")).collect()} == {"und"}


def test_code_lengths_follow_the_context_trees():
    """One training text "abab": costs by hand with escape method C."""
    grams = language_id._grams(__import__("pyarrow").array(["abab"]), 1)[0]
    keys, n = np.unique(grams, return_counts=True)
    model = language_id.ByteModel(["x"], np.zeros(len(keys), int), keys, n, 1)
    # After "a" came b twice (one kind): 2/3. After the start came a once: 1/2. "c" escapes twice.
    assert model.bits(__import__("pyarrow").array(["ab"]))[0, 0] == pytest.approx(-np.log2(1 / 2) - np.log2(2 / 3), abs=1e-5)
    assert model.bits(__import__("pyarrow").array(["ac"]))[0, 0] == pytest.approx(-np.log2(1 / 2) - np.log2(1 / 3) - np.log2(2 / 6) + 8, abs=1e-5)


def test_toxic_texts_are_found_from_positive_examples_alone(spark):
    toxic = _texts(2, 300, PLAIN, ["grumble", "sneer"], 0.15)
    rows = [(i, t, int(i < 300)) for i, t in enumerate(toxic + _texts(3, 1500, PLAIN))]
    docs = spark.createDataFrame([(i, t, y, "en") for i, t, y in rows], "doc_id bigint, text string, toxic int, lang string")
    learn = docs.filter("doc_id % 4 != 0")
    model = toxicity.train_toxicity(learn, learn.filter("toxic = 1 AND doc_id % 2 = 1"), prior=1 / 6)
    got = docs.filter("doc_id % 4 = 0").select("toxic", toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    right = got.filter((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 0.95 * got.count()
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(toxicity.toxicity_score(spark, model, F.col("text")).alias("s"))
    assert odd.filter("s BETWEEN 0 AND 1").count() == len(ODD)
    none = toxicity.train_toxicity(docs.limit(0), docs.limit(0), prior=0.2)
    assert none[1] == pytest.approx(np.log(0.25))


def test_grades_keep_their_order(spark):
    rows = [(t, g) for g, share in enumerate((0.5, 0.2, 0.0)) for t in _texts(10 + g, 250, PLAIN, ["###", "$$$"], share)]
    docs = spark.createDataFrame([(i, t, g, g) for i, (t, g) in enumerate(rows)], "doc_id bigint, text string, grade int, expected int")
    model = quality.train_quality(docs.select("doc_id", "text"), docs.filter("doc_id % 3 != 0").select("doc_id", "grade"), grades=3)
    assert model[1][0] < model[1][1]
    got = docs.filter("doc_id % 3 = 0").select("grade", quality.grade_texts(spark, model, F.col("text")).alias("g"))
    assert got.filter("abs(g.expected - grade) < 0.5").count() >= 0.85 * got.count()
    assert got.filter("g.reaches[0] < g.reaches[1]").count() == 0
    none = quality.train_quality(docs.select("doc_id", "text"), docs.select("doc_id", "grade").limit(0), grades=3)
    even = docs.limit(3).select(quality.grade_texts(spark, none, F.col("text")).alias("g")).collect()
    assert all(r["g"]["expected"] == pytest.approx(1.0) for r in even)
