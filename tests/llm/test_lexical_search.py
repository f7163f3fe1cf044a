"""Ranked search against scores worked out term by term."""

import math
import random
import re
from collections import Counter

from terrastar.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _by_hand(queries, docs, top):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(str(item), set()).update(_terms(text))
    found = []
    for item, terms in asked.items():
        scored = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in terms if bag[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def _check(spark, queries, docs, **options):
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    held = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5)
    got = lexical_search.search_documents(spark, asked, held, **options).collect()
    assert sorted(map(tuple, got)) == _by_hand(queries, docs, options.get("top", 50))


def test_matches_scores_by_hand(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PLACES", 7)  # many terms share a place
    monkeypatch.setattr(lexical_search, "_ROWS", 16)
    rng = random.Random(3)
    words = ["the", "The", "café", "CAFÉ", "Ünit", "x1", "2", "日本", "rare", "_", "-", "a.b", "\n"] + [f"w{i}" for i in range(30)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([0, 1, 5, 40]))) for i in range(-100, 200)] + [(None, text(9)), (500, None), (501, ""), (502, "the " * 5000)]
    docs += [(1000 + i, "rare rare w1") for i in range(20)] + docs[:3]
    queries = [(i, text(6)) for i in range(12)] + [(3, "rare"), (20, None), (21, "..."), (22, "unheard"), (None, "the"), (23, "rare w1")]
    _check(spark, queries, docs, top=5)
    _check(spark, queries, docs, top=50, block_bytes=100)


def test_empty_tables(spark):
    _check(spark, [], [(1, "a")])
    _check(spark, [(1, "a")], [])
    _check(spark, [(1, "a")], [(1, "a"), (2, "a")])
