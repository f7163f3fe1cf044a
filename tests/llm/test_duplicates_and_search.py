"""Near duplicates, repeated passages and vector search against brute force on small rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from terrastar.llm import jaccard_join, suffix_dedup, vector_search
from terrastar.llm.components import connected_components


def _corpus():
    """Invented texts: chains of edited copies, exact copies, shared passages and odd rows."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for size in (3, 6, 12, 30, 90, 300):
        text = list(rng.choice(words, size))
        for _ in range(12):  # each copy has a few more edits than the one before
            texts.append(" ".join(text))
            text = list(text)
            text[rng.integers(size)] = str(rng.choice(words))
    passage = " ".join(rng.choice(words, 40))
    texts += [f"{' '.join(rng.choice(words, 30))} {passage} {' '.join(rng.choice(words, n))}" for n in range(1, 60, 4)]
    texts += texts[::9] + [None, "", " \t ", "one", "ONE", "one two", "é" * 70, "x" + "é" * 60, passage[:49], passage[3:53], "a" * 20_000, "a" * 300]
    return [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]


def _groups(rows):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_match_all_pairs(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, digest int").repartition(5)
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(spark, docs).collect()}
    assert got == _groups(rows)
    assert jaccard_join.near_duplicates(spark, docs.limit(0)).count() == 0


def test_groups_of_changed_copies_and_a_common_line_match_all_pairs(spark):
    """Invented texts: copies changed so much that many link to few others, and texts with one line in common."""
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]
    first, line, texts = rng.choice(words, 80), list(rng.choice(words, 12)), []
    for n in range(120):
        copy = first.copy()
        copy[rng.integers(0, 80, n % 5)] = rng.choice(words, n % 5)
        texts.append(" ".join(copy))
    texts += [" ".join(line + list(rng.choice(words, n % 7))) for n in range(60)]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(spark, docs).collect()} == _groups(rows)


def test_much_changed_copies_are_told_apart_without_a_row_per_pair(spark, monkeypatch):
    """Invented texts: near copies of one text, and copies changed too much to link with any."""
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in range(5000)]
    first, texts = rng.choice(words, 200), []
    for n in range(200):
        copy, changes = first.copy(), 8 if n % 4 == 0 else n % 3
        copy[rng.choice(200, changes, replace=False)] = rng.choice(words, changes)
        texts.append(" ".join(copy))
    written, store = {}, jaccard_join.stored

    def counted(spark, rows, path):
        rows = store(spark, rows, path)
        written[path.rsplit("/", 1)[1]] = rows.count()
        return rows

    monkeypatch.setattr(jaccard_join, "stored", counted)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(spark, docs).collect()} == _groups(rows)
    assert written["other-pairs"] < len(texts)


def test_sets_are_dealt_to_as_few_blocks_as_hold_them(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 10)
    # 30 sets have list 1 as their longest; 5 of the 25 sets of list 2 are in no longer one.
    rows = [(1, digest, 30) for digest in range(30)] + [(2, digest, 25) for digest in range(10, 35)]
    blocks = dict(map(tuple, jaccard_join._blocks(spark.createDataFrame(rows, "key bigint, digest bigint, length bigint")).collect()))
    assert len(blocks) == 35 and len({blocks[d] for d in range(30)}) == 3 and len({blocks[d] for d in range(30, 35)}) == 1


def test_commoner_shingles_come_later_however_many_documents(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PLACES", 16)
    seen = lambda *rows: jaccard_join._commonness(spark.createDataFrame(rows, "digest bigint, n bigint")).tolist()
    levels = seen((1, 2), (2, 5), (19, 90))
    assert 0 < levels[1] < levels[2] < levels[3] and not any(levels[4:])
    assert [at for at, level in enumerate(seen(*[(i, 2) for i in range(8)], (9, 30), (10, 40))) if level] == [9, 10]


def test_small_sets_meet_under_pairs_and_large_ones_under_single_keys():
    assert jaccard_join.subset_boundary(1, 0.75) < jaccard_join.subset_boundary(100, 0.75)
    rng = np.random.default_rng(0)
    for n in range(1, 40):
        for small in (0, 8, 20):
            x = rng.choice(10**6, n, replace=False).astype(np.uint64)
            y = np.concatenate([x[: -(-3 * n // 4)], rng.choice(10**6, (n - -(-3 * n // 4)) // 3, replace=False).astype(np.uint64) + np.uint64(10**7)])
            if 100 * len(np.intersect1d(x, y)) < 75 * len(np.union1d(x, y)):
                continue
            a, b = (jaccard_join.keys_of(np.unique(s), np.zeros(len(s), int), 0.75, small)[0] for s in (x, y))
            assert len(np.intersect1d(a, b))


def _cut(rows, length):
    seen, out = {}, {}
    for i, t in sorted(rows):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - length + 1):
            if seen.setdefault(raw[p:p + length], i) < i:
                gone[p:p + length] = True
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        out[i] = (int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [30, 50])
def test_cuts_match_a_plain_search(spark, length):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id bigint, text string, id string").repartition(5)
    got = suffix_dedup.remove_repeats(spark, docs, length=length)
    assert got.columns == ["doc_id", "text", "id", "deduplicated"]
    found = {r["doc_id"]: (r["deduplicated"]["n_removed"], r["deduplicated"]["n_spans"], hashlib.sha256(r["deduplicated"]["kept"]).hexdigest()) for r in got.collect()}
    assert found == _cut(rows, length)
    assert suffix_dedup.remove_repeats(spark, docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)]
    got = {r[0]: r[1] for r in connected_components(spark, spark.createDataFrame(path + star + [(5, 5)], "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 340)]}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [None] + [1.0] * 15), (4004, [1.0]), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = vector_search.nearest_neighbours(spark, table, table.filter("vec_id % 20 = 0"), k=10, list_size=100).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, near in found.items():
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(score, 9))) if i != q][:10]
        assert sorted(near) == list(range(1, 11))
        assert all(s == pytest.approx(score[i], abs=1e-9) for i, s in near.values())
        hits += len({i for i, _ in near.values()} & set(best))
        tied = [near[r] for r in range(1, 11)]
        assert all(a[1] > b[1] or a[0] < b[0] for a, b in zip(tied, tied[1:]))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_spread_over_many_lists(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 64))  # without clusters, in 625 lists
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})).repartition(8)
    found = vector_search.nearest_neighbours(spark, table, table.filter("vec_id % 40 = 0"), list_size=32).toArrow()
    near = set(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist()))
    best = {(q, int(i)) for q in range(0, len(vectors), 40) for i in np.argsort(-(vectors @ vectors[q]))[1:21]}
    assert len(near) == len(best) and len(near & best) >= 0.9 * len(best)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    got = [tuple(r) for r in vector_search.nearest_neighbours(spark, table, table).orderBy("query_id", "rank").collect()]
    assert got == [(1, 1, 2, 0.5), (1, 2, 3, 0.5), (2, 1, 1, 0.5), (2, 2, 3, 0.5), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]
    assert vector_search.nearest_neighbours(spark, table.limit(0), table).count() == 0
