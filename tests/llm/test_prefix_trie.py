"""The prefix trie against one built from rebuilt conversations, turn by turn."""

import hashlib
import random
from collections import defaultdict

from terrastar.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def _by_hand(rows, edits):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [(r, t) for _, r, t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {c: own.get(edits[c][0], [])[:edits[c][1]] + ts[edits[c][1]:] if c in edits else ts for c, ts in own.items()}
    members = defaultdict(list)
    for c, ts in rebuilt.items():
        for d in range(len(ts) + 1):
            members[tuple(ts[:d])].append(c)
    found = {}
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(rebuilt[c]) == len(node))
        found[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
            sum(not any(m[:-1] == n for m in members if m) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


def _check(spark, rows, edits):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = spark.createDataFrame([(c, b, h) for c, (b, h) in edits.items()], "conv_id bigint, base bigint, head int")
    got = prefix_trie.prefix_trie(spark, turns, changed).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == (expected := _by_hand(rows, edits))
    assert len(got) == len(expected)


def test_matches_a_trie_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 2)  # several blocks even in short conversations
    rng = random.Random(5)
    # Turns made up for the test, with few texts so that many prefixes coincide.
    rows = [(c, t if rng.random() < .95 else None, rng.choice(["user", None]), rng.choice(["é", "b", "", None]), 7)
            for c in range(-8, 40) for t in range(rng.choice([1, 2, 3, 12]))]
    rows += [(None, 0, "user", "no conversation", 1), *rows[:5]]
    _check(spark, rows, {c: (c - c % 5 if c >= 0 else c + -c % 5, rng.randrange(9)) for c in range(-8, 30)} | {31: (999, 3), 32: (0, 0)})


def test_copies_a_long_conversation_and_empty_tables(spark):
    # Made-up turns: thirty copies, one of them going on, and one conversation over many blocks.
    same = [(c, t, "user", f"turn {t}", 0) for c in range(30) for t in range(3)] + [(4, 9, "user", "more", 0)]
    _check(spark, same + [(77, t, "user", "again", 0) for t in range(60)], {5: (77, 2), 6: (6, 100), 8: (404, 100)})
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(spark, empty, spark.createDataFrame([], "conv_id bigint, base bigint, head int")).collect() == []


def test_collisions_start_over(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MODULI", (31, 37, 41))
    _check(spark, [(c, 0, "user", f"text {c}", 0) for c in range(9)], {})
