"""The queries over whole tables, on small tables made up for the tests."""

import hashlib
import zlib

import numpy as np
import pytest
from terrastar.llm import byte_tokens, queries
from terrastar.session import new_run_dir
from tests.llm.test_lexical_search import _by_hand as ranked_by_hand
from tests.llm.test_prefix_trie import _by_hand as trie_by_hand

ITEM = "which river flows past the old stone mill near the village of Arden"
STORY = "a quiet morning in the harbour where boats rock and gulls call over the cold grey water until noon comes slowly "
DOCS = [(1, STORY + "one"), (2, STORY + "two"), (3, None), (4, "12345 !!"), (5, f"Question: {ITEM}? Nobody knows, said the miller."),
        (6, "the cat sat on the warm wall and watched seven sparrows argue about crumbs"), (7, "")]
TURNS = [(c, t, "user" if t % 2 == 0 else None, f"text {(c * t) % 3}") for c in range(12) for t in range(c % 4 + 1)]


@pytest.fixture(scope="module")
def folder(spark):
    path = new_run_dir(spark, "tables")
    docs = [(i, t, "en" if t and t[0].isalpha() else None, "made up", len(t or "")) for i, t in DOCS]
    tables = {"documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "benchmark": ([(1, ITEM), (2, "seven sparrows")], "item_id bigint, text string"),
              "conversations": (TURNS, "conv_id bigint, turn bigint, role string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_encoding_digests(spark, folder):
    encoder = byte_tokens.rank_encoder("$TOKENIZER_DIR/byte_bpe_50k.tiktoken", byte_tokens.PIECES).tokenizer
    expected = []
    for i, text in DOCS:
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, queries.encode_and_decode(spark, folder).collect())) == expected


def test_ranking_columns(spark, folder):
    got = queries.rank_documents_for_benchmark(spark, folder)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == ranked_by_hand([(1, ITEM), (2, "seven sparrows")], DOCS, 50)


def test_conversations_start_like_the_first_of_their_group(spark, folder):
    edits = {c: (c - c % 5, zlib.crc32(str(c).encode()) % 9) for c in range(12)}
    got = queries.trace_shared_prefixes(spark, folder).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == trie_by_hand(TURNS, edits)
