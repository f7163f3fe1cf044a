"""Token encoding, token files and packing against the tokenizer library and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from terrastar.llm import packing, token_files
from terrastar.llm.tokens import encoder
from terrastar.session import new_run_dir

FILES = ["$TOKENIZER_DIR/byte_bpe_50k.json", "$TOKENIZER_DIR/word_bpe_49k.json"]
#: Texts made up for the tests: white space of all kinds, special tokens' strings, other scripts.
ODD = ["", None, " ", "   ", "a  b", " a", "a ", "a \n b", "a\n\n b c", "it's a\tb  \n", "<|endoftext|> x y", "Σας ΟΔΟΣ e ́x",
       " \u3000b \x1c c", "x" * 5000, "don't 's 123 4 5!!", " \n", "日本語 テキスト", "same words", "same words"]


def _ids(path: str, text: str | None) -> list[int]:
    return encoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", FILES)
def test_word_lookup_gives_the_librarys_ids(path):
    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.text(alphabet=st.sampled_from("ab 'sé\n\t\u00a0.,1\u3000日"), max_size=30), max_size=4))
    def holds(texts):
        found = [(i.tolist(), n.tolist()) for i, n in encoder(path).encode(pa.array(texts, pa.string()))]
        assert sum((i for i, _ in found), []) == sum((_ids(path, t) for t in texts), [])
        assert sum((n for _, n in found), []) == [len(_ids(path, t)) for t in texts]

    holds()
    flat = [i for ids, _ in encoder(path).encode(pa.array(ODD)) for i in ids.tolist()]
    assert flat == sum((_ids(path, t) for t in ODD), [])


@pytest.mark.parametrize("path", FILES)
def test_words_with_punctuation_or_capitals_skip_the_tokenizers_first_steps(path, monkeypatch):
    encode, slow = encoder(path), []
    whole = encode._encode_words
    monkeypatch.setattr(encode, "_encode_words", lambda words: slow.extend(words) or whole(words))
    text = "Now zebras!! run; (Zebras?) zebras... don't $$$ Zébras_, x"  # made up for this test
    encode._forget()
    (ids, _), = encode.encode(pa.array([text]))
    assert ids.tolist() == _ids(path, text)
    assert set(slow) == {"Now", " (Zebras?)", " don't", " $$$"}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_words_round_trip(values):
    ids = np.array(values, np.uint64)
    words, escapes = token_files.pack(ids)
    assert token_files.unpack(words, escapes, len(ids)).tolist() == values


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(600, np.uint64))[0]) == 10


def test_token_files_read_back(spark):
    rows = [(i * 3 - 5, t) for i, t in enumerate(ODD)] + [(None, "no id"), (1000, "twice"), (1000, "twice")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, FILES[1], end_id=1)
    got = [tuple(r) for r in token_files.read_token_files(spark, path, with_ids=True).orderBy("start").collect()]
    assert [r[0] for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    at = 0
    texts = dict(rows)
    for doc_id, start, n, crc, ids in got:
        assert ids == _ids(FILES[1], texts[doc_id]) + [1]
        assert (start, n, crc) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += n


def test_token_files_of_no_documents(spark):
    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path, FILES[1], end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0


def _first_fit(counts: dict[int, int], capacity: int) -> int:
    """Sequences that first-fit decreasing needs."""
    free: list[int] = []
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        at = next((i for i, gap in enumerate(free) if gap >= size), None)
        if at is None:
            free.append(capacity - size)
        else:
            free[at] -= size
    return len(free)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40), max_size=25))
def test_every_piece_is_packed_within_capacity(counts):
    packed = packing.match_lengths(counts, 60)
    held = {}
    for n, sizes in packed:
        assert n > 0 and sum(sizes) <= 60
        for size in sizes:
            held[size] = held.get(size, 0) + n
    assert held == {s: n for s, n in counts.items() if n}
    assert sum(n for n, _ in packed) <= _first_fit(counts, 60) + 1


def test_large_pieces_pair_with_the_longest_that_fits():
    packed = packing.match_lengths({50: 1, 45: 1, 40: 1, 35: 1}, 90)
    assert sorted(tuple(sorted(s)) for _, s in packed) == [(35, 45), (40, 50)]


def test_documents_are_cut_and_placed(spark):
    rows = list(enumerate(ODD)) + [(100, "word " * 90), (101, "word " * 24), (None, "x"), (7, None)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id bigint, text string, length int")
    got = [r.asDict() for r in packing.pack_documents(spark, docs, FILES[0], end_id=2, capacity=25).collect()]
    bins, pieces = {}, {}
    for r in got:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for held in bins.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 25
    for doc_id, text in rows:
        if doc_id == 7:
            continue
        ids = _ids(FILES[0], text) + [2]
        first = (len(ids) - 1) % 25 + 1
        cuts = [0, *range(first, len(ids) + 1, 25)]
        want = [(k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(pieces[doc_id]) == want
    assert packing.pack_documents(spark, docs.limit(0), FILES[0], end_id=2).count() == 0


def test_one_model_is_kept_and_freed_when_another_operator_begins():
    from terrastar.llm import textops
    first = encoder(FILES[0])
    assert encoder(FILES[0]) is first
    encoder(FILES[1])
    assert len(textops._KEPT) == 1
    textops.forget_models()
    assert not textops._KEPT and encoder(FILES[0]) is not first
