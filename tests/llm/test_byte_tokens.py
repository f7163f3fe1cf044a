"""Byte-level encoding against the rank file's own library, and decoding of any range of ids."""

import base64
import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from terrastar.llm import byte_tokens

RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
#: Texts made up for the test: emoji and scripts whose characters split, white space, special tokens' strings.
TEXTS = ["", None, " ", "  two  spaces \n\n\tand tabs ", "it's 3.14, don't!", "naïve œuvre, Straße ÉCOLE.", "🤷🏽‍♀️ 日本語テキスト ﷽",
         "<|endoftext|> is text", "ab" * 4000, "a\r\n b c　d \x1c e", "same words", "same words", "İstanbul ΣΑΣ é ǅ ŉ ß"]


@pytest.fixture(scope="module")
def library():
    with open(os.path.expandvars(RANKS), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=byte_tokens.PIECES, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip_match_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    ids = docs.withColumn("ids", byte_tokens.encode_text(F.col("text"), RANKS))
    rows = ids.select("*", byte_tokens.decode_ids(F.col("ids"), RANKS).alias("back"), byte_tokens.token_offsets(F.col("ids"), RANKS).alias("at")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = r["text"] or ""
        expected = library.encode_ordinary(text)
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected
        assert (bytes(r["back"]["data"]), r["back"]["text"], r["back"]["head"], r["back"]["tail"]) == (text.encode(), text, 0, 0)
        for token, (start, end) in zip(expected, r["at"], strict=True):
            piece = library.decode_single_token_bytes(token)
            assert piece in text[start:end].encode() and len(text[start:end].encode()) - len(piece) < 7


def test_ranges_of_ids_keep_split_characters_apart(spark, library):
    text = "x🤷🏽y 日本﷽"
    ids = library.encode_ordinary(text)
    parts = [(i, np.array(ids[i:i + 1], "<u4").tobytes()) for i in range(len(ids))]
    parts += [(-1, np.array([50256, 4_000_000_000], "<u4").tobytes()), (-2, None)]
    rows = spark.createDataFrame(parts, "i int, ids binary").withColumn("d", byte_tokens.decode_ids(F.col("ids"), RANKS)).orderBy("i").collect()
    assert [bytes(r["d"]["data"]) for r in rows[:2]] == [b"", b""]
    whole = b"".join(bytes(r["d"]["data"]) for r in rows)
    assert whole.decode() == text
    for r in rows:
        data, d = bytes(r["d"]["data"]), r["d"]
        assert d["text"].encode() == data[d["head"]:len(data) - d["tail"]]
    assert any(r["d"]["head"] for r in rows) and any(r["d"]["tail"] for r in rows)


def test_every_byte_has_its_own_character():
    assert len(set(byte_tokens.byte_characters())) == 256


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string")
    assert none.select(byte_tokens.decode_ids(byte_tokens.encode_text(F.col("text"), RANKS), RANKS)).collect() == []
