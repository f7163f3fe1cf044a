"""Byte-level token ids from a rank file, and back to bytes and text.

A rank file lists tokens as bytes with their ids. The tokenizers library works on characters, so
every byte gets a character of its own; text is encoded through that table and decoding reverses
it. A token may then hold only part of a character, which decoding a range of ids takes care of.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from terrastar.llm.textops import kept_model
from terrastar.llm.tokens import TokenEncoder

#: Pieces that are encoded separately: endings, words, numbers and signs, each with the space before it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DECODED = "data binary, text string, head int, tail int"


def byte_characters() -> str:
    """The character that stands for each byte: printable ones for themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(spare)) for b in range(256))


def _ranks(path: str) -> dict[bytes, int]:
    with open(os.path.expandvars(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def rank_encoder(path: str, pieces: str) -> TokenEncoder:
    """An encoder with the tokens and ranks of a file."""
    ranks, names = _ranks(path), byte_characters()
    named = {token: token.decode("latin-1").translate(names) for token in ranks}
    # Any two tokens may merge into a third; those with the lowest rank merge first.
    merges = [(named[token[:cut]], named[token[cut:]]) for token in sorted(ranks, key=ranks.get)
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={named[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pieces), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return TokenEncoder(tokenizer)


class Decoder:
    """The bytes of a rank file's tokens, in tables."""

    def __init__(self, path: str):
        ranks = _ranks(path)
        tokens = [b""] * (max(ranks.values(), default=-1) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and how many each id has; unknown ids have none."""
        known = np.minimum(ids, len(self.sizes) - 1)  # the last place is empty
        sizes = self.sizes[known]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[known] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))], sizes


def _decoder(path: str) -> Decoder:
    return kept_model(("token bytes", path), lambda: Decoder(path))


def _packed(ids: pa.Array) -> Iterator[np.ndarray]:
    for value in ids:
        yield np.frombuffer(value.as_buffer(), "<u4") if value.is_valid else np.zeros(0, "<u4")


def encode_text(text: Column, path: str, pieces: str = PIECES) -> Column:
    """The text's token ids, packed as little-endian 32-bit numbers; a null text has none.

    ``path`` may hold environment variables, which each executor fills in. No text stands for a
    special token. ``pieces`` must begin a new piece at every space before a word.
    """
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_model(("ranks", path, pieces), lambda: rank_encoder(path, pieces))
        for batch in batches:
            found = []
            for ids, sizes in encoder.encode(batch):
                bounds = np.concatenate([[0], np.cumsum(sizes)]) * 4
                data = ids.astype("<u4").tobytes()
                found += [data[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.array(found, pa.binary())

    return encode(text)


def _split_ends(data: bytes) -> tuple[int, int]:
    """How many bytes at either end belong to a character that the other side completes."""
    head = next((i for i, b in enumerate(data[:3]) if b & 0xC0 != 0x80), min(3, len(data)))
    for back in range(1, min(3, len(data) - head) + 1):
        lead = data[-back]
        if lead & 0xC0 != 0x80:
            return head, back if lead >= 0xC0 and back < (2 if lead < 0xE0 else 3 if lead < 0xF0 else 4) else 0
    return head, 0


def decode_ids(ids: Column, path: str) -> Column:
    """What packed ids stand for: ``data``, their exact bytes, and ``text``, all whole characters.

    Ids cut out of a longer row can begin or end inside a character. Its bytes, ``head`` at the
    start and ``tail`` at the end, are in ``data`` but not in ``text``: joined to the neighbour's they
    make the character. Bytes that are no text at all come out as U+FFFD. Ids the file lacks,
    such as an end mark, stand for nothing; null decodes to nothing.
    """
    @F.arrow_udf(_DECODED)
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(path)
        for batch in batches:
            rows = []
            for own in _packed(batch):
                data = decoder.decode(own)[0].tobytes()
                head, tail = _split_ends(data)
                rows.append((data, data[head:len(data) - tail].decode("utf-8", "replace"), head, tail))
            data, text, head, tail = zip(*rows) if rows else ([], [], [], [])
            yield pa.StructArray.from_arrays([pa.array(data, pa.binary()), pa.array(text, pa.string()),
                                              pa.array(head, pa.int32()), pa.array(tail, pa.int32())], ["data", "text", "head", "tail"])

    return decode(ids)


def token_offsets(ids: Column, path: str) -> Column:
    """For each packed id of a whole text, the characters of the text it covers: ``start``, ``end``.

    A character split over several tokens counts for each of them.
    """
    @F.arrow_udf("array<struct<start: int, end: int>>")
    def offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(path)
        for batch in batches:
            starts, ends, counts = [], [], []
            for own in _packed(batch):
                data, sizes = decoder.decode(own)
                # Characters begun up to each byte; a token's first byte may continue one.
                begun = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                last = np.cumsum(sizes)
                first = last - sizes
                inside = (sizes > 0) & (np.append(data, 0)[first] & 0xC0 == 0x80)
                starts.append(begun[first] - inside)
                ends.append(begun[last])
                counts.append(len(own))
            flat = [pa.array(np.concatenate(part) if part else [], pa.int32()) for part in (starts, ends)]
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                           pa.StructArray.from_arrays(flat, ["start", "end"]))

    return offsets(ids)
