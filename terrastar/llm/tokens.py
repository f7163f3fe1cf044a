"""Token ids of whole text columns with a public tokenizer, one lookup per distinct word."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from terrastar.llm.textops import kept_model, slices

#: A space between white space (or at an end beside it) can share a token with its neighbours.
_JOINED_SPACE = r"(^|[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]) ([\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]|$)"
_ENCODED_BYTES = 4 << 20
_MAX_WORDS = 300_000
#: Words in one call of the tokenizer, and of its model.
_JOINED_WORDS, _LOOKED_UP = 50, 2000
#: ASCII punctuation without the apostrophe, which can begin a piece with letters.
_MARKS = string.punctuation.replace("'", "")


def encoder(path: str) -> "TokenEncoder":
    """This process's encoder of a tokenizer file; the path may hold environment variables."""
    return kept_model(("tokenizer", path), lambda: TokenEncoder(os.path.expandvars(path)))


def _gathered(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ids of the given rows one after another, where each row has ``sizes`` ids from ``starts`` on."""
    own = sizes[rows]
    ends = np.cumsum(own)
    return ids[np.repeat(starts[rows] - (ends - own), own) + np.arange(int(own.sum()))]


class TokenEncoder:
    """Encodes text columns as ``Tokenizer.encode(text, add_special_tokens=False)`` would.

    The tokenizers of this kind never let a token span the start of a spaced word, so a text's
    ids are those of its words in a row. Each distinct word is encoded once and kept, up to a
    bounded number of words; when they get too many, those that several batches held stay.
    Texts where that does not hold (runs of white space around a space, special tokens'
    strings) are encoded whole.
    """

    def __init__(self, source: str | Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(source) if isinstance(source, str) else source
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_JOINED_SPACE, *map(re.escape, special)])
        # What the tokenizer's first steps make of a word's space and of each Latin letter.
        self.mark = self._pieces(" Ab")[-1][:-2]
        single = {c: p[0] for c in map(chr, range(0x250)) if c.isalpha() and len(p := self._pieces(c)) == 1}
        self.letters = str.maketrans(single)
        self.plain = re.compile(f" [{''.join(single)}]+[{re.escape(_MARKS)}]{{0,3}}")
        self.marks: dict[str, list[int]] = {}
        # Whether a line feed between words does what a space does.
        self.feeds = self._pieces("a\nb.\n\nc") == self._pieces("a b. c")
        # A special token that leaves its neighbours as they are: its id and string.
        self.between = next(((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()
                             if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)), None)
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 12, np.int64)
        self.sizes = np.zeros(1 << 12, np.int64)
        self.batches = np.zeros(1 << 12, np.int64)
        self.used = 0

    def _forget_rare(self) -> None:
        """Keep at most half of the words allowed: those that most batches held, two at least."""
        words, held = list(self.rows), self.batches[:len(self.rows)]
        least = max(2, int(np.sort(held)[-_MAX_WORDS // 2]) + 1)
        kept = np.flatnonzero(held >= least)
        flat, sizes = _gathered(self.ids, self.starts, self.sizes, kept), self.sizes[kept]
        self._forget()
        self._add([words[i] for i in kept], flat, sizes)
        self.batches[:len(kept)] = held[kept] // 2

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of spaced words of Latin letters with at most a few punctuation marks after them.

        The tokenizer's first steps leave the letters in one piece and the marks in others, so
        words that differ in their marks, or in letters that these steps make equal, are looked up once.
        """
        places: dict[str, int] = {}
        bare = [w.rstrip(_MARKS) for w in words]
        letters = [places.setdefault(w[1:].translate(self.letters), len(places)) for w in bare]
        known, flat, sizes = self.tokenizer.model.tokenize, array("I"), array("q")
        pieces = [self.mark + piece for piece in places]
        for at in range(0, len(pieces), _LOOKED_UP):
            found = [*map(known, pieces[at:at + _LOOKED_UP])]
            sizes.extend(map(len, found))
            flat.extend(map(attrgetter("id"), chain.from_iterable(found)))
        marks = [w[len(b):] for w, b in zip(words, bare)]
        for run in dict.fromkeys(marks):
            places[run] = len(sizes)  # no letters, so no piece from above
            ids = self._marks(run)
            sizes.append(len(ids))
            flat.extend(ids)
        sizes = np.array(sizes, np.int64)
        rows = np.array([letters, [places[m] for m in marks]]).T.ravel()
        return _gathered(np.array(flat, np.uint32), np.cumsum(sizes) - sizes, sizes, rows), sizes[rows].reshape(-1, 2).sum(1)

    def _marks(self, run: str) -> list[int]:
        """Ids of punctuation marks right after a letter."""
        if run not in self.marks:
            self.marks[run] = [t.id for piece in self._pieces("a" + run)[1:] for t in self.tokenizer.model.tokenize(piece)]
        return self.marks[run]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words, each encoded by itself.

        The tokenizer takes what lies between two special tokens by itself, so one call can have
        many words with such a token after each.
        """
        if self.between is None:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes
        mark, text = self.between
        joined = [text.join([*words[k:k + _JOINED_WORDS], ""]) for k in range(0, len(words), _JOINED_WORDS)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        ends = ids == mark
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _keep(self, words: list[str]) -> None:
        """Encode words not seen before."""
        plain, other = [], []
        for w in words:
            (plain if self.plain.fullmatch(w) else other).append(w)
        if plain:
            self._add(plain, *self._encode_plain(plain))
        if other:
            self._add(other, *self._encode_words(other))

    def _add(self, words: list[str], flat: np.ndarray, sizes: np.ndarray) -> None:
        n, end = len(self.rows), self.used + len(flat)
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(words) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)])
            self.batches = np.concatenate([self.batches, np.zeros_like(self.batches)])
        self.ids[self.used:end] = flat
        self.sizes[n:n + len(words)] = sizes
        self.starts[n:n + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.rows.update(zip(words, range(n, n + len(words))))
        self.used = end

    def _rows_of(self, words: list[str]) -> np.ndarray:
        if new := [w for w in dict.fromkeys(words) if w not in self.rows]:
            self._keep(new)
        found = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        self.batches[found] += 1
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of rows in order: all ids in one array, and each row's number of ids."""
        for part in slices(texts, _ENCODED_BYTES):
            if len(self.rows) > _MAX_WORDS:
                self._forget_rare()
            yield self._encode(part)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False))
        own = {}
        if len(whole):
            for at in whole:
                own[int(at)] = np.array(self.tokenizer.encode(texts[int(at)].as_py(), add_special_tokens=False).ids, np.uint32)
            skip = np.ones(len(texts), bool)
            skip[whole] = False
            texts = pc.if_else(pa.array(skip), texts, "")
        if self.feeds:
            texts = pc.replace_substring(texts, "\n", " ")
        words = pc.split_pattern(texts, " ")
        bounds = words.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = pc.dictionary_encode(words.flatten())
        # A word has its space before it, but for a text's first word.
        spaced = self._rows_of([" " + w for w in coded.dictionary.to_pylist()])
        row = spaced[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
        first = bounds[:-1]
        row[first] = self._rows_of(coded.take(pa.array(first)).cast(pa.string()).to_pylist()) if len(first) else row[first]
        ids = _gathered(self.ids, self.starts, self.sizes, row)
        per_text = np.diff(np.concatenate([[0], np.cumsum(self.sizes[row])])[bounds])
        if own:
            cuts = np.concatenate([[0], np.cumsum(per_text)])
            ids = np.concatenate([own[i] if i in own else ids[cuts[i]:cuts[i + 1]] for i in range(len(texts))])
            for i, x in own.items():
                per_text[i] = len(x)
        return ids, per_text
