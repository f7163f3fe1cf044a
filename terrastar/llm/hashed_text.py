"""Hashed features of words, for linear text classifiers written in numpy.

Every distinct word of a batch is hashed once into a few features (itself, its beginning, its
ending and its shape), so a document's score is a sum over its distinct words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrastar.llm.textops import slices

BITS = 20
PER_WORD = 4
_REPEAT = tuple(zlib.crc32(f"repeat {i}".encode()) & ((1 << BITS) - 1) for i in range(PER_WORD))
_EDGES = re.compile(r"^\W+|\W+$")


def _features(word: str) -> tuple[int, ...]:
    """Four features: the bare word, its first five and last four characters, and its shape."""
    bare = _EDGES.sub("", word).lower()
    shape = "U" if word.isupper() else "L"
    parts = (f"w{bare}", f"p{bare[:5]}", f"s{bare[-4:]}", f"c{shape}{word[-2:] if not word[-2:].isalnum() else ''}")
    return tuple(zlib.crc32(p.encode("utf-8", "replace")) & ((1 << BITS) - 1) for p in parts)


def bags(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: their number, and the distinct words of each row.

    Words come as (row, word, count) with the features of word ``i`` in row ``i`` of the last
    array. Words are what white space separates.
    """
    for part in slices(texts):
        words = pc.split_pattern(pc.replace_substring_regex(part, r"\s+", " "), " ")
        bounds = words.offsets.to_numpy().astype(np.int64)
        coded = pc.dictionary_encode(words.flatten())
        names = coded.dictionary.to_pylist()
        # One more "word" stands for every word that repeats the one before it.
        features = np.array([_features(w) for w in names] + [_REPEAT], np.int64)
        row = np.repeat(np.arange(len(part)), np.diff(bounds))
        code = coded.indices.to_numpy().astype(np.int64)
        again = row[1:][(code[1:] == code[:-1]) & (row[1:] == row[:-1])]
        row, code = np.concatenate([row, again]), np.concatenate([code, np.full(len(again), len(names))])
        pairs, counts = np.unique(row * len(features) + code, return_counts=True)
        row, word = np.divmod(pairs, len(features))
        if "" in names:
            kept = word != names.index("")
            row, word, counts = row[kept], word[kept], counts[kept]
        yield len(part), row, word, counts, features


def examples(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row: the features of its distinct words (four in turn for each), and their counts."""
    for n, row, word, counts, features in bags(texts):
        cuts = np.searchsorted(row, np.arange(n + 1))
        for a, b in zip(cuts, cuts[1:]):
            yield features[word[a:b]].ravel(), counts[a:b]


class Rows:
    """Training rows, with the features that go with their targets.

    A feature is kept if its presence correlates with the target by more than ``least`` standard
    errors. Most words of a text are rare, and weights on them would only memorise rows.
    """

    def __init__(self, features: list[np.ndarray], weights: list[np.ndarray], target: np.ndarray, least: float = 4.0):
        seen, summed, n = np.zeros(1 << BITS), np.zeros(1 << BITS), len(features)
        target = target - target.mean()
        for f, y in zip(features, target):
            own = np.unique(f)
            seen[own] += 1
            summed[own] += y
        spread = np.sqrt(seen * (1 - seen / n) * max(target.var(), 1e-12))
        self.kept = np.flatnonzero(np.abs(summed) > least * np.maximum(spread, 1e-9))
        self.number = np.full(1 << BITS, len(self.kept), np.int64)
        self.number[self.kept] = np.arange(len(self.kept))
        self.features, self.weights = [], []
        for f, w in zip(features, weights):
            words = self.number[f].reshape(-1, PER_WORD)
            used = (words < len(self.kept)).any(1)
            self.features.append(words[used])
            self.weights.append(w[used])

    def batch(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features and weights of the words of some rows, and the place of each word's row."""
        sizes = np.array([len(self.weights[i]) for i in which])
        return (np.concatenate([self.features[i] for i in which]), np.concatenate([self.weights[i] for i in which]),
                np.repeat(np.arange(len(which)), sizes))

    def scores(self, theta: np.ndarray, batch: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
        features, weights, row = batch
        return np.bincount(row, theta[features].sum(1) * weights, n)

    def gradient(self, batch: tuple[np.ndarray, np.ndarray, np.ndarray], slope: np.ndarray) -> np.ndarray:
        """The gradient by feature weight, given the loss's slope by row score; the last weight stays 0."""
        features, weights, row = batch
        out = np.bincount(features.ravel(), np.repeat(slope[row] * weights, PER_WORD), len(self.kept) + 1)
        out[-1] = 0.0
        return out

    def spread(self, theta: np.ndarray) -> np.ndarray:
        """Weights by hashed feature."""
        full = np.zeros(1 << BITS, np.float32)
        full[self.kept] = theta[:-1]
        return full


class Adam:
    """Adam steps for one array of parameters."""

    def __init__(self, rate: float):
        self.rate, self.mean, self.square, self.n = rate, 0.0, 0.0, 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.n += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        return self.rate * (self.mean / (1 - 0.9**self.n)) / (np.sqrt(self.square / (1 - 0.999**self.n)) + 1e-8)


def score_rows(texts: pa.Array, theta: np.ndarray, mean: bool) -> np.ndarray:
    """Each text's sum of weights over distinct words, or the mean over all its words."""
    out = [np.zeros(0)]
    for n, row, word, counts, features in bags(texts):
        weight = theta[features].sum(1)[word]
        if mean:
            words = np.bincount(row, counts, n)
            out.append(np.bincount(row, weight * counts, n) / np.maximum(words, 1))
        else:
            out.append(np.bincount(row, weight, n))
    return np.concatenate(out)
