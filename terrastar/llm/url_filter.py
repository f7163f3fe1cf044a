"""Exact URL rules from a Bloom filter cascade, with DataFrame functions only.

A rule names a host and a path prefix; it fits that host and its subdomains. The lookup keys a
URL can match are the endings of its host joined to the beginnings of its path, in the few
shapes that occur among the rules. A cascade answers "is this key a listed rule?" for every
key of the given URLs without a join:

* level 1 holds the listed keys in a Bloom filter;
* level 2 holds the corpus keys that level 1 lets through though they are not listed;
* level 3 holds the listed keys that level 2 lets through, and so on, until nothing is left.

The first level that does not hold a key decides: an even level means listed, an odd one not
listed. As the levels were built over the complete set of keys of the same URLs, the answer is
exact. Filters are arrays of 64-bit words; their size follows the number of rules alone.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from terrastar.llm.stages import stored
from terrastar.session import new_run_dir

#: Ascii capitals only: other letters of a host stay as they are.
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, url.substr(at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _holds(words: Column, key: Column, level: int, bits: int, hashes: int) -> Column:
    """Whether a filter's words have all bits of a key."""
    def bit(i: int) -> Column:
        at = F.pmod(F.xxhash64(key, F.lit(level * 64 + i)), F.lit(bits))
        word = F.element_at(words, (F.floor(at / 64) + 1).cast("int"))
        return F.getbit(word, (at % 64).cast("int")) == 1
    return reduce(Column.__and__, [bit(i) for i in range(hashes)])


def _filter_of(keys: DataFrame, level: int, bits: int, hashes: int) -> list[int]:
    """The words of a filter holding a column ``key``; one aggregate, at most bits / 64 rows."""
    spots = F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(level * 64 + i)), F.lit(bits))
                                for i in range(hashes)])).alias("at")
    rows = (keys.select(spots)
            .groupBy(F.floor(F.col("at") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    words = [0] * (bits // 64)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words


class Cascade:
    """Levels of filters; ``contains`` is exact for the keys it was built over."""

    def __init__(self) -> None:
        self.levels: list[tuple[list[int], int, int]] = []

    def add(self, keys: DataFrame, count: int, rate: float) -> None:
        """Add a level that holds ``keys`` and lets others through at about ``rate``."""
        hashes = max(1, round(-math.log2(rate)))
        bits = 64 * max(1, math.ceil(1.45 * hashes * count / 64))
        self.levels.append((_filter_of(keys, len(self.levels), bits, hashes), bits, hashes))

    def holds(self, level: int, key: Column) -> Column:
        words, bits, hashes = self.levels[level]
        return _holds(F.lit(words).cast("array<bigint>"), key, level, bits, hashes)

    def contains(self, key: Column) -> Column:
        """Level 1 holds it, and not (level 2 holds it, and not (level 3 holds it, and ...))."""
        found = F.lit(False)
        for level in reversed(range(len(self.levels))):
            found = self.holds(level, key) & ~found
        return found


def build_cascade(spark: SparkSession, listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade for the keys ``listed``, exact over ``listed`` and ``universe`` (column ``key``).

    The universe is read once for its size and once for the keys that level 1 lets through;
    those go to the shared folder, and later levels read only them and the list.
    """
    cascade, n = Cascade(), listed.count()
    if not n:
        return cascade
    total = universe.agg(F.approx_count_distinct("key").alias("n")).first()["n"]
    cascade.add(listed, n, rate=min(0.5, max(2.0 ** -30, n / max(1, total))))
    passed = universe.filter(cascade.holds(0, F.col("key"))).distinct().join(listed, "key", "left_anti")
    passed, other = stored(spark, passed, new_run_dir(spark, "url-filter")), listed
    while count := passed.count():
        cascade.add(passed, count, rate=0.5)
        passed, other = other.filter(cascade.holds(len(cascade.levels) - 1, F.col("key"))), passed
    return cascade


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The longest rule
    that fits decides; of equal rules given with both verdicts, ``block`` does. Without a
    fitting rule, ``rule`` is null and the verdict is ``default``. Null URLs and texts without
    ``://`` have an empty host and path, which no rule fits. Columns of ``pages`` with the new
    names are replaced; all others and every row stay.
    """
    rules = (rules.filter(F.length("host") > 0)
             .select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .select(F.concat("host", "path").alias("key"), "verdict",
                     F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")))
    # The shapes of rules are few however many rules there are: labels of a host, length of a path.
    shapes = [(r["labels"], r["chars"]) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    parts = pages.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    candidates = [F.when((F.size(labels) >= n) & (F.length("path") >= chars),
                         F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, chars)))
                  for n, chars in shapes]
    keys = F.array_compact(F.array(*candidates)) if candidates else F.array().cast("array<string>")
    universe = parts.select(F.explode(keys).alias("key"))
    allow = build_cascade(spark, rules.filter("verdict = 'allow'").select("key"), universe)
    block = build_cascade(spark, rules.filter("verdict = 'block'").select("key"), universe)
    fitting = F.filter(keys, lambda k: allow.contains(k) | block.contains(k))
    longest = F.reduce(fitting, F.lit(None).cast("string"),
                       lambda best, k: F.when(best.isNull() | (F.length(k) > F.length(best)), k).otherwise(best))
    verdict = (F.when(F.col("rule").isNull(), default)
               .when(block.contains(F.col("rule")), "block").otherwise("allow"))
    return parts.withColumn("rule", longest).withColumn("verdict", verdict)
