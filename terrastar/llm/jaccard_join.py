"""Near-duplicate documents: an exact join on the Jaccard similarity of their word shingles.

Two sets of similarity ``t`` or more share most of their members, so with all shingles in one
global order (rare ones first) they share one of the first few of each. That gives the keys
under which sets meet, and the join treats sets by their size:

* large sets are listed under each of their first shingles, and lists are scanned for pairs;
* small sets are listed under each pair of their first shingles (subsets of a fixed size), which
  few other sets share, so their lists stay short. Pairs grow with the square of a set's size,
  and the boundary is where writing them costs more than the scans they save.

Meeting sets are compared by short sketches, which rule out most pairs, and then in full. Groups
of thousands of near copies would meet in millions of pairs, so it is done in three steps. First
every set is compared with one representative of each of its lists, which connects most of such a
group. Sets still outside the largest group of a list are compared with one of its members, a
different one in each list. Then all pairs are compared that are not yet connected, so no link
between different groups is lost. Documents with equal sets are one set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from terrastar.llm.components import connected_components
from terrastar.llm.stages import stored
from terrastar.llm.textops import forget_models, slices, text_bytes
from terrastar.session import new_run_dir

#: Places of the table that tells how common a shingle is, at most a quarter of them taken.
PLACES = 1 << 24
#: What writing and shuffling a key costs, in comparisons of two rows of a list.
KEY_COST = 20
#: In how many steps the share of rare shingles in a set is told.
RARE_BITS = 6
RARE_STEPS = 1 << RARE_BITS
#: Bits of the shortest sketch of a set.
SKETCH_BITS = 1024
#: About how many sets of a long list are compared together.
BLOCK = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are what ascii white space separates, A-Z folded. A text with fewer words than a
    shingle is one shingle; one without words has none.
    """
    for part in slices(texts):
        raw, bounds = text_bytes(part)
        space = _SPACE[raw]
        edge = ~space
        begins = edge.copy()
        begins[1:] &= space[:-1]
        begins[bounds[:-1][bounds[:-1] < len(raw)]] = edge[bounds[:-1][bounds[:-1] < len(raw)]]
        ends = edge.copy()
        ends[:-1] &= space[1:]
        last = bounds[1:][bounds[1:] > 0] - 1
        ends[last] = edge[last]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_RANDOM[_LOWER[raw]] * _powers(_BASE, len(raw)), dtype=np.uint64)])
        word = _mixed((sums[ends] - sums[begins]) * _powers(_INVERSE, len(raw) + 1)[begins])
        cuts = np.searchsorted(begins, bounds)
        joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for k in range(words):
            joined = (joined + word[k:len(word) - words + 1 + k]) * _BASE if len(joined) else joined
        joined = _mixed(joined)
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            elif b > a:
                yield _mixed((word[a:b] * _powers(_BASE, b - a)).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def _digest(members: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(_mixed(np.array([_mixed(members ^ _BASE).sum(dtype=np.uint64) + np.uint64(len(members))]))[0].astype(np.int64))


def _sketch(members: np.ndarray) -> bytes:
    """For each part of the hash range, whether an odd number of members is in it.

    A member that only one of two sets has changes one bit, so sketches differ in no more bits
    than the sets do in members. There are at least two parts for each member, and a power of
    two of them, so that a longer sketch folds into a shorter one.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(members)).bit_length())
    spots = (members & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(spots, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _differences(one: bytes, other: bytes) -> int:
    """The bits in which two sketches differ: at most the members that only one set has."""
    x, y = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _first(n: np.ndarray | int, least: float, more: int) -> int:
    """How many members hold the first ``more`` of those shared, if ``least`` of ``n`` are shared."""
    return min(n, n - int(np.ceil(least * n - 1e-9)) + more)


def keys_of(members: np.ndarray, rank: np.ndarray, t: float, small: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys a set is listed under, and for which of them a larger partner may be met there.

    ``rank`` has a place in the global order for each member (0 for all rare ones). Sets of up
    to ``small`` members have subset keys; the larger ones among them meet large sets too, and
    so have single keys as well.
    """
    n = len(members)
    order = np.lexsort((members, rank))
    members = members[order]
    keys, early = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    larger = 2 * t / (1 + t)  # at least this share is common with a partner that is no smaller
    if n > small or n >= t * (small + 1):
        k = _first(n, t, 1)
        keys.append(members[:k])
        early.append(np.arange(k) < _first(n, larger, 1))
    if 1 < n <= small:
        k = _first(n, t, 2)
        a, b = np.triu_indices(k, 1)
        keys.append(_mixed(members[a] * _BASE + members[b]))
        early.append(b < _first(n, larger, 2))
    elif n == 1 and n <= small:
        keys.append(_mixed(members))
        early.append(np.ones(1, bool))
    return np.concatenate(keys), np.concatenate(early)


def subset_boundary(mean_list: float, t: float) -> int:
    """The largest size up to which subset keys cost less than scanning lists of single keys."""
    size = 1
    while size < 1000:
        single, double = _first(size + 1, t, 1), _first(size + 1, t, 2)
        if double * (double - 1) / 2 * (KEY_COST + 1) > single * (KEY_COST + mean_list):
            return size
        size += 1
    return size


def _commonness(seen: DataFrame) -> np.ndarray:
    """How common shingles are, by the last bits of their hash: 0 for rare ones, else rising with
    the logarithm of their count.

    It orders shingles, so that sets are listed under their rarest. Were all below some share of
    the documents alike, their lists would grow with the number of documents. The table keeps
    its size; when more shingles repeat than it can tell apart, the least common count as rare.
    """
    counts, kept, least = seen.groupBy("n").count().toArrow().sort_by([("n", "descending")]), 0, 2
    for n, shingles in zip(counts["n"].to_pylist(), counts["count"].to_pylist()):
        kept += shingles
        if kept > PLACES // 4:
            least = n + 1
            break
    level = F.least(F.lit(255), F.floor(8 * F.log2("n"))).cast("int")
    common = (seen.filter(F.col("n") >= least).groupBy(F.col("digest").bitwiseAND(PLACES - 1).cast("int").alias("place"))
              .agg(F.max(level).alias("level")).toArrow())
    table = np.zeros(PLACES, np.uint8)
    table[common["place"].to_numpy()] = common["level"].to_numpy()
    return table


def _compare(docs: DataFrame, holders: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs of sets (a, b) that are similar enough, by their full sets."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_models()
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            kept = []
            for at in range(batch.num_rows):
                both = []
                for name, text in ((0, 2), (1, 3)):
                    digest = batch.column(name)[at].as_py()
                    if digest not in known:
                        members = next(shingle_sets(batch.column(text).slice(at, 1), words))
                        if _digest(members) != digest:  # another text under a repeated id
                            break
                        if len(known) > 500:
                            known.clear()
                        known[digest] = members
                    both.append(known[digest])
                if len(both) < 2:
                    kept.append(False)
                    continue
                same = len(np.intersect1d(*both, assume_unique=True))
                kept.append(100 * same >= percent * (len(both[0]) + len(both[1]) - same))
            yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out pairs whose sketches show too many differences; most pairs end here."""
        for batch in batches:
            sketches = zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())
            differ = np.fromiter((_differences(a, b) for a, b in sketches), np.int64, batch.num_rows)
            yield batch.select([0, 1, 2, 3]).filter(pa.array(differ * (100 + percent) <= batch.column(6).to_numpy() * (100 - percent)))

    of = lambda side: holders.select(F.col("digest").alias(side), F.col("id").alias(f"id_{side}"), F.col("n").alias(f"n_{side}"),
                                     F.col("sketch").alias(f"sketch_{side}"))
    text = lambda side: docs.select(F.col("id").alias(f"id_{side}"), F.col("text").alias(f"text_{side}"))
    left = (pairs.join(of("a"), "a").join(of("b"), "b")
            .select("a", "b", "id_a", "id_b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("n"))
            .mapInArrow(possible, "a bigint, b bigint, id_a bigint, id_b bigint"))
    return (left.join(text("a"), "id_a").join(text("b"), "id_b")
            .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a bigint, b bigint"))


def _may_link(one: str, other: str, percent: int) -> Column:
    """Whether two sets that meet under a key can be similar: by their sizes, and as the smaller
    one of a similar pair has the key early. Both are told by the columns named."""
    (n, early), (other_n, other_early) = ((F.floor(F.col(c) / 2), F.col(c) % 2 == 1) for c in (one, other))
    near = F.least(n, other_n) * 100 >= F.greatest(n, other_n) * percent
    return near & (early | (n > other_n)) & (other_early | (other_n > n))


def _pair(one: str, other: str) -> tuple[Column, Column]:
    return F.least(one, other).alias("a"), F.greatest(one, other).alias("b")


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists that hold sets of several groups, with each set's ``group`` and the list's ``main`` one.

    ``main`` names the group with the most sets in the list and one of these sets, another one in
    each list. ``length`` counts the list's sets.
    """
    of_key = Window.partitionBy("key")
    rows = (lists.join(groups, lists["digest"] == groups["node"], "left")
            .select("key", "digest", "size", F.coalesce("component", "digest").alias("group")).repartition("key"))
    return (rows.withColumn("sets", F.count("*").over(Window.partitionBy("key", "group")))
            .withColumn("main", F.max(F.struct("sets", "group", F.xxhash64("key", "digest").alias("pick"), "digest", "size")).over(of_key))
            .withColumn("low", F.min("group").over(of_key)).withColumn("high", F.max("group").over(of_key))
            .withColumn("length", F.count("*").over(of_key))
            .filter("low != high").select("key", "digest", "size", "group", "main", "length"))


def _blocks(mixed: DataFrame) -> DataFrame:
    """Each listed set's ``block``: about ``BLOCK`` of the sets that have the same longest list."""
    home = mixed.groupBy("digest").agg(F.max(F.struct("length", "key")).alias("home")).select("digest", F.col("home.key").alias("home"))
    sizes = home.groupBy("home").agg(F.count("*").alias("sets"))
    return home.join(sizes, "home").select("digest", F.xxhash64("home", F.pmod("digest", F.ceil(F.col("sets") / BLOCK))).alias("block"))


def _folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches of half the length, a row each."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def _open_pairs(mixed: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets (a, b) that meet under a key, are not connected yet and may be similar by
    their sizes and sketches.

    Every open pair has a set outside its list's main group. Lists grow with the number of
    documents, and the same sets meet in many of them. So neither pairs nor sets are written out
    for each list: the sets are dealt to blocks, it is noted which blocks meet in a list, and each
    pair of blocks is compared once, the outside sets of one with all of the other by their sketches.
    """
    blocks, outside = _blocks(mixed), mixed.filter("group != main.group")

    def listed(rows: DataFrame, name: str) -> DataFrame:
        """The blocks of each list, with the range of their sets' sizes and groups there."""
        n = F.floor(F.col("size") / 2)
        return (rows.join(blocks, "digest").groupBy("key", F.col("block").alias(name))
                .agg(F.min(n).alias(f"{name}_least"), F.max(n).alias(f"{name}_most"),
                     F.min("group").alias(f"{name}_low"), F.max("group").alias(f"{name}_high")))

    near = F.expr(f"asking_most * 100 >= block_least * {percent} AND block_most * 100 >= asking_least * {percent}")
    others = F.expr("least(asking_low, block_low) != greatest(asking_high, block_high)")
    meeting = listed(outside, "asking").join(listed(mixed, "block"), "key").filter(near & others).select("asking", "block").distinct()
    met = (outside.select("digest").distinct().join(blocks.withColumnRenamed("block", "asking"), "digest")
           .join(meeting, "asking").select("digest", "block"))
    sets = mixed.select("digest", "group").distinct().join(holders.select("digest", "n", "sketch"), "digest")
    columns = ["block", "asks", "digest", "group", "n", "sketch"]
    rows = (sets.join(blocks, "digest").withColumn("asks", F.lit(False)).select(columns)
            .union(sets.join(met, "digest").withColumn("asks", F.lit(True)).select(columns)))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's own sets come first and are kept, by the length of their sketches."""
        now, block = None, {}
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for at, asks, digest, group, size, sketch in zip(*(c.to_pylist() for c in batch.columns)):
                if at != now:
                    now, block = at, {}
                if not asks:
                    block.setdefault(len(sketch), []).append((digest, group, size, sketch))
                    continue
                one = np.frombuffer(sketch, np.uint64)[None]
                # Sets of similar sizes have sketches of the same length, or of half or twice that.
                for length in (len(sketch) // 2, len(sketch), 2 * len(sketch)):
                    if isinstance(members := block.get(length), list):
                        digests, groups, sizes, sketches = zip(*members)
                        members = block[length] = (np.array(digests), np.array(groups), np.array(sizes),
                                                   np.frombuffer(b"".join(sketches), np.uint64).reshape(len(digests), -1))
                    if members is None:
                        continue
                    digests, groups, sizes, sketches = members
                    x = _folded(one) if length < len(sketch) else one
                    y = _folded(sketches) if length > len(sketch) else sketches
                    differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                    partners = digests[(groups != group) & (differ * (100 + percent) <= (sizes + size) * (100 - percent))
                                       & (np.minimum(sizes, size) * 100 >= np.maximum(sizes, size) * percent)]
                    found.append(np.sort(np.column_stack([np.full(len(partners), digest), partners]), axis=1))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(similar, "a bigint, b bigint").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Per document its set's size and group: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked when their shingle sets have ``percent`` or more of their union in
    common; a group is everything reachable by links, named by its smallest id. Documents
    without words have no shingles and are groups of their own. Rows with a null id are left
    out; rows that share an id are judged each by its own text.
    """
    t = percent / 100
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    folder = new_run_dir(spark, "near-duplicates")
    facts = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.int64()), ("sketch", pa.binary())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, then a row (without id) per shingle that several documents of a batch have."""
        forget_models()
        for batch in batches:
            ids, at, seen = batch.column(0), 0, [np.zeros(0, np.uint64)]
            for part in slices(batch.column(1)):
                sets = list(shingle_sets(part, words))
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(sets)), pa.array([len(x) for x in sets], pa.int64()),
                                                  pa.array([_digest(x) for x in sets], pa.int64()), pa.array([_sketch(x) for x in sets], pa.binary())], schema=facts)
                at += len(sets)
                seen.extend(sets)
            members, n = np.unique(np.concatenate(seen), return_counts=True)
            often = n > 1
            yield pa.RecordBatch.from_arrays([pa.nulls(int(often.sum()), pa.int64()), pa.array(n[often], pa.int64()),
                                              pa.array(members[often].astype(np.int64)), pa.nulls(int(often.sum()), pa.binary())], schema=facts)

    found = stored(spark, docs.mapInArrow(measure, "id bigint, n bigint, digest bigint, sketch binary"), f"{folder}/facts")
    sets = found.filter("id IS NOT NULL")
    size = sets.agg(F.count("*").alias("docs"), F.sum("n").alias("members")).first()
    seen = found.filter("id IS NULL").groupBy("digest").agg(F.sum("n").alias("n"))
    mean_list = 1 + (seen.agg(F.sum(F.col("n").cast("double") ** 2).alias("s")).first()["s"] or 0) / max(1, size["members"] or 0)
    shared = spark.sparkContext.broadcast(_commonness(seen))
    small = subset_boundary(mean_list, t)

    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_models()
        common = shared.value
        for batch in batches:
            for part in slices(batch.column(0)):
                rows, done = [], set()
                for members in shingle_sets(part, words):
                    digest = _digest(members)
                    if not len(members) or digest in done:
                        continue
                    done.add(digest)
                    rank = common[members & np.uint64(PLACES - 1)]
                    keys, early = keys_of(members, rank, t, small)
                    rare = RARE_STEPS * int((rank == 0).sum()) // (len(members) + 1)
                    rows.append((keys, np.full(len(keys), digest), 2 * (RARE_STEPS * len(members) + rare) + early))
                if rows:
                    keys, digests, sizes = map(np.concatenate, zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(digests), pa.array(sizes)], ["key", "digest", "about"])

    # Only keys that different sets have matter. Each row gets one set of its key with about its
    # size, which stands for the others of the list in the first comparison: the one with the
    # least share of rare shingles. In a large group of copies that is one with few changes, which
    # links to most others, while two much changed copies often don't link to each other.
    n, rare = F.shiftright("about", 1 + RARE_BITS), F.shiftright("about", 1).bitwiseAND(RARE_STEPS - 1)
    size = (2 * n + F.col("about").bitwiseAND(1)).alias("size")
    band = F.floor(F.log(n) / float(-np.log(t))).alias("band")
    of_key, of_band = Window.partitionBy("key"), Window.partitionBy("key", "band")
    listed = (docs.select("text").mapInArrow(list_sets, "key bigint, digest bigint, about bigint")
              .repartition("key").select("key", "digest", size, rare.alias("rare"), band)
              .withColumn("chief", F.min(F.struct("rare", "digest", "size")).over(of_band))
              .withColumn("low", F.min("digest").over(of_key)).withColumn("high", F.max("digest").over(of_key))
              .filter("low != high").select("key", "digest", "size", "chief"))
    lists = stored(spark, listed, f"{folder}/lists")
    holders = sets.groupBy("digest", "n", "sketch").agg(F.min("id").alias("id"))

    def links_among(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        pairs = stored(spark, pairs, f"{folder}/{name}-pairs")
        return pairs, stored(spark, _compare(docs, holders, pairs, words, percent), f"{folder}/{name}-links")

    chiefs = lists.filter("digest != chief.digest").filter(_may_link("size", "chief.size", percent))
    first, links = links_among(chiefs.select(*_pair("digest", "chief.digest")).distinct(), "first")
    mixed = stored(spark, _mixed_lists(lists, connected_components(spark, links)), f"{folder}/mixed")

    outside = mixed.filter("group != main.group").filter(_may_link("size", "main.size", percent))
    second, more = links_among(outside.select(*_pair("digest", "main.digest")).distinct().join(first, ["a", "b"], "left_anti"), "second")
    links = links.union(more)
    mixed = stored(spark, _mixed_lists(mixed.select("key", "digest", "size"), connected_components(spark, links)), f"{folder}/still-mixed")

    _, more = links_among(_open_pairs(mixed, holders, percent).join(first.union(second), ["a", "b"], "left_anti"), "other")
    groups = connected_components(spark, links.union(more))

    member = F.when(F.col("n") > 0, F.coalesce("component", "digest"))
    named = sets.join(groups, sets["digest"] == groups["node"], "left").select("id", "n", member.alias("group"))
    least = named.groupBy("group").agg(F.min("id").alias("least"))
    return (named.join(least, "group", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")))
