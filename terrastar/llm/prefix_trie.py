"""The trie of conversation prefixes, for conversations given as edits of others.

A conversation may take its first turns from another one. Its text is never put together: every
prefix has a fingerprint that composes, ``print(ab) = print(a) + base**len(a) * print(b)``, so the
prints of a rebuilt conversation follow from those of the stored turns at its head and its rest.
Equal prints make a node of the trie. Each node keeps which stored turns end it, and those must
be the same; if prints ever collide, everything is done again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from terrastar.llm.stages import stored
from terrastar.session import new_run_dir

#: Prints are kept modulo three primes just below 2**31, so that products fit 64 bits.
MODULI = (2147483647, 2147483629, 2147483587)
PRINTS = ["f0", "f1", "f2"]
NODE = ["depth", *PRINTS]
#: Running sums over a conversation work in blocks of so many turns, so that no task has a whole long one.
_BLOCK_BITS = 12


def _power(base: int, modulus: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo ``modulus``, for exponents below 2**32, byte by byte."""
    found = F.lit(1).cast("bigint")
    for shift in range(0, 32, 8):
        table = F.expr(f"array({', '.join(f'{pow(base, digit << shift, modulus)}L' for digit in range(256))})")
        found = found * F.get(table, F.shiftright(exponent, shift).bitwiseAND(255).cast("int")) % modulus
    return found


def _turns(conversations: DataFrame) -> DataFrame:
    """Each turn's place in order and its content as a strong digest (two numbers) and a size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("bigint")
    return (conversations.filter(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), part(1).alias("a"), part(16).alias("b"),
                    F.octet_length(text).cast("bigint").alias("size"), role.alias("role"), F.substring(text, 1, 32).alias("begins"))
            .withColumn("block", F.coalesce(F.shiftright("turn", _BLOCK_BITS), F.lit(-1 << 62))))


def _with_prints(turns: DataFrame, bases: list[int]) -> DataFrame:
    """Number each conversation's turns from 1 and add the print of all turns up to each."""
    rows = turns.withColumn("i", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", "role", "begins", "a", "b")).cast("bigint"))
    parts = [F.col("a"), F.col("b"), F.col("a").bitwiseXOR(F.col("b"))]
    for f, part, base, modulus in zip(PRINTS, parts, bases, MODULI):
        rows = rows.withColumn(f"t{f}", part % modulus * _power(base, modulus, F.col("i")) % modulus)
    upto = Window.partitionBy("conv_id", "block").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("conv_id", "block", "i", "a", "b", "size", *[F.sum(f"t{f}").over(upto).alias(f"s{f}") for f in PRINTS])
    # Blocks compose like turns: what stands before a block shifts its prints by as many places.
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), *[F.sum(f"t{f}").alias(f"b{f}") for f in PRINTS])
              .withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))))
    for f, base, modulus in zip(PRINTS, bases, MODULI):
        blocks = blocks.withColumn(f"p{f}", _power(base, modulus, F.col("first")))
    blocks = blocks.select("conv_id", "block", "first", *[f"p{f}" for f in PRINTS], *[
        F.coalesce(F.sum(F.col(f"b{f}") % m * F.col(f"p{f}") % m).over(before), F.lit(0)).alias(f"c{f}") for f, m in zip(PRINTS, MODULI)])
    return local.join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("first") + F.col("i")).alias("at"), "a", "b", "size",
        *[((F.col(f"c{f}") + F.col(f"s{f}") % m * F.col(f"p{f}")) % m).alias(f) for f, m in zip(PRINTS, MODULI)])


def _members(turns: DataFrame, edits: DataFrame, bases: list[int]) -> DataFrame:
    """One row per rebuilt conversation and prefix: its depth, print and last turn, and if it ends there."""
    sizes = turns.groupBy("conv_id").agg(F.max("at").alias("n"))
    prints = lambda name: turns.select("conv_id", "at", *[F.col(f).alias(f"{name}_{f}") for f in PRINTS])
    zero = F.lit(0).cast("bigint")
    info = (sizes.join(edits.select("conv_id", "base", F.col("head").cast("bigint")), "conv_id", "left")
            .withColumn("head", F.greatest(F.coalesce("head", zero), zero))
            .join(sizes.toDF("base", "base_n"), "base", "left")
            .withColumn("taken", F.least("head", F.coalesce("base_n", zero)))
            .join(prints("head").toDF("base", "taken", *[f"head_{f}" for f in PRINTS]), ["base", "taken"], "left")
            .join(prints("left").toDF("conv_id", "head", *[f"left_{f}" for f in PRINTS]), ["conv_id", "head"], "left")
            .withColumn("length", F.col("taken") + F.greatest(F.col("n") - F.col("head"), zero))
            .fillna(0, [f"{part}_{f}" for part in ("head", "left") for f in PRINTS]))
    last = ["a", "b", "size"]
    root = info.select("conv_id", zero.alias("depth"), *[zero.alias(c) for c in [*PRINTS, *last]], "length")
    head = (info.select(F.col("conv_id").alias("own"), F.col("base").alias("conv_id"), "taken", "length").filter("taken > 0")
            .join(turns, "conv_id").filter(F.col("at") <= F.col("taken"))
            .select(F.col("own").alias("conv_id"), F.col("at").alias("depth"), *PRINTS, *last, "length"))
    shift = F.col("head") - F.col("taken")
    moved = [((F.col(f"head_{f}") + F.pmod(F.col(f) - F.col(f"left_{f}"), F.lit(m)) * _power(pow(base, -1, m), m, shift)) % m).alias(f)
             for f, base, m in zip(PRINTS, bases, MODULI)]
    rest = turns.join(info, "conv_id").filter(F.col("at") > F.col("head")).select("conv_id", (F.col("at") - shift).alias("depth"), *moved, *last, "length")
    return root.union(head).union(rest).withColumn("ends", (F.col("depth") == F.col("length")).cast("bigint")).drop("length")


def _ends_digest(members: DataFrame) -> DataFrame:
    """Each node's conversations that end there: the SHA-256 of their ascending ids, joined by commas.

    Ids are joined in chunks of neighbours; the chunks of a node, however many, run through
    one digest in order.
    """
    chunks = (members.filter("ends = 1").groupBy(*NODE, F.shiftright("conv_id", _BLOCK_BITS).alias("chunk"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None

        def made(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [pa.int64()] * 4 + [pa.string()])], [*NODE, "ends_sha256"])

        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids.encode())
            if done:
                yield made(done)
        if node:
            yield made([(*node, running.hexdigest())])

    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids")
            .mapInArrow(digest, "depth bigint, f0 bigint, f1 bigint, f2 bigint, ends_sha256 string"))


def _after(nodes: DataFrame) -> DataFrame:
    """For nodes (conv_id, depth, weight): the weight of the conversation's nodes from each depth on."""
    rows = nodes.withColumn("block", F.shiftright("depth", _BLOCK_BITS))
    here = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(F.sum("weight").alias("w"))
              .select("conv_id", "block", F.coalesce(F.sum("w").over(later), F.lit(0)).alias("later")))
    return (rows.withColumn("here", F.sum("weight").over(here)).join(blocks, ["conv_id", "block"])
            .select(*nodes.columns, (F.col("here") + F.col("later")).alias("own_saved")))


def prefix_trie(spark: SparkSession, conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per distinct prefix of the rebuilt conversations, the empty one included.

    ``conversations`` has conv_id, turn, role and text; turns go by ``turn`` (null first), equal ones
    by role and by how their texts begin. ``edits`` has one row (conv_id, base, head) per conversation that takes the first
    ``head`` turns of ``base`` (all if fewer, none if it is absent) in place of as many of its own;
    the others are as stored. Null roles and texts are empty; rows without a conv_id are left out.

    A node is named by ``conv_id``, the smallest member, and ``depth``. It has ``parent_conv_id`` (null
    at the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` (bytes that members share
    with an earlier one) over its subtree, and ``ends_sha256`` of the ids of conversations that end there.
    """
    folder = new_run_dir(spark, "trie")
    content = stored(spark, _turns(conversations), f"{folder}/content")
    for attempt in count(1):
        bases = [pow(48271, attempt + k, m) for k, m in enumerate(MODULI)]
        turns = stored(spark, _with_prints(content, bases), f"{folder}/turns{attempt}")
        members = stored(spark, _members(turns, edits, bases), f"{folder}/members{attempt}")
        nodes = stored(spark, members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"), F.max("size").alias("size"),
            ((F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))).alias("same")), f"{folder}/nodes{attempt}")
        # Where prints first collide, the last turns differ.
        if nodes.filter(~F.col("same")).isEmpty():
            break
    # From some depth on a conversation is the smallest member of all its nodes. That chain's sums
    # count for every node above it that the conversation passes.
    nodes = nodes.withColumn("weight", (F.col("n_convs") - 1) * F.col("size")).withColumn("leaf", (F.col("n_ends") == F.col("n_convs")).cast("bigint"))
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("weight").alias("saved"), F.sum("leaf").alias("leaves"))
    joined = members.select("conv_id", *NODE).join(chains, "conv_id").filter(F.col("depth") < F.col("top"))
    below = joined.groupBy(*NODE).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"),
                                      F.count_if(F.col("depth") == F.col("top") - 1).alias("branches"))
    parents = (joined.filter(F.col("depth") == F.col("top") - 1).select("conv_id", *NODE)
               .join(nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE).select("conv_id", "parent"))
    tops = chains.join(parents, "conv_id", "left").select("conv_id", "top", "parent", F.col("leaves").alias("own_leaves"))
    chained = (_after(nodes.select("conv_id", *NODE, "n_convs", "n_ends", "weight")).join(tops, "conv_id")
               .join(nodes.groupBy("conv_id").agg(F.max("depth").alias("bottom")), "conv_id"))
    whole = reduce(lambda found, part: found.join(part, NODE, "left"), [below, _ends_digest(members)], chained)
    total = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return whole.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
        ((F.col("depth") < F.col("bottom")).cast("bigint") + F.coalesce("branches", F.lit(0))).alias("n_children"),
        total("own_leaves", "leaves").alias("n_leaves"), total("own_saved", "saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
