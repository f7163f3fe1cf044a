"""Nearest neighbours by largest inner product over balanced posting lists.

Vectors are kept in posting lists around centroids, balanced by splitting a sample at medians.
A vector near a border is kept in several lists. Each task holds the centroids and a graph over
them in memory; a walk on the graph finds the lists of a stored vector. A query visits its nearest
lists, without those much farther than the nearest one, and is compared with their vectors in
double precision. Equal vectors are stored and searched once, so a common vector is one entry.

How many lists hold a query's neighbours depends on the data and grows with it: without clusters,
neighbours lie in a share of all lists. So the true neighbours of some queries are found first, by
comparing them with every vector, and all queries visit as many lists as those needed.

Inner products become distances by one more coordinate that lifts all vectors to equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from terrastar.llm.stages import stored
from terrastar.llm.textops import hash_share
from terrastar.session import new_run_dir

#: Vectors that are placed in lists at once.
BLOCK = 2048
#: Vectors, and queries, of one group that is compared in one go.
GROUP = 16_384
#: Scores that are held in memory at once.
SCORES = 4 << 20
#: Parts in which lists are stored; neighbouring lists share a part where there are more lists.
PARTS = 512


@dataclass
class CentroidGraph:
    """Unit centroids of the lists, each linked to its nearest ones and to a few far ones."""

    centroids: np.ndarray
    links: np.ndarray
    length: float  # of the longest vector

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Stored vectors on the unit sphere, by one more coordinate."""
        rest = np.sqrt(np.maximum(0.0, self.length**2 - (vectors**2).sum(1, keepdims=True)))
        return np.hstack([vectors, rest]) / self.length

    def near(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each unit point and their distances, nearest first."""
        n, width = len(points), min(width, len(self.centroids))
        at = np.arange(n)
        begin = np.linspace(0, len(self.centroids) - 1, min(32, len(self.centroids))).astype(int)
        met = np.zeros((n, len(self.centroids)), bool)
        met[:, begin] = True
        ids = np.tile(begin, (n, 1))
        far = -points @ self.centroids[begin].T
        done = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, done = (np.take_along_axis(x, order, 1) for x in (ids, far, done))
            open_ = np.where(done, np.inf, far)
            step = open_.argmin(1)
            if not np.isfinite(open_[at, step]).any():
                return ids, np.sqrt(np.maximum(0.0, 2 + 2 * far))
            done[at, step] = True
            new = self.links[ids[at, step]]
            known = np.take_along_axis(met, new, 1)
            met[at[:, None], new] = True
            distance = -np.einsum("nd,nkd->nk", points, self.centroids[new])
            ids = np.hstack([ids, new])
            far = np.hstack([far, np.where(known, np.inf, distance)])
            done = np.hstack([done, known])

    def all_far(self, points: np.ndarray) -> np.ndarray:
        """The distance of each unit point to every centroid."""
        return np.sqrt(np.maximum(0.0, 2 - 2 * (points @ self.centroids.T)))


def _split(points: np.ndarray, lists: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Centroids of ``lists`` parts of nearly equal size, by splitting between two means."""
    if lists <= 1 or len(points) < 2:
        return [points.mean(0)]
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(4):
        side = points @ (a - b)
        nearer = side >= np.median(side)
        if nearer.all() or not nearer.any():
            break
        a, b = points[nearer].mean(0), points[~nearer].mean(0)
    order = np.argsort(-(points @ (a - b)), kind="stable")
    cut = round(len(points) * (lists // 2) / lists)
    return _split(points[order[:cut]], lists // 2, rng) + _split(points[order[cut:]], lists - lists // 2, rng)


def build_graph(sample: np.ndarray, length: float, lists: int, links: int = 16) -> CentroidGraph:
    """Balanced centroids of a sample of vectors and the graph over them."""
    rng = np.random.default_rng(0)
    graph = CentroidGraph(np.zeros((0, 0)), np.zeros((0, 0), int), length)
    points = graph.lift(sample)
    centroids = np.array(_split(points, min(lists, len(points)), rng))
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    n = len(centroids)
    near = [np.argsort(-(centroids[i:i + 512] @ centroids.T), axis=1)[:, 1:links + 1] for i in range(0, n, 512)]
    far = rng.integers(0, n, (n, 4))
    graph.centroids, graph.links = centroids, np.hstack([np.vstack(near), far])
    return graph


def _home_lists(graph: CentroidGraph, points: np.ndarray, ratio: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, lists): a point's nearest list, and others nearly as near that lie another way."""
    ids, far = graph.near(points, 2 * most)
    taken = np.zeros(ids.shape, bool)
    for j in range(ids.shape[1]):
        good = (far[:, j] <= ratio * far[:, 0] + 1e-9) & (taken.sum(1) < most)
        for i in range(j):
            between = np.sqrt(np.maximum(0.0, 2 - 2 * (graph.centroids[ids[:, i]] * graph.centroids[ids[:, j]]).sum(1)))
            good &= ~taken[:, i] | (between > far[:, j])
        taken[:, j] = good | (j == 0)
    return np.nonzero(taken)[0], ids[taken]


def _on_sphere(queries: np.ndarray) -> np.ndarray:
    """Queries as unit points among the lifted vectors."""
    return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])


def _visits(graph: CentroidGraph, queries: np.ndarray, of: np.ndarray, near: np.ndarray, border: float, copies: int,
            share: float) -> tuple[int, float]:
    """How many lists, and up to how many times the nearest one's distance, hold ``share`` of the neighbours.

    ``near`` are true neighbours, each of the query whose row is in ``of``.
    """
    if not len(near):
        return 0, 0.0
    far = graph.all_far(_on_sphere(queries))
    place = far.argsort(1, kind="stable").argsort(1, kind="stable")
    row, lists = _home_lists(graph, graph.lift(near), border, copies)
    first, ratio = np.full(len(near), len(graph.centroids)), np.full(len(near), np.inf)
    np.minimum.at(first, row, place[of[row], lists])
    np.minimum.at(ratio, row, far[of[row], lists] / np.maximum(far[of[row]].min(1), 1e-12))
    last = int(np.ceil(share * len(near))) - 1
    return int(np.sort(first)[last]) + 1, float(np.sort(ratio)[last])


def _parts(row: np.ndarray, lists: np.ndarray, graph: CentroidGraph) -> tuple[np.ndarray, np.ndarray]:
    """(rows, parts): the parts that hold the given lists, once for each row."""
    width = -(-len(graph.centroids) // PARTS)
    return np.divmod(np.unique(row.astype(np.int64) * PARTS + lists // width), PARTS)


def _best(score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of at least the ``count`` largest scores of each row; all that tie with the last."""
    count = min(count, score.shape[1])
    least = np.partition(score, -count, axis=1)[:, -count]
    return np.nonzero(score >= least[:, None])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: str, size: int | None = None) -> Column:
    """True for vectors that are not null or zero and have only finite components (``size`` of them)."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))
    return good & (F.size(vector) == size) if size else good


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", list_size: int = 256, max_lists: int = 16_384, fit_rows: int = 20_000,
                       border: float = 1.15, copies: int = 4, prune: float = 1.3, probes: int = 32,
                       recall: float = 0.97, tried: int = 256) -> DataFrame:
    """The ``k`` nearest ``vectors`` of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id_col`` and ``vector_col``; a query's own id is no neighbour. Ties go to
    smaller ids. Centroids are fitted on about ``fit_rows`` distinct vectors; every vector is
    indexed. A vector is kept in up to ``copies`` lists within ``border`` times the distance of
    its nearest one. A query visits ``probes`` lists within ``prune`` times, or more: both rise until
    each alone keeps the share ``recall`` of the true neighbours of ``tried`` queries.

    Vectors that are null, zero, not finite or of another size than most take no part, and a
    repeated row counts once. There are no rows for empty tables.
    """
    def rows(table: DataFrame, size: int | None = None) -> DataFrame:
        own = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return own.filter(usable("vector", size) & F.col("id").isNotNull())

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    about = rows(vectors).agg(F.mode(F.size("vector")).alias("size"), F.max(length).alias("length")).first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if not about["size"]:
        return spark.createDataFrame([], result)
    folder = new_run_dir(spark, "vector-search")
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows(vectors, about["size"]).withColumn("place", first).filter(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    distinct = stored(spark, distinct, f"{folder}/distinct")
    total = distinct.count()
    sample = distinct.filter(hash_share("vector", min(1.0, fit_rows / total)) | F.lit(total <= fit_rows)).select("vector").toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(1).toArrow()
    graph = build_graph(_matrix(sample["vector"].combine_chunks()), about["length"], min(max_lists, -(-total // list_size)))
    shared = spark.sparkContext.broadcast(graph)  # at most max_lists centroids

    asked = rows(queries, about["size"]).distinct()
    wanted = asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id())
    wanted = stored(spark, wanted, f"{folder}/queries")
    some = wanted.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(tried).toArrow()
    if not some.num_rows:
        return spark.createDataFrame([], result)
    some = _matrix(some["vector"].combine_chunks())

    def compare_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = some @ _matrix(batch.column(0)).T
                row, place = _best(score, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(score[row, place]), batch.column(0).take(pa.array(place))],
                                                 ["of", "score", "vector"])

    nearest = Window.partitionBy("of").orderBy(F.desc("score"), "vector")
    true = (distinct.select("vector").mapInArrow(compare_all, "of int, score double, vector array<double>")
            .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1).select("of", "vector").toArrow())
    of, near = true["of"].to_numpy(), _matrix(true["vector"].combine_chunks())
    other = (near != some[of]).any(1)
    needed = _visits(graph, some, of[other], near[other], border, copies, recall)
    probes, prune = max(probes, needed[0]), max(prune, needed[1])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                row, lists = _parts(*_home_lists(shared.value, shared.value.lift(_matrix(part.column(0))), border, copies), shared.value)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *part.columns], ["list", "vector", "ids"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(shared.value.centroids)
        size = max(1, SCORES // count)
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                far = shared.value.all_far(_on_sphere(_matrix(part.column(0))))
                last = np.partition(far, min(probes, count) - 1, axis=1)[:, min(probes, count) - 1]
                most = np.minimum(last, prune * far.min(1)) + 1e-9
                row, lists = _parts(*np.nonzero(far <= most[:, None]), shared.value)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int32()), *part.columns], ["list", "vector", "query"])

    lists = distinct.select("vector", "ids").mapInArrow(store, "list int, vector array<double>, ids array<bigint>")
    lists = stored(spark, lists, f"{folder}/lists")
    routed = wanted.select("vector", "query").mapInArrow(route, "list int, vector array<double>, query bigint")
    routed = stored(spark, routed, f"{folder}/routed")
    # Long lists and long rows of queries are cut into blocks, and each pair of blocks is one group.
    parts = lambda name: F.ceil(F.count("*") / GROUP).cast("int").alias(name)
    plan = F.broadcast(lists.groupBy("list").agg(parts("of_list")).join(routed.groupBy("list").agg(parts("of_queries")), "list"))
    part = lambda of: F.pmod(F.xxhash64("vector"), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    left = lists.join(plan, "list").withColumn("a", part("of_list")).withColumn("b", every("of_queries"))
    right = routed.join(plan, "list").withColumn("b", part("of_queries")).withColumn("a", every("of_list"))
    schema = pa.schema([("query", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])

    def compare(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        if not stored.num_rows or not wanted.num_rows:
            return schema.empty_table()
        held, ids = _matrix(stored["vector"].combine_chunks()), stored["ids"].combine_chunks()
        first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets.to_numpy()[0]]
        vectors, query, found = _matrix(wanted["vector"].combine_chunks()), wanted["query"].to_numpy(), []
        size = max(1, SCORES // len(held))
        for at in range(0, len(vectors), size):
            score = vectors[at:at + size] @ held.T
            row, place = _best(score, k + 1)
            order = np.lexsort((first[place], -score[row, place], row))
            row, place = row[order], place[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) <= k
            row, place = row[kept], place[kept]
            found.append(pa.Table.from_arrays([pa.array(query[at + row]), pa.array(score[row, place]), ids.take(pa.array(place))], schema=schema))
        return pa.concat_tables(found)

    near = (left.select("list", "a", "b", "vector", "ids").groupBy("list", "a", "b")
            .cogroup(right.select("list", "a", "b", "vector", "query").groupBy("list", "a", "b"))
            .applyInArrow(compare, "query bigint, score double, ids array<bigint>"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    pair = F.struct((-F.col("score")).alias("less"), F.col("id").alias("id"))
    found = (near.groupBy("query", "ids").agg(F.max("score").alias("score"))
             .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
             .select("query", "score", F.explode("ids").alias("id"))
             .groupBy("query").agg(F.slice(F.array_sort(F.collect_list(pair)), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (asked.join(wanted, "vector").join(found, "query")
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.less")).alias("score")))
