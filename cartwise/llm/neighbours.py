"""Nearest neighbours by inner product, over a graph built by NN-descent.

Each vector keeps a list of its nearest vectors so far. Neighbours of one vector
are likely neighbours of each other, so in every round all vectors of a list meet,
are compared, and keep what improves their own lists, until hardly any list
changes. The first lists come from comparing vectors on the same side of a few
random planes. A query walks the graph: it looks at the neighbours of the best
vectors found so far until none of them leads to a better one.

Equal vectors are one node of the graph, with the smallest ids of its members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import stored

TREES = 4
BLOCK = 4096  # vectors that first meet, on average
LARGEST_BLOCK = 8192


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of rows of (vec_id, embedding) that can be
    compared: no null or non-finite component, not all zero."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(ids: np.ndarray, scores: np.ndarray, own: np.ndarray, degree: int) -> tuple:
    """Rows (node, other, score) of the best ``degree`` columns of each row."""
    scores[own[:, None] == ids[None, :]] = -np.inf
    count = min(degree, len(ids) - 1)
    best = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count > 0 else np.zeros((len(own), 0), int)
    return np.repeat(own, count), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()


EDGES = "node long, other long, score double"


def _edges(node: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score)], ["node", "other", "score"])


def _first_lists(nodes: DataFrame, count: int, size: int, degree: int, seed: int) -> DataFrame:
    """Neighbours among the vectors on the same side of random planes."""
    planes = np.random.default_rng(seed).normal(size=(TREES, max(0, round(math.log2(max(count / BLOCK, 1)))), size))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            for tree, normal in enumerate(planes):
                block = ((vectors @ normal.T > 0) @ (1 << np.arange(len(normal)))).astype(np.int64) * TREES + tree
                yield pa.RecordBatch.from_arrays([pa.array(block), *batch.columns], ["block", "node", "vector"])

    def compare(table: pa.Table) -> pa.Table:
        ids, vectors = table["node"].to_numpy(), _matrix(table["vector"].combine_chunks())
        parts = [_nearest(ids, vectors[at:at + 512] @ vectors.T, ids[at:at + 512], degree)
                 for at in range(0, len(ids), 512)]
        return pa.Table.from_batches([_edges(*part) for part in parts])

    placed = nodes.select("node", "vector").mapInArrow(sides, "block long, node long, vector array<double>")
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") / LARGEST_BLOCK).alias("shares"))
    # A side with very many vectors is dealt out by a hash, so that no task has to hold it.
    return (placed.join(sizes, "block").withColumn("share", F.pmod(F.xxhash64("node"), "shares")).drop("shares")
            .groupBy("block", "share").applyInArrow(compare, EDGES))


def _best_back(graph: DataFrame, most: int) -> DataFrame:
    """The edges of ``graph`` turned round, the best ``most`` for each node."""
    place = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("score"), "node"))
    return graph.withColumn("place", place).where(F.col("place") <= most).select(
        F.col("other").alias("node"), F.col("node").alias("other"), "new")


def _meet(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """Let the neighbours of each node meet, with some of the nodes that list it,
    unless both were there before. Return edges that are better than the worst
    in the list of their node."""
    members = (graph.select("node", "other", "new").union(_best_back(graph, degree // 2))
               .groupBy(F.col("node").alias("hub"), F.col("other").alias("member")).agg(F.max("new").alias("new")))
    members = members.join(members.where("new").select("hub").distinct(), "hub", "left_semi")
    worst = graph.groupBy("node").agg(F.min("score").alias("worst"), F.count("*").alias("n"))
    known = nodes.join(worst, "node", "left").select(
        F.col("node").alias("member"), F.col("vector").cast("array<float>").alias("vector"),
        F.when(F.col("n") >= degree, F.col("worst")).otherwise(float("-inf")).alias("worst"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            inside = lists.flatten()
            ids, new = inside.field("member").to_numpy(), inside.field("new").to_numpy(zero_copy_only=False)
            vectors, limits = _matrix(inside.field("vector")), inside.field("worst").to_numpy()
            ends = np.cumsum(lists.value_lengths().to_numpy())
            found = []
            for start, end in zip([0, *ends[:-1]], ends):
                own, fresh, scores = ids[start:end], new[start:end], vectors[start:end] @ vectors[start:end].T
                better = (scores > limits[start:end, None] + 1e-6) & (fresh[:, None] | fresh)
                np.fill_diagonal(better, False)
                a, b = np.nonzero(better)
                found.append((own[a], own[b], scores[a, b].astype(np.float64)))
            yield _edges(*(np.concatenate(x) for x in zip(*found)))

    # A list holds at most degree * 3 / 2 members.
    return members.join(known, "member").groupBy("hub").agg(
        F.collect_list(F.struct("member", "new", "vector", "worst")).alias("members")).select("members").mapInArrow(
        compare, EDGES)


def build_graph(nodes: DataFrame, degree: int = 24, changes: float = 0.05, seed: int = 0) -> DataFrame:
    """node, other and score: the neighbour lists of ``nodes`` (node, vector).
    Rounds go on until fewer than the share ``changes`` of all edges is new."""
    count = nodes.count()
    if count < 2:
        return nodes.sparkSession.createDataFrame([], EDGES + ", new boolean")
    size = nodes.select(F.size("vector")).first()[0]
    edges = _first_lists(nodes, count, size, degree, seed).withColumn("new", F.lit(True))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    while True:
        merged = edges.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        graph = stored(merged.withColumn("place", place).where(F.col("place") <= degree).drop("place"), "neighbours")
        if graph.where("new").count() <= changes * count * degree:
            return graph
        edges = _meet(graph, nodes, degree).withColumn("new", F.lit(True)).unionByName(graph.withColumn("new", F.lit(False)))


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, width: int, back: int = 64) -> DataFrame:
    """query_id, node and score: up to ``width`` nearest nodes found for each
    query (query_id, start, vector), where start is the node to begin at."""
    # Edges lead both ways, as few lists name an outlying vector. A list holds a bounded number of nodes.
    lists = stored(graph.select("node", "other").union(_best_back(graph, back).select("node", "other")).groupBy("node").agg(
        F.collect_set("other").alias("others")), "lists")
    queries = stored(queries, "queries")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.einsum("ij,ij->i", _matrix(batch.column("wanted")), _matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["query_id", "node", "score"])

    def rated(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes.select("node", "vector"), "node").join(
            queries.select("query_id", F.col("vector").alias("wanted")), "query_id").select(
            "query_id", "node", "wanted", "vector").mapInArrow(rate, "query_id long, node long, score double")

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "node"))
    found = stored(rated(queries.select("query_id", F.col("start").alias("node"))).withColumn("seen", F.lit(False)), "found")
    while not (ahead := found.where("not seen")).isEmpty():
        reached = ahead.join(lists, "node").select("query_id", F.explode("others").alias("node")).distinct()
        fresh = rated(reached.join(found, ["query_id", "node"], "left_anti")).withColumn("seen", F.lit(False))
        found = stored(found.withColumn("seen", F.lit(True)).unionByName(fresh).withColumn("place", place).where(
            F.col("place") <= width).drop("place"), "found")
    return found.drop("seen")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int, degree: int = 24,
                       width: int | None = None) -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score of the ``count`` nearest
    of ``vectors`` (vec_id, embedding) for each of ``queries``, which are some of
    the same rows; a row is not its own neighbour.

    Nearest means the largest inner product, ties go to the smaller id. Rows whose
    vector is null, zero, or has a null or non-finite component take no part, and
    all others must have the same length. Rows that repeat an id are one row if
    their vectors are equal.
    """
    usable = usable_vectors(vectors).distinct()
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    # Of equal vectors only the smallest ids can be among the nearest.
    kept = stored(usable.withColumn("turn", turn).where(F.col("turn") <= count + 1), "vectors")
    nodes = stored(kept.where("turn = 1").select(F.col("vec_id").alias("node"), "vector"), "nodes")
    graph = build_graph(nodes, degree)
    asked = usable_vectors(queries).distinct().join(nodes, "vector").select(
        F.col("vec_id").alias("query_id"), F.col("node").alias("start"), "vector")
    found = search(asked, nodes, graph, width or 8 * count)
    members = kept.join(nodes, "vector").select("node", "vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.join(members, "node").where("vec_id <> query_id").withColumn("rank", rank)
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
