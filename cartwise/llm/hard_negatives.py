"""Mine hard negatives: rows of another label that are nearly as near as a positive.

The search is exact and goes through a tree of split points. A row belongs to the
nearest split point of each level, and every split point knows the least and the
greatest distance to the rows below each of its siblings. The scores that are
wanted put a row within a ring around the anchor; a subtree whose distances to some
split point can't meet that ring is left out. The leaves that remain are compared
whole.

The tree is fitted to a bounded sample and has a bounded number of leaves. Every
row lies in a leaf and counts for the distances. Large leaves are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import bring_together, stored

SAMPLE = 20_000  # rows to which the tree is fitted
SPLITS = 8  # split points of a node
LEAF = 1000  # rows in a leaf, about
MOST_LEAVES = 1024
BLOCK, ASKED = 4000, 20_000  # rows and questions that meet in one task
POINT = "vec_id long, label int, vector array<double>"
FOUND = "vec_id long, other long, found long, score long"


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector of the rows that can take part, each component x as
    floor(scale * x), so that scores are whole numbers and equal on every machine."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.where(F.size("vector") == longest).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * float(scale)).cast("double")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points with their subtrees, or a leaf. ``low`` and ``high`` are the
    distances from the split points of the node above to the rows here, and
    ``norms`` the least and greatest length of a row here."""

    number: int
    points: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    norms: tuple[float, float] = (np.inf, -np.inf)


def fit_tree(sample: np.ndarray, rows_each: float) -> list[Node]:
    """All nodes, the root first, for a ``sample`` in which each row stands for ``rows_each``."""
    nodes: list[Node] = []

    def grow(rows: np.ndarray, size: float) -> Node:
        node = Node(len(nodes))
        nodes.append(node)
        if len(rows) * rows_each > size:
            # Split points far from each other, starting with the row farthest from the centre.
            near, chosen = _distances(rows, rows.mean(axis=0)[None])[:, 0], []
            while len(chosen) < SPLITS and near.max() > 0:
                chosen.append(int(near.argmax()))
                apart = _distances(rows, rows[chosen[-1:]])[:, 0]
                apart[chosen[-1]] = 0
                near = apart if len(chosen) == 1 else np.minimum(near, apart)
            if len(chosen) > 1:
                node.points = rows[chosen]
                nearest = _distances(rows, node.points).argmin(axis=1)
                node.children = [grow(rows[nearest == n], size) for n in range(len(chosen))]
        return node

    grow(sample, max(LEAF, len(sample) * rows_each * SPLITS / MOST_LEAVES))
    return nodes


def place(node: Node, rows: np.ndarray, leaves: np.ndarray, at: np.ndarray, learn: bool = False) -> None:
    """Write the leaf of each of ``rows`` to ``leaves`` at the places ``at``; keep
    the distances met on the way in the nodes if ``learn``."""
    if node.points is None:
        leaves[at] = node.number
        return
    distances = _distances(rows, node.points)
    nearest = distances.argmin(axis=1)
    for n, child in enumerate(node.children):
        mine = nearest == n
        if mine.any():
            if learn:
                lengths, apart = np.sqrt((rows[mine] ** 2).sum(axis=1)), distances[mine]
                child.norms = min(child.norms[0], lengths.min()), max(child.norms[1], lengths.max())
                child.low = apart.min(axis=0) if child.low is None else np.minimum(child.low, apart.min(axis=0))
                child.high = apart.max(axis=0) if child.high is None else np.maximum(child.high, apart.max(axis=0))
            place(child, rows[mine], leaves, at[mine], learn)


def qualifying(node: Node, rows: np.ndarray, least: np.ndarray, most: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves that can hold a row whose inner product with a question lies between
    its ``least`` and ``most``, with the questions concerned."""
    if node.points is None:
        yield node.number, at
        return
    distances, squares = _distances(rows, node.points), (rows ** 2).sum(axis=1)
    for child in node.children:
        if child.low is None:
            continue  # no row lies here
        inner = np.sqrt(np.maximum(squares + child.norms[0] ** 2 - 2 * most, 0))[:, None]
        outer = np.sqrt(np.maximum(squares + child.norms[1] ** 2 - 2 * least, -1e-9) + 1e-9)[:, None]
        slack = 1e-6 * (1 + distances)
        meets = ((child.high >= np.maximum(distances - outer, inner - distances) - slack) & (child.low <= distances + outer + slack)).all(axis=1)
        if meets.any():
            yield from qualifying(child, rows[meets], least[meets], most[meets], at[meets])


def build_tree(points: DataFrame) -> tuple[list[Node], DataFrame]:
    """The fitted tree with the distances of all ``points``, and the points with their leaf."""
    count = points.count()
    share = min(1.0, SAMPLE / max(count, 1))
    sample = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("vec_id").limit(2 * SAMPLE)
    rows = sample.select("vector").toArrow()["vector"].combine_chunks()
    nodes = fit_tree(_matrix(rows) if len(rows) else np.zeros((0, 1)), 1 / share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = np.zeros(len(batch), np.int32)
            place(nodes[0], _matrix(batch.column("vector")), leaves, np.arange(len(batch)))
            yield pa.RecordBatch.from_arrays([pa.array(leaves), *batch.columns], ["leaf", *batch.schema.names])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place(nodes[0], _matrix(batch.column("vector")), np.zeros(len(batch), np.int32), np.arange(len(batch)), learn=True)
        found = [(node.number, n, float(low), float(high)) for node in nodes if node.low is not None
                 for n, (low, high) in enumerate(zip([*node.low, node.norms[0]], [*node.high, node.norms[1]]))]
        kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array([x[n] for x in found], kind) for n, kind in enumerate(kinds)],
                                         ["node", "place", "low", "high"])

    # A few numbers for each node, of which there is a bounded number.
    ranges = points.select("vector").mapInArrow(measure, "node int, place int, low double, high double").groupBy("node", "place").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("node", "place").collect()
    by_node: dict[int, list] = {}
    for row in ranges:
        by_node.setdefault(row["node"], []).append((row["low"], row["high"]))
    for number, found in by_node.items():
        *apart, nodes[number].norms = found
        nodes[number].low, nodes[number].high = (np.array([x[n] for x in apart]) for n in (0, 1))
    return nodes, stored(points.mapInArrow(deal, "leaf int, " + POINT), "leaves")


def _best(questions: dict, block: dict, count: int, same_label: bool) -> pa.RecordBatch:
    """The ``count`` highest scores within each question's limits, ties to smaller ids."""
    scores = questions["vector"] @ block["vector"].T
    fits = (questions["label"][:, None] == block["label"]) == same_label
    fits &= (questions["vec_id"][:, None] != block["vec_id"]) & (scores >= questions["least"][:, None]) & (scores <= questions["most"][:, None])
    scores[~fits] = -np.inf
    if scores.shape[1] > count:
        limit = np.partition(scores, -count, axis=1)[:, -count]
        fits &= scores >= limit[:, None]
    asked, found = np.nonzero(fits)
    order = np.lexsort((block["vec_id"][found], -scores[asked, found], asked))
    asked, found = asked[order], found[order]
    starts = np.searchsorted(asked, asked)
    asked, found = (x[np.arange(len(asked)) - starts < count] for x in (asked, found))
    return pa.RecordBatch.from_arrays(
        [pa.array(questions["vec_id"][asked]), pa.array(questions["other"][asked]), pa.array(block["vec_id"][found]),
         pa.array(scores[asked, found].astype(np.int64))], [x.split()[0] for x in FOUND.split(", ")])


def _search(questions: DataFrame, nodes: list[Node], leaves: DataFrame, count: int, same_label: bool, nearest_only: bool) -> DataFrame:
    """vec_id, other, found and score of the best ``count`` rows for each question
    (vec_id, other, label, vector, least, most) in the leaves that qualify, or only in
    the one where the question itself would lie."""
    names = ["leaf", "vec_id", "label", "vector", "other", "least", "most"]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, every = _matrix(batch.column("vector")), np.arange(len(batch))
            if nearest_only:
                chosen = np.zeros(len(batch), np.int32)
                place(nodes[0], vectors, chosen, every)
            else:
                limits = (batch.column(x).to_numpy() for x in ("least", "most"))
                found = list(qualifying(nodes[0], vectors, *limits, every))
                chosen = np.concatenate([np.zeros(0, np.int32), *(np.full(len(x), leaf, np.int32) for leaf, x in found)])
                every = np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen), *(batch.column(x).take(pa.array(every)) for x in names[1:])], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, block = None, []
        for batch in batches:
            places = np.stack([batch.column(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("leaf", "part", "share", "asked")])
            edges = np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                here, part = tuple(places[:3, start]), batch.slice(start, end - start)
                if here != now:
                    now, block = here, []
                if not places[3, start]:
                    block.append(part)
                    continue
                if isinstance(block, list):
                    block = _columns(block, ["vec_id", "label", "vector"])
                for at in range(0, len(part), 256):
                    yield _best(_columns([part.slice(at, 256)], names[1:]), block, count, same_label)

    asked = questions.select(names[1:]).mapInArrow(choose, f"leaf int, {POINT}, other long, least double, most double")
    held = leaves.select(*names[:4], F.lit(None).cast("long").alias("other"), *(F.lit(None).cast("double").alias(x) for x in names[5:]))
    found = bring_together(held, stored(asked, "questions"), "leaf", ["vec_id", "other"], BLOCK, ASKED).mapInArrow(compare, FOUND)
    turn = F.row_number().over(Window.partitionBy("vec_id", "other").orderBy(F.desc("score"), "found"))
    return stored(found.withColumn("turn", turn).where(F.col("turn") <= count), "found")


def _columns(parts: list[pa.RecordBatch], names: list[str]) -> dict[str, np.ndarray]:
    table = pa.Table.from_batches(parts)
    return {name: _matrix(table[name].combine_chunks()) if name == "vector" else table[name].to_numpy() for name in names}


def _search_all(questions: DataFrame, nodes: list[Node], leaves: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The best ``count`` rows for each question in the whole tree. What the nearest
    leaf gives already narrows the scores for which other leaves are opened."""
    first = _search(questions, nodes, leaves, count, same_label, nearest_only=True)
    enough = first.where(F.col("turn") == count).select("vec_id", "other", F.col("score").cast("double").alias("reached"))
    narrowed = questions.join(enough, ["vec_id", "other"], "left").withColumn("least", F.greatest("least", "reached")).drop("reached")
    return _search(narrowed, nodes, leaves, count, same_label, nearest_only=False)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for the rows of
    it whose vec_id is in ``anchors`` (vec_id).

    A score is the inner product of two vectors after each component x became
    floor(scale * x). The positives of an anchor are the ``positives`` other rows of its
    label with the highest scores. For each of them, the ``negatives`` highest rows of
    other labels are returned whose score is between ``lowest`` and ``highest``
    percent of the positive's; a positive with a negative score has none.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Ties go to the smaller vec_id. Rows take no part if vec_id, label or vector is
    null, a component is null or not finite, or the vector is empty or shorter
    than the longest. Ids should not repeat; a row is never compared with one of
    the same id. Scores must stay below 2^53.
    """
    points = stored(whole_numbers(vectors, scale), "points")
    nodes, leaves = build_tree(points)
    asked = stored(points.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id"), "anchors")
    unlimited = asked.select("*", F.lit(0).cast("long").alias("other"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    near = _search_all(unlimited, nodes, leaves, positives, same_label=True).select(
        "vec_id", F.col("found").alias("other"), F.col("score").alias("positive_score"))
    limits = near.where("positive_score >= 0").select(
        "vec_id", "other", *(F.expr(term).cast("double").alias(name) for term, name in (
            (f"({lowest} * positive_score + 99) div 100", "least"), (f"({highest} * positive_score) div 100", "most"))))
    hard = _search_all(asked.join(limits, "vec_id"), nodes, leaves, negatives, same_label=False)
    return hard.join(near, ["vec_id", "other"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("other").alias("positive_id"), F.col("turn").alias("rank"),
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
