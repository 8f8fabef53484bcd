"""Find the beginnings that conversations share, as a prefix trie.

The trie is a burst trie. A container holds the rest of all conversations that
pass one node. Containers with too many different conversations burst: the turns
that all of them share become nodes, and each next turn gets a container of its own.
What is left are small containers; each is sorted and swept once into its nodes.

A turn is known by a digest of everything said up to it, so one value names a
node, and texts are read once and never moved. Equal conversations are one row
from the start, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import stored

STEPS = "array<struct<node: string, size: int>>"
ROOT = ""  # the node above all first turns
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def read_steps(turns: DataFrame) -> DataFrame:
    """conv_id and steps: for each turn of a conversation a digest of all turns up
    to it, and the number of characters of its text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    gathered = (turns.where("conv_id is not null")
                .select(F.col("conv_id").cast("long"), F.struct("turn", said.alias("said"), F.length(text).alias("size")).alias("step"))
                .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column("steps")
            inside, nodes = steps.flatten(), []
            said, counts = iter(inside.field("said").to_pylist()), steps.value_lengths().to_pylist()
            for count in counts:
                above = ROOT
                for _ in range(count):
                    above = hashlib.md5((above + next(said)).encode()).hexdigest()
                    nodes.append(above)
            ends = pa.array([0, *counts], pa.int32()).to_numpy().cumsum(dtype="int32")
            paths = pa.StructArray.from_arrays([pa.array(nodes, pa.string()), inside.field("size").cast(pa.int32())], ["node", "size"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.ListArray.from_arrays(pa.array(ends), paths)], ["conv_id", "steps"])

    return gathered.select("conv_id", F.transform("steps", lambda x: F.struct(x.said.alias("said"), x.size.alias("size"))).alias("steps")
                           ).mapInArrow(chain, f"conv_id long, steps {STEPS}")


def merge_equal(paths: DataFrame) -> DataFrame:
    """One row for each different conversation: steps, n (how many are equal to
    it), least (their smallest id) and ends (digest of their ids in order).

    Ids are joined where range partitioning has put them, so the copies of a very
    frequent conversation are spread over many tasks, and only pieces of joined
    ids come together for the digest."""

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = batch.column("conv_id").to_pylist(), batch.column("end").to_pylist()
            starts = [at for at in range(len(ends)) if not at or ends[at] != ends[at - 1]]
            pieces = [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("end").take(pa.array(starts)), pa.array([piece[0] for piece in pieces], pa.int64()),
                 pa.array([len(piece) for piece in pieces], pa.int64()), pa.array([",".join(map(str, piece)) for piece in pieces]),
                 batch.column("steps").take(pa.array(starts))], ["end", "least", "n", "ids", "steps"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, now = None, None  # the conversation at hand: least, n, its digest, steps

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x[3] for x in done], steps_type), pa.array([x[1] for x in done], pa.int64()),
                 pa.array([x[0] for x in done], pa.int64()), pa.array([x[2].hexdigest() for x in done], pa.string())],
                ["steps", "n", "least", "ends"])

        steps_type = None
        for batch in batches:
            steps_type, done = batch.schema.field("steps").type, []
            for at, (here, least, n, ids) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("end", "least", "n", "ids")))):
                if now is not None and here == end:
                    now[2].update(b"," + ids.encode())
                    now[1] += n
                else:
                    if now is not None:
                        done.append(now)
                    end, now = here, [least, n, hashlib.sha256(ids.encode()), batch.column("steps")[at].as_py()]
            yield rows(done)
        if now is not None:
            yield rows([now])

    end = F.coalesce(F.try_element_at("steps", F.lit(-1)).getField("node"), F.lit(ROOT))
    pieces = (paths.select(end.alias("end"), "conv_id", "steps").repartitionByRange("end", "conv_id")
              .sortWithinPartitions("end", "conv_id").mapInArrow(join_ids, f"end string, least long, n long, ids string, steps {STEPS}"))
    return pieces.repartition("end").sortWithinPartitions("end", "least").mapInArrow(
        digest, f"steps {STEPS}, n long, least long, ends string")


def burst(sequences: DataFrame, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Burst containers until none holds more than ``most`` different conversations.

    Return the contents of the containers that are left (top, depth, up, above and
    the columns of ``sequences``), and for every round the containers that burst.
    ``top`` is the uppermost node of a container, ``up`` the node over it and
    ``above`` the smallest id of a conversation there.
    """
    named = ["top", "depth", "up", "above"]
    inside = sequences.select(F.lit(ROOT).alias("top"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("up"),
                              F.lit(None).cast("long").alias("above"), "steps", "n", "least", "ends")
    left, rounds = [], []
    while True:
        sizes = inside.groupBy(*named).agg(
            F.count("*").alias("held"), F.sum("n").alias("n"), F.min("least").alias("least"),
            F.min(F.struct("steps", "ends")).alias("first"), F.max("steps").alias("last"))
        nodes = [F.transform(F.col(name), lambda step: step.node) for name in ("first.steps", "last")]
        # All conversations between two in sorted order share what those two share.
        heads = stored(sizes.where(F.col("held") > most).withColumn("shared", F.size(F.array_intersect(*nodes))), "burst")
        if heads.isEmpty():
            return _union([*left, inside]), rounds
        rounds.append(heads)
        split = stored(inside.join(heads.select("top", "shared", F.col("least").alias("head_least")), "top", "left"), "containers")
        left.append(split.where("shared is null").select(inside.columns))
        step = F.element_at("steps", F.col("shared") + 1).getField("node")
        inside = split.where("shared < size(steps)").select(
            step.alias("top"), (F.col("shared") + 1).alias("depth"),
            F.when(F.col("shared") > 0, F.try_element_at("steps", F.col("shared")).getField("node")).otherwise(ROOT).alias("up"),
            F.col("head_least").alias("above"), "steps", "n", "least", "ends")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


class _Node:
    """A node of the container that is being swept, and those below it that
    wait for the smallest id of a conversation here."""

    __slots__ = ("name", "depth", "size", "n", "least", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, name: str, depth: int, size: int):
        self.name, self.depth, self.size, self.ends = name, depth, size, NO_ENDS
        self.n = self.children = self.leaves = self.saved = 0
        self.least, self.waiting = None, []

    def count(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def row(self, parent: int | None, up: str | None) -> tuple:
        return self.least, self.depth, parent, self.n, self.children, self.leaves, self.saved, self.ends, up

    def close(self, above: _Node | None) -> list[tuple]:
        """Finish the sums of this node and pass them on; rows of the nodes below."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size
        rows = [node.row(self.least, None) for node in self.waiting]
        self.waiting = []
        if above is not None:
            above.count(self.n, self.least)
            above.children += 1
            above.leaves += self.leaves
            above.saved += self.saved
            above.waiting.append(self)
        return rows


def sweep(containers: DataFrame) -> DataFrame:
    """Nodes of all containers, each read once in sorted order. ``up`` is set for
    the uppermost node of a container and names the node over it."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way: list[_Node] = []
        top = up = above = None
        rows: list[tuple] = []

        def leave(depth: int) -> None:
            """Close the nodes of the current way from ``depth`` nodes on."""
            while len(way) > depth:
                node = way.pop()
                rows.extend(node.close(way[-1] if way else None))
                if not way:
                    rows.append(node.row(above, up))

        for batch in batches:
            columns = (batch.column(x).to_pylist() for x in ("top", "depth", "up", "above", "steps", "n", "least", "ends"))
            for here, depth, here_up, here_above, steps, n, least, ends in zip(*columns):
                if here != top:
                    leave(0)
                    top, up, above = here, here_up, here_above
                # The way starts with the top of the container; steps has no entry for the root.
                names = [ROOT, *(step["node"] for step in steps)][depth:]
                same = 0
                while same < len(way) and same < len(names) and way[same].name == names[same]:
                    same += 1
                leave(same)
                for at in range(same, len(names)):
                    level = depth + at
                    way.append(_Node(names[at], level, steps[level - 1]["size"] if level else 0))
                way[-1].count(n, least)
                way[-1].ends = ends
            yield table(rows)
            rows.clear()
        leave(0)
        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                          [*(x.split()[0] for x in NODE.split(", ")), "up"])

    return containers.repartition("top").sortWithinPartitions("top", "steps").mapInArrow(visit, NODE + ", up string")


def _nodes_of(heads: DataFrame, below: DataFrame) -> DataFrame:
    """Nodes of the containers that burst in one round: a chain from the top of
    each to its last shared turn, where the containers ``below`` hang."""
    shared, steps = F.col("shared"), F.col("first.steps")
    last = F.when(shared > 0, F.try_element_at(steps, shared).getField("node")).otherwise(ROOT)
    chain = heads.withColumn("last", last).join(below.withColumnRenamed("up", "last"), "last").select(
        "top", "up", "above", "least", "n", "first", "shared", "children", "leaves", "saved", "depth",
        F.explode(F.sequence("depth", "shared")).alias("level"))
    size = F.when(F.col("level") > 0, F.try_element_at(steps, F.col("level")).getField("size")).otherwise(0)
    from_here = Window.partitionBy("top").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    is_top, is_last = F.col("level") == F.col("depth"), F.col("level") == F.col("shared")
    return chain.withColumn("own", (F.col("n") - 1) * size).select(
        F.col("least").alias("conv_id"), F.col("level").cast("long").alias("depth"),
        F.when(is_top, F.col("above")).otherwise(F.col("least")).alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.when(is_last, F.col("children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") + F.sum("own").over(from_here)).alias("saved_tokens"),
        F.when(is_last & (F.size(steps) == shared), F.col("first.ends")).otherwise(NO_ENDS).alias("ends_sha256"),
        F.when(is_top, F.col("up")).alias("up"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, most: int = 1000) -> DataFrame:
    """Every beginning that occurs in ``turns`` (conv_id, turn, role, text), once.

    Columns: conv_id, the smallest id of a conversation that begins so; depth, its
    number of turns; parent_conv_id, the same id for the beginning one turn
    shorter; n_convs, conversations that begin so; n_children, different next
    turns; n_leaves, longest beginnings that start with it; saved_tokens, the
    characters that need not be stored or computed again if this beginning and all
    that go on from it are kept once; ends_sha256, a digest of the ids of the
    conversations that end here.

    Turns are ordered by ``turn``, nulls first, and ties by a digest of what is said. A null role or
    text counts as empty. Rows without a conv_id belong to no conversation. Name
    conversations that may have no turns in ``conversations`` (conv_id): they end
    at the root. Without any conversation there are no rows. Repeated turns are
    turns of their own. ``most`` different conversations fit in one container. A
    conversation must fit in memory at some hundred bytes a turn.
    """
    paths = read_steps(turns)
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        paths = every.join(paths, "conv_id", "full").withColumn("steps", F.coalesce("steps", F.array().cast(STEPS)))
    containers, rounds = burst(stored(merge_equal(paths), "conversations"), most)
    found = stored(sweep(containers), "nodes")
    parts, tops = [found], found.where("up is not null")
    for heads in reversed(rounds):
        below = tops.groupBy("up").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"),
                                       F.sum("saved_tokens").alias("saved"))
        nodes = stored(_nodes_of(heads, below), "upper-nodes")
        parts.append(nodes)
        tops = tops.unionByName(nodes.where("up is not null"))
    return _union(parts).drop("up")
