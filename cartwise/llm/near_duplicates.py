"""Join texts whose sets of word n-grams are nearly equal, and group them.

Two documents link when their Jaccard similarity reaches a threshold; the
result is exact. Documents lie in groups, and the union of a group's tokens
bounds how much of any document can lie in one of its members:

1. Every set is a group of its own. A document is dropped unless enough of its
   tokens occur in other groups at all. Few documents remain.
2. They are sorted by their smallest token hashes, which brings similar ones
   together, and compared with neighbours that links do not reach yet. Linked
   documents form larger groups.
3. A document stays only if enough of its tokens occur in other groups. For
   these the overlap with each single group is bounded by their rarest tokens, and
   only groups that qualify are opened and their members compared, in blocks.

Counting is linear in the number of tokens: no pairs are built for a token,
however many documents hold it. Equal sets are compared once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.llm.common import stored, stored_ids, text_or_empty
from cartwise.operators.graph import connected_components
from cartwise.session import shuffled

MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well spread bits
KEYS = 3  # smallest hashes under different mixes, by which similar documents meet
BEFORE = 64  # neighbours in that order that a document may be compared with
RANGE = 1_000_000  # tokens counted in one task
COUNTED = 20_000  # documents whose counts are added up in one task
SETS = "node long, size long, keys array<long>, tokens binary"
BLOCK = 256  # sets of a large family that are compared with as many others in one task
BLOBS = "part long, docs binary, sets binary, counts binary, tokens binary"


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, lower-cased from A
    to Z and separated by ASCII white space. A shorter text is one run."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=1)], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = len(hashes) - words + 1
    total = hashes[:runs].copy()
    for n in range(1, words):
        total = (total ^ (total >> np.uint64(29))) * MIX + hashes[n:n + runs]
    return np.unique(total ^ (total >> np.uint64(32)))


def set_name(tokens: np.ndarray) -> int:
    """A signed 64-bit hash that names a set; 0 for the empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64)) if len(tokens) else 0


def _each_text(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            yield part.column("doc_id"), [shingles(text.as_py(), words) for text in part.column("text")]


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles and node (the name of the set) for every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _each_text(batches, words):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array([set_name(x) for x in sets], pa.int64())],
                ["doc_id", "n_shingles", "node"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long")


def collect_sets(docs: DataFrame, words: int) -> DataFrame:
    """node, size, keys and the tokens themselves for every row."""
    mixes = [np.uint64(int(MIX) * (2 * n + 1) % 2**64) for n in range(1, KEYS + 1)]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _each_text(batches, words):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([[int((x * mix).min().astype(np.int64)) for mix in mixes] if len(x) else [] for x in sets],
                          pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "size", "keys", "tokens"])

    return docs.mapInArrow(collect, SETS)


def _deal_tokens(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row for each part of the token space, with the tokens of all sets in it.
    Groups that are the sets themselves are not written a second time."""
    tokens = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    part = (tokens >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16) if parts <= 65536 else part, kind="stable")
    part, owners, tokens = part[order], owners[order], tokens[order].astype(np.uint32)
    runs = np.flatnonzero(np.diff(part.astype(np.int64) * len(sets) + owners, prepend=-1))
    counts = np.diff([*runs, len(tokens)]).astype(np.int32)
    heads = np.flatnonzero(np.diff(part[runs].astype(np.int64), prepend=-1))
    rows = [(int(part[runs[a]]), ids[owners[runs[a:b]]].tobytes(), b"" if groups is ids else groups[owners[runs[a:b]]].tobytes(),
             counts[a:b].tobytes(), tokens[runs[a]:runs[b] if b < len(runs) else None].tobytes())
            for a, b in zip(heads, [*heads[1:], len(runs)])]
    kinds = (pa.int64(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)],
                                      ["part", "docs", "sets", "counts", "tokens"])


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _count_shared(table: pa.Table, buckets: int) -> pa.Table:
    """How many of a set's tokens in this part occur in another group: one row for
    each bucket of sets. Equal sets count once."""
    docs = _joined(table, "docs", np.int64)
    owners = np.repeat(np.arange(len(docs), dtype=np.uint64), _joined(table, "counts", np.int32))
    both = (_joined(table, "tokens", np.uint32).astype(np.uint64) << np.uint64(32)) | owners
    both.sort()
    owners = (both & np.uint64(0xFFFFFFFF)).astype(np.int32)
    both >>= np.uint64(32)
    starts = np.flatnonzero(np.diff(both, prepend=np.uint64(1 << 40)))
    del both
    groups = _joined(table, "sets", np.int64)
    held_by = (groups if len(groups) else docs)[owners]
    shared = np.minimum.reduceat(held_by, starts) != np.maximum.reduceat(held_by, starts)
    del held_by
    counts = np.bincount(owners[np.repeat(shared, np.diff([*starts, len(owners)]))], minlength=len(docs)).astype(np.int32)
    some = np.flatnonzero(counts)
    some = some[np.unique(docs[some], return_index=True)[1]]
    bucket = ((docs[some].astype(np.uint64) * MIX) >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    some, bucket = some[order], bucket[order].astype(np.int64)
    heads = np.flatnonzero(np.diff(bucket, prepend=-1))
    slices = [some[a:b] for a, b in zip(heads, [*heads[1:], len(some)])]
    return pa.table({"bucket": pa.array(bucket[heads], pa.int64()), "docs": pa.array([docs[x].tobytes() for x in slices], pa.binary()),
                     "counts": pa.array([counts[x].tobytes() for x in slices], pa.binary())})


def _add_counts(table: pa.Table) -> pa.Table:
    docs, places = np.unique(_joined(table, "docs", np.int64), return_inverse=True)
    return pa.table({"node": docs, "shared": np.bincount(places, _joined(table, "counts", np.int32)).astype(np.int64)})


def shared_tokens(dealt: DataFrame, documents: int) -> DataFrame:
    """node and shared: tokens that occur in other groups. Only 32 bits of a token
    and its part are compared, so the count may be slightly too high."""
    buckets = max(1, -(-documents // COUNTED))

    def count(table: pa.Table) -> pa.Table:
        return _count_shared(table, buckets)

    return dealt.groupBy("part").applyInArrow(count, "bucket long, docs binary, counts binary").groupBy("bucket").applyInArrow(
        _add_counts, "node long, shared long")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[n] for x in links], pa.int64()) for n in (0, 1)], ["a", "b"])


class _Groups:
    """Which nodes links have joined so far in one task."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def top(self, node: int) -> int:
        while node in self.above:
            up = self.above[node]
            self.above[node] = self.above.get(up, up)
            node = up
        return node

    def join(self, one: int, other: int) -> None:
        one, other = self.top(one), self.top(other)
        if one != other:
            self.above[max(one, other)] = min(one, other)

    def stars(self) -> list[tuple[int, int]]:
        """One link from each joined node straight to the least one it reaches."""
        return [(self.top(node), node) for node in list(self.above)]


def _link_neighbours(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that stand close when sorted by their keys.
    A task gives its groups as stars, so that no long chains have to be followed."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: deque[tuple] = deque(maxlen=BEFORE)
        groups = _Groups()
        for batch in batches:
            for at, (key, node) in enumerate(zip(batch.column("key").to_pylist(), batch.column("node").to_pylist())):
                tokens = np.frombuffer(batch.column("tokens")[at].as_py(), np.uint64)
                for other_key, other, other_tokens in reversed(recent):
                    if other_key != key:
                        break
                    if groups.top(node) != groups.top(other) and _similar(tokens, other_tokens, percent):
                        groups.join(node, other)
                recent.append((key, node, tokens))
        yield _pairs(groups.stars())

    orders = F.array(*[F.struct(*[F.col("keys")[(n + m) % KEYS].alias(name) for m, name in enumerate(("key", "next", "last"))])
                       for n in range(KEYS)])
    order = ["key", "next", "last", "size", "node"]
    return (sets.select("node", "size", "tokens", F.inline(orders)).repartitionByRange(*order)
            .sortWithinPartitions(*order).select("key", "node", "tokens").mapInArrow(compare, "a long, b long").distinct())


def _open_groups(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups, each due to two similar sets among ``members``
    (node, size, tokens, group).

    A group in which none of a set's rarest tokens occurs holds less than
    ``percent`` of the set's tokens and stays closed. Sets that rare tokens join
    form a family; only its members are compared, and never two of one group.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                tokens = np.frombuffer(batch.column("tokens")[at].as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(batch.column(name)[at], len(tokens)) for name in ("node", "size")), pa.array(tokens)],
                    ["node", "size", "token"])

    held = stored(members.select("node", "size", "tokens").mapInArrow(unpack, "node long, size long, token long"), "held")
    frequency = held.groupBy("token").agg(F.count("*").alias("n"), F.min("node").alias("a")).where("n > 1")
    # Tokens that only one set holds come first and match nothing.
    alone = F.col("size") - F.count("*").over(Window.partitionBy("node"))
    rare = (held.join(shuffled(frequency), "token").withColumn("alone", alone)
            .withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("n", "token")))
            .where(F.col("alone") + F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1))
    families = stored(connected_components(rare.where("a <> node").select("a", F.col("node").alias("b")).distinct(), "a", "b")
                      .withColumnRenamed("component", "family"), "families")
    shares = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares"))
    placed = families.join(shuffled(shares), "family").withColumn("own", F.pmod(F.xxhash64("node"), "shares").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).select(
        "node", "own", F.struct("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, met_here, groups = None, [], _Groups()
        for batch in batches:
            links = []
            columns = [batch.column(name).to_pylist() for name in ("key", "own", "group", "tokens")]
            for here, own, group, tokens in zip(*columns):
                if here != key:
                    links += groups.stars()
                    key, met_here, groups = here, [], _Groups()
                tokens = np.frombuffer(tokens, np.uint64)
                for other_own, other_group, other_tokens in met_here:
                    if (own != other_own or here["i"] == here["j"]) and groups.top(group) != groups.top(other_group) \
                            and _similar(tokens, other_tokens, percent):
                        groups.join(group, other_group)
                met_here.append((own, group, tokens))
            yield _pairs(links)
        yield _pairs(groups.stars())

    return (met.join(shuffled(members), "node").select("key", "own", "node", "group", "tokens").repartition("key")
            .sortWithinPartitions("key", "node").mapInArrow(compare, "a long, b long").distinct())


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row of ``docs``
    (doc_id, text).

    Documents link when 100 * intersection >= percent * union of their sets;
    component_id is the smallest doc_id that links reach, its own included. Null
    texts and texts without words have an empty set and no links. A row without
    an id can be reached but not name a component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    info = stored(describe_sets(texts, words), "sets")
    total, documents = info.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    parts = max(1, -(-total // RANGE))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _each_text(batches, words):
            names = np.array([set_name(x) for x in sets], np.int64)
            yield _deal_tokens(names, names, sets, parts)

    shared = shared_tokens(texts.where("doc_id is not null").mapInArrow(deal, BLOBS), documents)
    same = info.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"))
    enough = 100 * F.col("shared") >= percent * F.col("n_shingles")
    chosen = info.join(shuffled(shared), "node").where(enough).groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored_ids(chosen.select("doc_id"), "chosen")
    sets = stored(collect_sets(texts.join(chosen, "doc_id", "left_semi"), words), "near-sets")

    links = stored(_link_neighbours(sets, percent), "links")

    groups = connected_components(links, "a", "b").withColumnRenamed("component", "group")
    group_of = stored(sets.select("node").distinct().join(shuffled(groups), "node", "left").select(
        "node", F.coalesce("group", "node").alias("group")), "groups")
    near_total, near_sets = sets.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    near_parts = max(1, -(-near_total // RANGE))

    def deal_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _deal_tokens(batch.column("node").to_numpy(), batch.column("group").to_numpy(),
                               [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("tokens")], near_parts)

    outside = shared_tokens(sets.join(shuffled(group_of), "node").select("node", "group", "tokens").mapInArrow(deal_again, BLOBS), near_sets)
    left = sets.join(shuffled(outside), "node").where(
        100 * F.col("shared") >= percent * F.col("size")).join(shuffled(group_of), "node")
    left = stored(left.select("node", "size", "tokens", "group").dropDuplicates(["node"]), "remaining")
    more = stored(_open_groups(left, percent), "more-links")

    named = same.join(shuffled(groups), "node", "left").withColumn("group", F.coalesce("group", "node"))
    if not more.isEmpty():
        joined = connected_components(more, "a", "b").withColumnRenamed("node", "group")
        named = named.join(shuffled(joined), "group", "left").withColumn("group", F.coalesce("component", "group")).drop("component")
    ids = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    found = named.join(shuffled(ids), "group").select("node", "component_id")
    return info.join(shuffled(found), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
