"""Mix documents of several sources to target weights, in whole copies.

Every document of a source is wanted equally often, say 1.37 times. It is taken
once, and the fraction 0.37 is rounded by pivotal sampling: two documents trade
their fractions, so that the expected number of words stays the same, until one
of them is settled at no copy or one more. Groups of documents settle all but one
member, and the survivors meet in fewer groups, up to one for each source. Long
documents go first; what they miss the target by is spread over the others, so
that a source misses its target by about one short document.

Everything is built from DataFrame functions, and chance comes from hashes of
the ids, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwise.session import cut_lineage

# Words are traded in integer parts, so that settled documents are exactly settled.
PARTS = 1 << 20


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """source, source_size, documents and target for rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight. None gets more than ``most`` times its own size;
    what it would have had beyond that goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row for each source from here on.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    total = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(total) - (F.sum("limit").over(by_limit) - F.col("limit")))
             / (F.sum("weight").over(total) - (F.sum("weight").over(by_limit) - F.col("weight"))))
    return (sources.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
            .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # The first source that the level does not fill up sets the share of all the later ones.
            .withColumn("share", F.max(F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(total))
            .select("source", "source_size", "documents", F.least("limit", F.col("share") * F.col("weight")).alias("target")))


def mix(sizes: DataFrame, weights: list[float], most: float = 3.0, fan_in: int = 48, seed: int = 0) -> DataFrame:
    """Return doc_id, source, size, source_size, target and copies for rows of
    (doc_id, source, size).

    Rows that repeat an id in a source count as one document of their summed
    size. A document without words gets the whole part of the copies that its
    source's documents are wanted.
    """
    documents = sizes.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    targets = cut_lineage(source_targets(documents, weights, most)).withColumnRenamed("source", "of")
    largest = targets.agg(F.max("documents")).first()[0] or 0
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanting = (documents.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
               .withColumn("wanted", wanted)
               .withColumn("long", F.col("size") * F.col("documents") > F.col("source_size")))
    wanting = cut_lineage(wanting)

    long = _round(wanting.where("long"), largest, fan_in, seed)
    missed = long.groupBy(F.col("source").alias("of")).agg(
        F.sum(F.col("size") * F.col("copies") - F.col("size") * F.col("wanted")).alias("over"),
        F.sum("size").alias("long_size"))
    short = (wanting.where("not long").join(missed, F.col("source").eqNullSafe(F.col("of")), "left")
             .withColumn("shift", F.try_divide("over", F.col("source_size") - F.col("long_size")))
             .withColumn("wanted", F.greatest(F.lit(0.0), F.least(
                 F.lit(float(most)), F.col("wanted") - F.coalesce("shift", F.lit(0.0))))))
    return long.unionByName(_round(short.select(wanting.columns), largest, fan_in, seed)).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _round(items: DataFrame, largest: int, fan_in: int, seed: int) -> DataFrame:
    """Add copies: ``wanted`` rounded down or up, with nearly the same words in
    each source. ``largest``: documents of the largest source."""
    items = (items.withColumn("copies", F.floor("wanted").cast("long"))
             .withColumn("parts", F.round((F.col("wanted") - F.col("copies")) * F.col("size") * PARTS).cast("long"))
             .withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / fan_in))))
    settled, level = [], 0
    while True:
        level += 1
        folded = cut_lineage(_fold(items, seed + level))
        settled.append(folded.where(~_is_open(F.col)))
        items = folded.where(_is_open(F.col)).withColumn("group", F.floor(F.col("group") / fan_in))
        if fan_in ** level >= largest:
            break
    # At most one document of each source is left.
    lucky = _chance("doc_id", "source", F.lit(seed)) * F.col("size") * PARTS < F.col("parts")
    settled.append(items.withColumn("parts", F.when(lucky, F.col("size") * PARTS).otherwise(0)))
    return reduce(DataFrame.unionByName, settled).withColumn(
        "copies", F.col("copies") + F.when(F.col("parts") > 0, 1).otherwise(0)).drop("parts", "chance", "group")


def _chance(*columns) -> Column:
    """A number from 0 to 1 that the columns decide."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _is_open(item: Callable[[str], Column]) -> Column:
    """Whether a document is still between no copy and one more."""
    return (item("parts") > 0) & (item("parts") < item("size") * PARTS)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``then``."""
    return F.transform(F.array(value), then)[0]


def _fold(items: DataFrame, seed: int) -> DataFrame:
    """Settle all documents of each group but one at most."""
    kind = "struct<doc_id:bigint,size:bigint,copies:bigint,parts:bigint,chance:double>"

    def with_parts(item: Column, parts: Column) -> Column:
        return F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"), item["copies"].alias("copies"),
                        parts.alias("parts"), item["chance"].alias("chance"))

    def state(open_item: Column, done: Column) -> Column:
        return F.struct(open_item.alias("open"), done.alias("done"))

    def trade(so_far: Column, new: Column) -> Column:
        """Move words between the open document and a new one until one is settled."""
        old = so_far["open"]
        give = F.least(old["parts"], new["size"] * PARTS - new["parts"])
        take = F.least(old["size"] * PARTS - old["parts"], new["parts"])
        moved = F.when(new["chance"] * (give + take) < take, give).otherwise(-take)
        return _let(moved, lambda move: _let(
            F.array(with_parts(old, old["parts"] - move), with_parts(new, new["parts"] + move)),
            lambda pair: state(F.get(F.filter(pair, lambda x: _is_open(x.getItem)), F.lit(0)),
                               F.concat(so_far["done"], F.filter(pair, lambda x: ~_is_open(x.getItem))))))

    def add(so_far: Column, new: Column) -> Column:
        return (F.when(~_is_open(new.getItem), state(so_far["open"], F.concat(so_far["done"], F.array(new))))
                .when(so_far["open"].isNull(), state(new, so_far["done"]))
                .otherwise(trade(so_far, new)))

    def finish(end: Column) -> Column:
        return F.when(end["open"].isNull(), end["done"]).otherwise(F.concat(end["done"], F.array(end["open"])))

    group = ["source", "source_size", "documents", "target", "wanted", "long", "group"]
    member = F.struct("doc_id", "size", "copies", "parts", _chance("doc_id", "source", F.lit(seed)).alias("chance"))
    start = state(F.lit(None).cast(kind), F.array().cast(f"array<{kind}>"))
    folded = F.aggregate(F.sort_array(F.collect_list(member)), start, add, finish)
    return items.groupBy(*group).agg(folded.alias("items")).select(*group, F.inline("items"))
