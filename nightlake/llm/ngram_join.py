"""Jaccard join on word n-grams with several global token orders.

If two sets are similar enough, they share a token among the first few of each, whatever order
all tokens are put in.  So a pair is a candidate only when it does so under every order used here.
All orders put tokens that few sets hold first, which makes common passages useless as meeting
points.  The first order knows token frequencies only roughly, by buckets, and reads texts as they
are; the exact orders then look at the few sets that pass it.  Sets that are equal count as one from the start, and large groups of near copies are
compared with one central member first: pairs that are then known to be in one component need
no comparison of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.llm.components import components
from nightlake.llm.shingling import shingle_sets
from nightlake.llm.tables import stored


#: Large groups that are still apart are tried with other centres until the pairs left to compare
#: are few beside the entries, or until a turn halves them no more; all that is left is compared then.
PAIRS_PER_ENTRY = 4

#: Sets that meet in a token of at most so many are compared directly, larger crowds by their differences.
FEW_SETS = 16


#: Tokens are put in order by how often their bucket of this many bits occurs, so that the driver
#: and every task hold 65,536 counts, however large the corpus.
BUCKET_BITS = 16

#: Up to this many ids (8 bytes each) are sent to every executor, so that shingles and texts stay where they are.
BROADCAST_ROWS = 1_000_000


def _id_list(ids: DataFrame, label: str) -> DataFrame:
    """The stored ids, to be broadcast in joins when they are few."""
    ids = stored(ids, label)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def prefix_length(n: Column, percent: int) -> Column:
    """How many first tokens of a set of ``n`` must meet those of any similar set."""
    return n - F.ceil(n * percent / 100) + 1


def link_similar(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts link when the intersection of their shingle sets is at least ``percent`` of the union.
    The component is the smallest id reachable by links.  Texts without words, or null, have no
    shingles and stand alone.  Rows with the same id and equal texts share a component.
    """
    return _placed(docs, percent).select("doc_id", "n_shingles", "component_id")


def _placed(docs: DataFrame, percent: int) -> DataFrame:
    """The rows of :func:`link_similar` with ``set_id``, the hash of the text's words, and the ``root`` of their component."""
    sized = stored(docs.select("doc_id", "text").mapInArrow(_sizes, "doc_id long, set_id long, n_shingles long"), "join-sizes")
    members = _members(docs.select("text"), percent)
    roots = components(_links(_prefixes(members, percent), members, percent)).select(F.col("node").alias("set_id"), "root")
    placed = stored(sized.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "join-roots")
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root").select(
        "doc_id", "set_id", "root", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(set_id, len(grams)) for set_id, grams in shingle_sets(batch.column(1))]
        ids, sizes = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "set_id", "n_shingles"])


def _buckets(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_ranks(texts: DataFrame) -> np.ndarray:
    """Place of every bucket when those with the fewest tokens come first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, grams in shingle_sets(batch.column(0)):
                np.add.at(counts, _buckets(grams), 1)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    totals = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"]] = totals["n"]
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _members(texts: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and shingles, ``grams``, of every set that may have a similar one.

    Two similar sets share at least ``k`` of their first ``p + k - 1`` tokens in any order, where
    ``p`` is the prefix length.  Sets that share fewer with all others together are left out; a
    passage that many texts quote does not suffice.
    """
    ranks = _bucket_ranks(texts)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below = np.uint64((1 << 64 - BUCKET_BITS) - 1)
        for batch in batches:
            ids, needs, ends, tokens = [], [], [0], [np.zeros(0, np.uint64)]
            for set_id, grams in shingle_sets(batch.column(0)):
                if len(grams):
                    p = len(grams) - -(-len(grams) * percent // 100) + 1
                    k = min(max(1, p // 4), len(grams) - p + 1)
                    # The rank takes the bucket's place, so that every token keeps a number of its own.
                    ordered = np.sort(ranks[_buckets(grams)] << np.uint64(64 - BUCKET_BITS) | grams & below)
                    ids.append(set_id)
                    needs.append(k)
                    tokens.append(ordered[: p + k - 1])
                    ends.append(ends[-1] + len(tokens[-1]))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(needs, pa.int32()), lists], ["set_id", "k", "tokens"])

    entries = texts.mapInArrow(starts, "set_id long, k int, tokens array<long>").select("set_id", "k", F.explode("tokens").alias("token"))
    # One shuffle by token shows both who holds it and whether anyone else does.
    holders = Window.partitionBy("token")
    held = entries.withColumn("low", F.min("set_id").over(holders)).withColumn("high", F.max("set_id").over(holders))
    # Copies of a text add to its count, which lets more sets pass but never fewer.
    passing = held.where("low < high").groupBy("set_id").agg(F.count("*").alias("n"), F.first("k").alias("k")).where("n >= k")
    passing = _id_list(passing.select("set_id"), "join-passing")
    sets = texts.mapInArrow(_grams, "set_id long, grams array<long>").join(passing, "set_id", "left_semi")
    return stored(sets.dropDuplicates(["set_id"]), "join-members")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column(0)))
        ends = np.cumsum([0, *(len(grams) for _, grams in found)])
        values = np.concatenate([np.zeros(0, np.uint64), *(grams for _, grams in found)]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), lists], ["set_id", "grams"])


def _prefixes(members: DataFrame, percent: int) -> DataFrame:
    """Per set: its size, how many tokens no other set holds, and its shared prefix tokens under two orders.

    Tokens that only one set holds come first in both orders and use up places of its prefix.  Sets
    whose prefix holds nothing else have no similar set and are left out.
    """
    tokens = members.select("set_id", F.explode("grams").alias("token"))
    held = tokens.withColumn("held_by", F.count("*").over(Window.partitionBy("token"))).where("held_by > 1")
    shared = held.groupBy("set_id").agg(F.collect_list(F.struct("held_by", "token")).alias("shared"))
    coarse = F.transform(
        "shared", lambda s: F.struct(F.floor(F.log2(s["held_by"])).alias("held_by"), F.xxhash64(s["token"]).alias("mixed"), s["token"].alias("token"))
    )
    n = F.size("grams").cast("long")
    sized = shared.join(members.select("set_id", n.alias("n")), "set_id").withColumn("own", F.col("n") - F.size("shared"))
    places = F.greatest(F.lit(0), prefix_length(F.col("n"), percent) - F.col("own")).cast("int")

    def cut(ordered: Column) -> Column:
        return F.transform(F.slice(F.array_sort(ordered), 1, places), lambda s: s["token"])

    return stored(sized.where(places > 0).select("set_id", "n", "own", cut(F.col("shared")).alias("first"), cut(coarse).alias("second")), "join-prefixes")


def _links(prefixes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Similar pairs that connect every component, as ``a`` and ``b``."""
    entries = prefixes.select("set_id", "n", "own", F.posexplode("first").alias("place", "token"))
    # The shared tokens from this one on: all that two sets can have in common if they first meet here.
    entries = entries.withColumn("left", F.col("n") - F.col("own") - F.col("place")).drop("place").withColumn("root", F.col("set_id"))
    entries, links, turn, before = stored(entries, "join-entries"), None, 0, math.inf
    while True:
        # The member with the fewest tokens of its own is the most central one of its group.  Later
        # turns try others, as long as large groups are still in several parts.
        order = F.col("own") if turn == 0 else F.xxhash64(F.lit(turn), "set_id")
        centre = entries.groupBy("token").agg(F.min(F.struct(order.alias("o"), "set_id", "root")).alias("c"))
        stars = entries.join(centre, "token").where("root != c.root").select(F.col("c.set_id").alias("a"), F.col("set_id").alias("b"))
        found = _verified(stars.distinct(), prefixes, members, percent)
        links = stored(found if links is None else links.union(found), "join-links")
        roots = stored(components(links), "join-stars")
        placed = entries.drop("root").join(roots, F.col("set_id") == F.col("node"), "left")
        placed = placed.select("set_id", "n", "own", "left", "token", F.coalesce("root", "set_id").alias("root"))
        parts = placed.groupBy("token", "root").count().groupBy("token")
        parts = parts.agg(F.sum("count").alias("n_sets"), F.sum(F.col("count") * F.col("count")).alias("within"), F.count("*").alias("n_parts"))
        entries = stored(placed.join(parts.where("n_parts > 1").select("token"), "token"), "join-entries")
        rest = parts.agg(F.sum((F.col("n_sets") * F.col("n_sets") - F.col("within")) / 2)).first()[0] or 0
        turn += 1
        if rest > before / 2 or rest <= PAIRS_PER_ENTRY * entries.count():
            break
        before = rest
    held = entries.withColumn("held_by", F.count("*").over(Window.partitionBy("token")))
    few, crowded = (stored(held.where(c).drop("held_by"), "join-apart") for c in (f"held_by <= {FEW_SETS}", f"held_by > {FEW_SETS}"))
    pairs = _apart(few, percent)
    if not crowded.isEmpty():
        pairs = pairs.union(_apart_in_crowds(crowded, members, percent))
    return links.union(_verified(pairs.distinct(), prefixes, members, percent))


def _apart(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` that are still apart, meet in a token and may be similar.

    Prefixes are in one order for all sets, so a similar pair has enough tokens left where it first meets.
    """
    left, right = entries.alias("l"), entries.alias("r")
    return left.join(
        right,
        (F.col("l.token") == F.col("r.token"))
        & (F.col("l.root") < F.col("r.root"))
        & _may_link(*(F.col(c) for c in ("l.n", "l.left", "r.n", "r.left")), percent),
    ).select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"))


def _apart_in_crowds(entries: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs as :func:`_apart` finds them, for tokens that many sets hold.

    Sets that meet in tokens with the same central set are a crowd, and the tokens that more than half
    of them hold are its core.  Two sets differ from each other where just one of them differs from the
    core.  With ``d`` differences from the core, the ``excess`` of a set of ``n`` tokens is
    ``(100 + percent) * d - (100 - percent) * n``.  Two sets whose excesses add up to 0 or less are
    similar, and both are similar to the set of least excess, which stands for such pairs.  Any other
    similar pair has at least ``1 / (2 * (100 + percent))`` of that sum of differences in common.
    """
    centre = entries.groupBy("token").agg(F.min(F.struct("own", "set_id")).alias("c"))
    crowds = entries.join(centre, "token").select(F.col("c.set_id").alias("crowd"), "set_id", "root", "n").distinct()
    crowds = _id_list(crowds, "join-crowds")
    held = members.select("set_id", "grams").join(crowds, "set_id")
    counts = held.select("crowd", F.explode("grams").alias("token")).groupBy("crowd", "token").agg(F.count("*").alias("held_by"))
    sizes = crowds.groupBy("crowd").agg(F.count("*").alias("n_sets"))
    core = counts.join(sizes, "crowd").where("2 * held_by > n_sets").groupBy("crowd").agg(F.collect_list("token").alias("core"))
    held = held.join(core, "crowd", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    differing = F.concat(F.array_except("core", "grams"), F.array_except("grams", "core"))
    sets = held.select("crowd", "set_id", "root", "n", differing.alias("differing"))
    excess = (100 + percent) * F.size("differing").cast("long") - (100 - percent) * F.col("n")
    sets = stored(sets.withColumn("excess", excess).drop("n"), "join-differences")
    least = sets.groupBy("crowd").agg(F.min(F.struct("excess", "set_id")).alias("least"))
    sets = sets.join(least, "crowd")
    near = sets.where("excess + least.excess <= 0 AND set_id != least.set_id").select(F.col("least.set_id").alias("a"), F.col("set_id").alias("b"))
    # Rare differences come first; ``left`` counts the shared ones from each on.
    order = Window.partitionBy("crowd", "set_id").orderBy(F.desc("held_by"), F.desc("token"))
    tokens = (
        sets.select("crowd", "set_id", "root", "excess", "least", F.explode("differing").alias("token"))
        .withColumn("held_by", F.count("*").over(Window.partitionBy("crowd", "token")))
        .where("held_by > 1")
        .withColumn("left", F.row_number().over(order))
        .where(F.col("excess") + F.col("least.excess") <= 2 * (100 + percent) * F.col("left"))
    )
    tokens = stored(tokens.select("crowd", "token", "set_id", "root", "excess", "left"), "join-differing")
    both = F.col("l.excess") + F.col("r.excess")
    far = tokens.alias("l").join(
        tokens.alias("r"),
        (F.col("l.crowd") == F.col("r.crowd"))
        & (F.col("l.token") == F.col("r.token"))
        & (F.col("l.root") < F.col("r.root"))
        & (both > 0)
        & (both <= 2 * (100 + percent) * F.least("l.left", "r.left")),
    )
    return near.union(far.select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b")))


def _may_link(n_a: Column, left_a: Column, n_b: Column, left_b: Column, percent: int) -> Column:
    """Whether two sets would be similar if the one with fewer tokens left to share shared them all."""
    most = F.least(left_a, left_b)
    return 100 * most >= percent * (n_a + n_b - most)


def _verified(pairs: DataFrame, prefixes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs that also meet under the second order and whose sets are similar."""
    brief = prefixes.select("set_id", "n", "own", "second")
    met = (
        pairs.join(brief.toDF("a", "n_a", "own_a", "second_a"), "a")
        .join(brief.toDF("b", "n_b", "own_b", "second_b"), "b")
        .where(_may_link(F.col("n_a"), F.col("n_a") - F.col("own_a"), F.col("n_b"), F.col("n_b") - F.col("own_b"), percent))
        .where(F.arrays_overlap("second_a", "second_b"))
        .select("a", "b")
    )
    met = stored(met, "join-met")
    # Only the shingles of sets in these pairs travel.
    needed = _id_list(met.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "join-needed")
    full = members.select("set_id", "grams").join(needed, "set_id", "left_semi")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - shared
    return (
        met.join(full.toDF("b", "grams_b"), "b")
        .join(full.toDF("a", "grams_a"), "a")
        .where(100 * shared >= percent * union)
        .select("a", "b")
    )


def _with_set_id(docs: DataFrame, name: str) -> DataFrame:
    place = docs.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([set_id for set_id, _ in shingle_sets(batch.column(place))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, name])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(name, T.LongType())]))


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the row of the smallest id of each component; rows without an id all stay.

    Rows that share an id but hold different texts are judged one by one, each by its own text.
    """
    found = stored(_placed(docs, percent).where("doc_id IS NOT NULL"), "join-result")
    leaving = found.where("doc_id != component_id").select("doc_id").distinct()
    repeated = _id_list(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "join-repeated")
    once = docs.join(_id_list(leaving.union(repeated), "join-leaving"), "doc_id", "left_anti")
    # The few rows whose id is not theirs alone are told apart by their words.
    first = found.where("doc_id = component_id").join(repeated, "doc_id", "left_semi")
    first = first.select(F.col("doc_id").alias("_id"), F.col("set_id").alias("_set"), F.col("root").alias("_root")).distinct()
    again = _with_set_id(docs.join(repeated, "doc_id", "left_semi"), "_words")
    again = again.join(first, (F.col("doc_id") == F.col("_id")) & (F.col("_words") == F.col("_set"))).dropDuplicates(["_id", "_root"])
    return once.select(docs.columns).unionByName(again.select(docs.columns))
