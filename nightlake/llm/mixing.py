"""Mix sources to target weights by Sainte-Lague apportionment of words.

Each source gets a target of words from its weight.  The documents of a source lie in shards, in
an order drawn by a seed, and every shard is a ring of words.  The words of a source's target go
to its shards one after the other by the highest quotient of target and 1, 3, 5, ..., which gives
every shard an integer quota, however small the source is.  A quota above the shard's own words
takes the whole ring first; the rest of it is a run of words from a seeded start.  All steps are
Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlake.llm.tables import stored, words


@dataclass(frozen=True)
class Mix:
    """What to mix.

    ``weights`` go to the sources in order of their names, over and over, a null name last.  The
    mix holds ``share`` times all words; a source gives at most ``most`` times its own.  The corpus
    is cut into about ``shards`` shards, but into fewer when they would hold less than
    ``shard_docs`` documents, as a run of words then covers hardly any document as a whole.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: int = 2
    shards: int = 2_000
    shard_docs: int = 20
    seed: int = 17


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: its words, documents and target.

    A target is the smaller of the source's limit and ``level * weight``, where the level is the
    one that makes the targets add up to the words wanted.  That is the end of handing out the
    excess of full sources by weight until no source is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, mix.weights)), (F.row_number().over(by_name) - 1) % len(mix.weights) + 1)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", (mix.most * F.col("source_size")).cast("double"))
    )
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Were every source before this one full, this would be the level of the others.  It rises as
    # long as full sources are left out and falls afterwards, so the highest one is right.
    level = (mix.share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .drop("level", "cap", "weight")
    )


def shard_quotas(shards: DataFrame) -> DataFrame:
    """``shards`` (``shard_size``, ``shard_target``) with a ``quota`` of words.

    The quotas of a source add up to its rounded target.  Every shard surely gets the whole part of
    its own target less two words, so only the quotients around the last word handed out are listed
    and ranked.
    """
    of_source = Window.partitionBy("source")
    sized = shards.withColumn("sure", F.greatest(F.lit(0), F.floor("shard_target") - 2).cast("long")).withColumn(
        "open", F.round(F.sum("shard_target").over(of_source)) - F.sum("sure").over(of_source)
    )
    quotients = sized.withColumn("next", F.explode(F.sequence(F.lit(0), F.lit(5)))).withColumn(
        "quotient", F.col("shard_target") / (2 * (F.col("sure") + F.col("next")) + 1)
    )
    by_quotient = of_source.orderBy(F.desc("quotient"), "shard", "next")
    return (
        quotients.withColumn("won", (F.row_number().over(by_quotient) <= F.col("open")).cast("long"))
        .groupBy("source", "shard", "shard_size")
        .agg((F.first("sure") + F.sum("won")).alias("quota"))
    )


def take_mixed(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with every row as often as the mix takes it: a run's first and last document are rounded."""
    taken = _mixed(docs, mix).groupBy("_place").agg(F.round(F.avg(F.col("taken") / F.greatest(F.col("size"), F.lit(1)))).cast("int").alias("times"))
    placed = docs.withColumn("_place", _place(mix)).join(taken.where("times > 0"), "_place")
    return placed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(docs.columns)


def _place(mix: Mix) -> Column:
    """A row's place in the seeded order of its source."""
    return F.xxhash64(F.lit(mix.seed), F.col("doc_id"), F.col("text"))


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``taken`` counts repeats and never exceeds ``mix.most`` times ``size``.  Texts that are null or
    blank have size 0 and none taken.  Rows with equal ids and texts may swap their words taken.
    The text itself is never shuffled.
    """
    return _mixed(docs, mix).drop("_place")


def _mixed(docs: DataFrame, mix: Mix) -> DataFrame:
    docs = docs.drop("size", "source_size", "target", "taken")
    rows = docs.withColumns({"size": F.size(words(F.col("text"))).cast("long"), "_place": _place(mix)}).drop("text")
    rows = stored(rows, "mix-sizes")
    targets = stored(source_targets(rows.select("source", "size"), mix), "mix-targets")
    docs_per_shard = F.greatest(F.lit(mix.shard_docs), F.ceil(F.sum("source_docs").over(Window.partitionBy()) / mix.shards))
    targets = targets.withColumn("_shards", F.ceil(F.col("source_docs") / docs_per_shard))
    rows = (
        rows.alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("r.*", "t.source_size", "t.target", F.pmod("_place", "_shards").alias("shard"))
    )
    shards = rows.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"),
        F.first(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)).alias("rate"),
    )
    quotas = stored(shard_quotas(shards.withColumn("shard_target", F.col("rate") * F.col("shard_size"))), "mix-quotas")
    in_shard = Window.partitionBy("source", "shard").orderBy("_place", "doc_id")
    placed = rows.withColumn(
        "_start", F.coalesce(F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return (
        placed.alias("p")
        .join(quotas.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source")) & (F.col("p.shard") == F.col("q.shard")))
        .select("p.*", "q.shard_size", "q.quota")
        .withColumn("taken", _taken(mix))
        .drop("_start", "shard", "shard_size", "quota")
    )


def _taken(mix: Mix) -> Column:
    """Words of a document that the shard's quota covers."""
    size, ring = F.col("size"), F.greatest(F.col("shard_size"), F.lit(1))
    quota = F.least("quota", mix.most * F.col("shard_size"))
    rounds, rest = F.floor(quota / ring), quota % ring
    start = F.pmod(F.xxhash64(F.lit(mix.seed), "p.source", "p.shard"), ring)
    # The run of words is [start, start + rest) on the ring; the document lies at its own offset
    # and, for a run that goes on past the ring's end, once more a ring later.
    covered = F.lit(0)
    for turn in (0, 1):
        first = F.col("_start") + turn * ring
        covered += F.greatest(F.lit(0), F.least(first + size, start + rest) - F.greatest(first, start))
    return (rounds * size + covered).cast("long")
