"""The trie of all conversation beginnings: who shares which first turns, and what sharing saves.

Every turn becomes an id, and eight ids at a time stand side by side in the columns of a row.  One SQL
ROLLUP over these columns counts all prefixes of a row together; ``grouping_id`` tells how many
turns a result covers.  A longer conversation goes on in further rows, each keyed by the node that
the row before it ended at, so no row and no group holds a whole long conversation.

A first rollup finds the smallest conversation of every node.  That conversation owns the node, so
each node is counted once when a second rollup adds up what lies below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightlake.llm.tables import stored, words

#: Turns in a row.
WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
NODE = ["depth", "key_a", "key_b"]
#: Conversations whose ids are written into one piece of text before digesting.
PIECE_IDS = 10_000


def _place_keys(depth: Column, turn_id: Column) -> list[Column]:
    """Two independent numbers for a turn at its place; a node's key joins those of its turns by XOR."""
    return [F.xxhash64(depth, turn_id), F.xxhash64(turn_id, depth)]


def turn_blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every eight turns of a conversation, and one for a conversation without turns.

    ``t1`` to ``t8`` hold the turns' ids and word counts, ``key_a`` and ``key_b`` name the node
    before them, ``before`` counts the words up to there.  ``n_turns`` and ``n_words`` are those of
    the whole conversation, ``end_a`` and ``end_b`` its last node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    ids = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", digest.alias("id"), F.size(words(text)).cast("long").alias("words")
    )
    whole = Window.partitionBy("conv_id")
    in_order = whole.orderBy(F.col("turn").asc_nulls_first(), "id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = ids.withColumn("n", F.row_number().over(in_order)).withColumn("said", F.struct("id", "words"))
    key_a, key_b = _place_keys(F.col("n"), F.col("id"))
    placed = placed.withColumn("a", key_a).withColumn("b", key_b)
    earlier = lambda total: F.coalesce(total.over(so_far), F.lit(0))
    blocks = placed.select(
        "conv_id",
        "n",
        F.floor((F.col("n") - 1) / WIDTH).cast("int").alias("block"),
        earlier(F.bit_xor("a")).alias("key_a"),
        earlier(F.bit_xor("b")).alias("key_b"),
        earlier(F.sum("words")).alias("before"),
        *(F.lead("said", i).over(in_order).alias(t) if i else F.col("said").alias(t) for i, t in enumerate(TURNS)),
        F.count("*").over(whole).alias("n_turns"),
        F.sum("words").over(whole).alias("n_words"),
        F.bit_xor("a").over(whole).alias("end_a"),
        F.bit_xor("b").over(whole).alias("end_b"),
    )
    blocks = blocks.where((F.col("n") - 1) % WIDTH == 0).drop("n")
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ids.select("conv_id").distinct(), "conv_id", "left_anti")
    types = {f.name: f.dataType for f in blocks.schema.fields}
    nothing = {t: F.lit(None) for t in TURNS}
    return blocks.unionByName(
        silent.select("conv_id", *(nothing.get(c, F.lit(0)).cast(types[c]).alias(c) for c in blocks.columns[1:]))
    )


def _prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """One row per trie node: its key, depth, parent's key, last turn's words and the measures."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, key_a, key_b, {', '.join(TURNS)}, bit_count(grouping_id()) AS rolled_up,
                   max(before) AS before, {measures}
            FROM {{blocks}} GROUP BY block, key_a, key_b, ROLLUP({', '.join(TURNS)})""",
        blocks=blocks,
    )
    level = F.lit(WIDTH) - F.col("rolled_up")
    path = F.array(*TURNS)
    last = F.when(level > 0, F.get(path, level - 1))
    # Level 0 of later blocks is the node that the block before ended at; empty columns are no turns.
    real = rolled.withColumn("level", level.cast("int")).withColumn("last", last).where(
        "(level = 0 AND block = 0) OR last IS NOT NULL"
    )
    depth = (F.col("block") * WIDTH + F.col("level")).cast("int")
    keys = []
    for name, which in (("key_a", 0), ("key_b", 1)):
        parent = F.col(name)
        for i, t in enumerate(TURNS[:-1], 1):
            own = _place_keys(F.col("block") * WIDTH + F.lit(i), F.col(f"{t}.id"))[which]
            parent = parent.bitwiseXOR(F.when(F.col("level") > i, own).otherwise(F.lit(0)))
        keys.append(parent.alias(f"parent_{name[-1]}"))
    words_before = F.col("before")
    for i, t in enumerate(TURNS[:-1], 1):
        words_before = words_before + F.when(F.col("level") > i, F.col(f"{t}.words")).otherwise(F.lit(0))
    names = [c for c in rolled.columns if c not in {"block", "key_a", "key_b", "rolled_up", "before", *TURNS}]
    nodes = real.select(depth.alias("depth"), *keys, words_before.alias("before"), "last", *names)
    own_a, own_b = _place_keys(F.col("depth"), F.col("last.id"))
    step = lambda parent, own: F.col(parent).bitwiseXOR(F.coalesce(F.when(F.col("depth") > 0, own), F.lit(0)))
    return nodes.select(
        "depth", step("parent_a", own_a).alias("key_a"), step("parent_b", own_b).alias("key_b"), "parent_a", "parent_b",
        "before", F.coalesce("last.words", F.lit(0)).cast("long").alias("words"), *names,
    )


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``blocks`` (see :func:`turn_blocks`).

    ``conv_id`` is the smallest conversation that starts so, ``n_convs`` their number, and
    ``parent_conv_id`` the parent's ``conv_id`` (null for the root, which has no turns).
    ``n_children`` are the next turns found, ``n_leaves`` the nodes at or below this one that nobody
    continues.  ``saved_tokens`` adds up, over the same nodes, the words of the last turn for every
    conversation but the first: what a cache of shared beginnings saves.

    Turns without a number come first; those that share one follow in a fixed order.  Null roles
    and texts are empty, and turns without a conversation are left out.  An empty table has no nodes.
    """
    nodes = _prefixes(blocks, "min(conv_id) AS conv_id, max(n_turns) AS longest")
    owned = nodes.groupBy("conv_id").agg(
        F.sum("words").alias("own_words"),
        F.min("before").alias("own_start"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("own_leaf"),
    )
    owners = blocks.join(owned, "conv_id", "left")
    nodes = stored(
        _prefixes(
            owners,
            """count(*) AS n_convs, sum(n_words) AS all_words, sum(coalesce(own_leaf, 0)) AS n_leaves,
               sum(coalesce(own_words, 0)) AS node_words, min(conv_id) AS conv_id, min(own_start) AS own_start""",
        ),
        "trie-nodes",
    )
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    # Every member's words from here on, less one copy of each node's.  What the owner holds above this
    # node does not count; it starts first of all members, as the others' own nodes lie further down.
    copies = F.col("all_words") - F.col("n_convs") * F.col("before")
    once = F.col("node_words") - (F.col("before") - F.col("own_start"))
    counted = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").withColumn("saved_tokens", copies - once)
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    # A node with very many children makes one side of this join uneven; Spark splits that side as it runs.
    return counted.join(parents, ["depth", "parent_a", "parent_b"], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
    )


def ending_digests(blocks: DataFrame) -> DataFrame:
    """Digest of the ids of all conversations that end at a node, in order and joined by commas.

    Ids are joined in pieces of bounded size, and a task reads the pieces of a node in turn, so it
    never holds more than one.
    """
    ends = blocks.where("block = 0").select(F.col("n_turns").cast("int").alias("depth"), F.col("end_a").alias("key_a"), F.col("end_b").alias("key_b"), "conv_id")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            keys = zip(*(batch[c].to_pylist() for c in NODE))
            for key, text in zip(keys, batch["ids"]):
                if key == node:
                    running.update(b"," + text.as_py().encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(text.as_py().encode())
            yield _digests(done)
        if node is not None:
            yield _digests([(*node, running.hexdigest())])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        digest, "depth int, key_a long, key_b long, ends_sha256 string"
    )


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string())
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, [*NODE, "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` with ``ends_sha256``, the digest of the conversations ending there.

    ``conversations`` lists every ``conv_id``, also of those without turns.
    """
    blocks = stored(turn_blocks(turns, conversations), "trie-blocks")
    report = prefix_trie(blocks).join(ending_digests(blocks), NODE, "left")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return report.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
