"""Reply trees to chat texts: every root-to-leaf path can become one conversation.

Iterative self-joins let each message reach twice as far up in every round, until it knows its
whole path.  Branches are ranked by the scores of their messages, and each chosen path is written
with turn markers.  Control strings inside texts are escaped, so a text can never end its turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightlake.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates; in texts, a backslash goes behind their first character.
CONTROL = re.compile(r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def as_replies(conversations: DataFrame) -> DataFrame:
    """Rows of plain conversations as messages that each answer the one before.

    Turns that share a number follow each other by role and text.  A null text is empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = lambda n: F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("none")), F.lit(":"), n.cast("string"))
    return (
        conversations.select("conv_id", "role", F.coalesce("text", F.lit("")).alias("text"), F.row_number().over(order).alias("n"))
        .withColumn("message_id", name(F.col("n")))
        .withColumn("parent_id", F.when(F.col("n") > 1, name(F.col("n") - 1)))
        .withColumn("score", F.lit(0.0))
        .drop("n")
    )


def reply_paths(messages: DataFrame) -> DataFrame:
    """``leaf_id``, ``root_id``, ``path`` of message ids and summed ``score`` for every leaf.

    A message whose parent is missing is a root.  Messages that answer each other in a ring have no
    root and so no path.
    """
    ids = messages.select(F.col("message_id").alias("parent_id")).distinct()
    reach = messages.select("message_id", "parent_id", "score").join(ids.withColumn("known", F.lit(True)), "parent_id", "left")
    reach = stored(
        reach.select("message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.array("message_id").alias("path"), F.coalesce("score", F.lit(0.0)).alias("score")),
        "chat-paths",
    )
    left, longest = reach.where("up IS NOT NULL").count(), 1
    n_messages = left + 1
    while left and longest < n_messages:
        above = reach.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("path").alias("front"), F.col("score").alias("more"))
        # Paths that have reached their root wait; only the others look further up.
        reach = stored(
            reach.where("up IS NOT NULL").join(above, "up", "left").select(
                "message_id",
                F.col("next").alias("up"),
                F.concat(F.coalesce("front", F.array().cast("array<string>")), "path").alias("path"),
                (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            ).unionByName(reach.where("up IS NULL")),
            "chat-paths",
        )
        left, longest = reach.where("up IS NOT NULL").count(), 2 * longest
    answered = messages.where("parent_id IS NOT NULL").select(F.col("parent_id").alias("message_id")).distinct()
    return reach.where("up IS NULL").join(answered, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf_id"), F.get("path", F.lit(0)).alias("root_id"), "path", "score"
    )


def format_chats(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``conv_id``, ``leaf_id``, ``formatted`` text and ``loss_spans``.

    Of every tree, the ``branches`` paths with the highest score are written, ties by leaf id.
    ``loss_spans`` hold the start and end of each assistant text in ``formatted``, in code points.
    """
    best = Window.partitionBy("root_id").orderBy(F.desc("score"), "leaf_id")
    chosen = reply_paths(messages).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    steps = chosen.select("leaf_id", F.posexplode("path").alias("at", "message_id"))
    turns = (
        steps.join(messages.select("message_id", "conv_id", "role", "text"), "message_id")
        .groupBy("conv_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"].to_pylist()]
            texts, spans = pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["leaf_id"], texts, spans], ["conv_id", "leaf_id", "formatted", "loss_spans"])

    return turns.mapInArrow(write, "conv_id long, leaf_id string, formatted string, loss_spans array<array<long>>")


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[list[int]]]:
    """The chat text of (role, text) turns and the spans that count for the loss."""
    out, at, spans = [], 0, []
    for role, text in turns:
        # A role ends at the line's end, so its own line breaks are written as \n.
        head = START + _escape(role or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = _escape(text or "")
        if role == "assistant":
            spans.append([at + len(head), at + len(head) + len(body)])
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a chat text."""
    role = lambda line: _unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line))
    return [(role(m[1]), _unescape(m[2])) for m in TURN.finditer(formatted)]


def _escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def _unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of the chat texts gets back: counts and digests of turns and loss texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
                turns = read_turns(text)
                loss = "".join(_unescape(text[a:b]) for a, b in spans)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), _sha(whole), len(loss), _sha(loss), len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
