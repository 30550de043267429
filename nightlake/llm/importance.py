"""Draw the documents that look most like a target collection, by importance resampling.

Word runs fall into hashed buckets.  The log ratio of a bucket's share in the target texts and in
the corpus is its gain, and a document weighs the mean gain of its runs.  Seeded Gumbel noise on top
of the weights turns the highest scores into a draw without replacement.  A quantile sketch gives a
bracket around the last drawn score; exact counts outside of it confirm or widen the bracket, and
only its rows are sorted to find the cutoff.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nightlake.llm.tables import LOWER, UPPER, stored

WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER_CASE = str.maketrans(UPPER, LOWER)
#: Word runs whose buckets a task remembers at a time.
REMEMBERED = 1 << 20


@dataclass(frozen=True)
class Resampling:
    """What to draw.

    ``longest_run`` is the highest number of words in a run, ``buckets`` the size of the model.
    ``percent`` of the documents with at least ``least_words`` words are drawn.  ``accuracy`` is
    the quantile sketch's: its ranks are off by a share of 1 / accuracy at most.
    """

    longest_run: int = 1
    buckets: int = 10_000
    least_words: int = 20
    percent: int = 10
    seed: int = 2024
    accuracy: int = 10_000


class _Buckets(dict):
    """Bucket of each word run, worked out once."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, run: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[run] = zlib.crc32(run.encode()) % self.size
        return bucket

    def of(self, text: str | None, longest_run: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all runs in it, repeats included."""
        words = WORD.findall((text or "").translate(LOWER_CASE))
        runs = list(words)
        for n in range(2, longest_run + 1):
            runs += map(" ".join, zip(*(words[i:] for i in range(n))))
        return len(words), np.fromiter(map(self.__getitem__, runs), np.int64, len(runs))


def bucket_counts(texts: DataFrame, rules: Resampling) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; only these sums reach the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(rules.buckets), np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets.of(text.as_py(), rules.longest_run)[1], minlength=rules.buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(rules.buckets, np.int64)
    partial = texts.select("text").mapInArrow(count, "bucket long, n long")
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths: log of its smoothed share in the target over that in the corpus."""
    all_corpus, all_target, m = float(corpus.sum()), float(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (all_corpus + m) / ((s + 1.0) * (all_target + m))
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(corpus, target)], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document in thousandths, the same on every run."""
    name = "" if doc_id is None else doc_id
    draw = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, rules: Resampling) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets(rules.buckets)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n_words, found = buckets.of(text.as_py(), rules.longest_run)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((doc_id, n_words, len(found), weight, weight + noise(doc_id, rules.seed)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def cutoff(scores: DataFrame, drawn: int, total: int, accuracy: int) -> Row:
    """``score`` and ``doc_id`` of the last of the ``drawn`` highest scores among ``total`` rows.

    The sketch's quantiles around the wanted rank bracket the cutoff.  Counting the rows above and
    inside shows whether it really lies there; if not, the next wider bracket is taken, up to the
    whole range.
    """
    wanted = 1 - drawn / total
    margins = [4.0**i / accuracy for i in range(1, 1 + math.ceil(math.log(accuracy, 4)))]
    shares = [s for m in margins for s in (max(0.0, wanted - m), min(1.0, wanted + m))]
    *ends, least, most = scores.agg(
        *(F.percentile_approx("score", s, accuracy) for s in shares), F.min("score"), F.max("score")
    ).first()
    for low, high in [*zip(ends[::2], ends[1::2]), (least, most)]:
        inside = F.col("score").between(low, high)
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < drawn <= above + within:
            bracket = scores.where(inside).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
            return bracket.offset(drawn - above - 1).first()
    raise ValueError("more rows to draw than there are")


def resample(docs: DataFrame, target: DataFrame, rules: Resampling = Resampling()) -> DataFrame:
    """Every document with its ``weight``, ``score`` and ``rank`` in the draw (null: not drawn).

    Only ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target`` are read.  A text without
    words, or a null one, weighs 0.  Equal scores rank by doc_id, null ids first; repeated rows are
    documents of their own and rank next to each other.  Nothing is drawn from an empty table.
    """
    gains = bucket_gains(bucket_counts(docs, rules), bucket_counts(target, rules))
    scored = stored(weigh(docs, gains, rules), "resample-scores")
    eligible = scored.where(F.col("n_words") >= rules.least_words)
    total = eligible.count()
    drawn = rules.percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = cutoff(eligible.select("score", "doc_id"), drawn, total, rules.accuracy)
    beyond = F.col("doc_id").isNull() if last.doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= last.doc_id)
    taken = (F.col("n_words") >= rules.least_words) & ((F.col("score") > last.score) | ((F.col("score") == last.score) & beyond))
    ranked = _ranked(scored.where(taken).select(columns))
    # Copies of the last drawn row share its score and id, but not its place.
    placed = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.where(~taken).select(*columns, F.lit(None).cast("long").alias("rank")))


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows with their ``rank`` by score: each task sorts a range, and ranges start where others end."""
    order = [F.desc("score"), F.col("doc_id").asc_nulls_first(), F.col("n_features"), F.col("weight")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), "resample-ranks")
    part = F.shiftright("_row", 33)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts, before = [], 0
    for size in sizes:
        starts.append((size.part, before))
        before += size.n
    known = rows.sparkSession.createDataFrame(starts, "part long, before long")
    in_range = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        numbered.withColumn("part", part)
        .join(F.broadcast(known), "part")
        .withColumn("rank", F.col("before") + in_range + 1)
        .drop("part", "before", "_row")
    )
