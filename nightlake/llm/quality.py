"""Quality rules: plain text statistics and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed buckets of single words and word pairs: one
counted on documents that are labelled as good (the trusted target), one on the whole corpus.  A
document scores the mean log ratio of its n-grams, so length does not matter, and is kept when
that mean reaches a threshold.  All steps are Spark SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightlake.llm.tables import WHITE_SPACE, bind, stored, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Parameters of the rules.

    ``buckets`` bounds the model, whatever the corpus holds.  ``labelled_rows`` bounds how many
    good and how many bad labelled documents the trusted counts and the threshold are fitted on;
    the corpus counts cover every document.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    buckets: int = 1 << 16
    labelled_rows: int = 20_000
    smoothing: float = 1.0
    tail: float = 0.01


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol, repeated-line and repeated-word counts of the whole text.

    A null text counts as empty; all of its counts are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, WHITE_SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_hashes", _hashes(F.col("_words")))
        .withColumn("n_repeat_words", _words_in_repeated_windows(F.col("_hashes")))
        .drop("_words", "_lines")
    )


def _next(items: Column, step: int) -> Column:
    """The array without its first ``step`` items."""
    return F.slice(items, step + 1, F.greatest(F.size(items), F.lit(1)))


def _hashes(word_list: Column) -> Column:
    """Hash of every word, in text order."""
    return F.transform(word_list, lambda w: F.xxhash64(w))


def _windows(hashes: Column) -> Column:
    """Hash of every three words in a row."""
    last_two = F.zip_with(_next(hashes, 1), _next(hashes, 2), lambda b, c: F.xxhash64(b, c))
    three = F.zip_with(hashes, last_two, lambda a, rest: F.xxhash64(a, rest))
    return F.slice(three, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def _grams(hashes: Column) -> Column:
    """Hashes of the single words and of every two words in a row."""
    return F.concat(hashes, F.zip_with(hashes, _next(hashes, 1), lambda a, b: F.xxhash64(a, b)))


def _repeated(in_order: Column) -> Column:
    """Items of a sorted array that have an equal neighbour, once each."""
    return F.array_distinct(F.array_compact(F.zip_with(in_order, _next(in_order, 1), lambda a, b: F.when(a == b, a))))


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Number of words that lie in a three-word window whose words occur again in the same text."""
    return bind(
        bind(hashes, _windows),
        lambda w: bind(bind(F.sort_array(w), _repeated), lambda repeated: _covered(w, repeated)),
    )


def _covered(windows: Column, repeated: Column) -> Column:
    few = F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i))
    # With many repeated windows, a look-up for each would take the square of the text's length:
    # sort the windows with their places instead, which puts equal ones side by side.
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    after = F.zip_with(placed, _next(placed, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    many = F.sort_array(F.flatten(F.array_compact(after)))
    places = F.when(F.size(repeated) <= 32, F.array_compact(few)).otherwise(many)
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"].cast("long"),
    )
    return F.when(F.size(repeated) == 0, F.lit(0).cast("long")).otherwise(covered)


def _labelled_sample(labels: DataFrame, rules: QualityRules) -> DataFrame:
    """Up to ``labelled_rows`` good and as many bad document ids, the same ones on every run."""
    by_doc = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .where("low = high AND low IN (0, 1)")
        .select("doc_id", (F.col("low") == 1).alias("_good"))
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good = by_doc.where("_good").orderBy(*order).limit(rules.labelled_rows)
    return good.unionByName(by_doc.where("NOT _good").orderBy(*order).limit(rules.labelled_rows))


@dataclass(frozen=True)
class RatioModel:
    """Log ratio of each bucket and the lowest mean ratio of a kept document."""

    ratios: tuple[float, ...]
    threshold: float

    def score(self, grams: Column) -> Column:
        """Mean log ratio of a text's n-grams, from their buckets; 0 for a text without words."""
        # One literal text that Spark turns into an array once, when it plans the query.
        ratios = F.split(F.lit(",".join(f"{r:.6f}" for r in self.ratios)), ",").cast("array<double>")
        total = F.aggregate(grams, F.lit(0.0), lambda acc, bucket: acc + F.get(ratios, bucket))
        return F.when(F.size(grams) == 0, 0.0).otherwise(total / F.size(grams))


def fit_ratio(texts: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()) -> RatioModel:
    """Count the n-gram buckets of the whole corpus and of its trusted part, and set the threshold.

    ``texts`` holds ``doc_id`` and the buckets of each text in ``_grams``.  Only the ``rules.buckets``
    ratios reach the Spark driver.  The threshold lies midway
    between the lowest scores of good and the highest of bad labelled documents, leaving out the
    outermost ``rules.tail`` of each.  Without labels of both kinds
    there is nothing to tell them apart by, and every document passes.
    """
    sample = F.broadcast(stored(_labelled_sample(labels, rules), "quality-labels"))
    counts = (
        texts.select("doc_id", "_grams")
        .join(sample, "doc_id", "left")
        .select(F.explode("_grams").alias("bucket"), F.coalesce("_good", F.lit(False)).cast("long").alias("trusted"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("trusted").alias("n_trusted"))
        .collect()
    )
    a, m = rules.smoothing, rules.buckets
    corpus = sum(r.n for r in counts) + a * m
    trusted = sum(r.n_trusted for r in counts) + a * m
    ratios = [math.log(corpus / trusted)] * m
    for r in counts:
        ratios[r.bucket] = math.log((r.n_trusted + a) / trusted) - math.log((r.n + a) / corpus)
    model = RatioModel(tuple(ratios), float("-inf"))
    edges = {
        r._good: r.low if r._good else r.high
        for r in texts.join(sample, "doc_id")
        .select("_good", model.score(F.col("_grams")).alias("score"))
        .groupBy("_good")
        .agg(F.percentile("score", F.lit(rules.tail)).alias("low"), F.percentile("score", F.lit(1 - rules.tail)).alias("high"))
        .collect()
    }
    if len(edges) < 2:
        return model
    return replace(model, threshold=(edges[True] + edges[False]) / 2)


def judge(docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules(), with_text: bool = True) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed``, ``ratio`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of its words in repeated three-word windows.  One that passes them
    is kept when its mean log ratio reaches the fitted threshold.  Repeated rows are judged
    alike, and columns of ``docs`` that share a name with a result column are replaced.  The text
    itself can be left out of the result, which saves storing it.
    """
    bucket = lambda h: F.pmod(h, F.lit(rules.buckets)).cast("int")
    # Splitting and hashing the texts is most of the work, so it is done once and its result stored.
    texts = text_statistics(docs).withColumn("_grams", bind(F.col("_hashes"), lambda h: F.transform(_grams(h), bucket)))
    texts = stored(texts.drop("_hashes", *([] if with_text else ["text"])), "quality-texts")
    model = fit_ratio(texts, labels, rules)
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    return (
        texts.withColumn("base_failed", failed)
        .withColumn("ratio", model.score(F.col("_grams")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= model.threshold))
        .drop("_grams")
    )
