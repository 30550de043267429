"""Jobs over the text tables of a folder; each takes ``(spark, source_dir)`` and returns its rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlake.llm import (
    bpe,
    embedding_dedup,
    importance,
    language_model,
    mixing,
    ngram_join,
    packing,
    pii,
    quality,
    repeats,
)
from nightlake.llm.pii_examples import EXAMPLES


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs, _table(spark, source_dir, "labels"), with_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return pii.count_personal_data(pii.mark_personal_data(docs, EXAMPLES))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in sequences of 1024 ids."""
    return packing.pack(_table(spark, source_dir, "documents"), os.environ["TOKENIZER_DIR"])


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of similar texts that every document belongs to."""
    return ngram_join.link_similar(_table(spark, source_dir, "documents"))


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every vector."""
    return embedding_dedup.link_vectors(_table(spark, source_dir, "embeddings"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    stripped = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the pair model."""
    return language_model.score_texts(_table(spark, source_dir, "documents"))


def drawn_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of every document and its place in a draw of texts like those of ``benchmark``."""
    return importance.resample(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def coded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.coding_digests(_table(spark, source_dir, "documents"), vocabulary_file)
