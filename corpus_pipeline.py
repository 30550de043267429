"""Prepare a corpus for training: drop junk, keep one of each text, mask personal data, mix, pack."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlake.llm import mixing, ngram_join, packing, pii, quality
from nightlake.llm.pii_examples import EXAMPLES
from nightlake.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Whole rows travel in one column, so that none of theirs can clash with a result's.
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return quality.judge(rows, labels, with_text=False).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or similar texts."""
    return ngram_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    marked = pii.mark_personal_data(docs, EXAMPLES).withColumn("text", F.col("masked"))
    return marked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.take_mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of equal length."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("n-gram join", keep_distinct),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder; each result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
