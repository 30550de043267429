"""Lake, key and staging tables as Parquet folders.

Lake table ``<lake_root>/<name>``: partitioned by ``load_date`` (UTC date of the load
stamp) and ``batch_id`` (one per load).  Writes use dynamic partition overwrite, so a batch
written again (a retry with the same load time, or a repeated backfill) replaces its own
partitions instead of doubling them, and other loads are never touched.

Key table ``<key_root>/<name>_keys``: ``key_id, keyset`` (and ``rows``, how many batch rows
use the key) partitioned by ``batch_id``, so a load reads only its own keys.  Staging ``<staging_root>/<name>/<batch tag>``: the frozen
plaintext batch of one encrypted load, removed after the load succeeds.

A run ledger under ``<lake table>/_runs`` (one marker file per finished batch) lets
backfills resume, and ``<lake table>/_schema.json`` keeps the table's columns; entries
starting with ``_`` are invisible to readers of the table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from contextlib import contextmanager
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake import fs
from nightlake.operators.conform import LOAD_STAMP

LOAD_DATE = "load_date"
BATCH_ID = "batch_id"
KEY_SCHEMA = T.StructType(
    [
        T.StructField("key_id", T.StringType()),
        T.StructField("keyset", T.BinaryType()),
        T.StructField("rows", T.LongType()),  # batch rows encrypted under the key
        T.StructField("former", T.BinaryType()),  # the key it takes over from, while both are in use
        T.StructField(BATCH_ID, T.StringType()),
    ]
)
# Row groups of staged batches: small enough that reading a staged batch back splits into
# several tasks even when the batch came from few input splits; the encryption step that
# reads it is the CPU-heavy part of a load.
STAGING_ROW_GROUP_BYTES = 8 * 1024 * 1024



def batch_id_of(loaded_at: dt.datetime) -> str:
    """Partition value of one load: its UTC load stamp, letter-prefixed so it reads as text."""
    utc = loaded_at.astimezone(dt.timezone.utc) if loaded_at.tzinfo else loaded_at
    return "L" + utc.strftime("%Y%m%dT%H%M%S%f")


def lake_table_name(db_name: str, source_schema: str, table: str, suffix: str = "dev") -> str:
    return f"dl__{db_name}__{source_schema}__{table}__{suffix}"


@dataclass(frozen=True)
class LakeLayout:
    """Roots of the lake, key and staging tables."""

    lake_root: str
    key_root: str
    staging_root: str

    @classmethod
    def under(cls, root: str) -> "LakeLayout":
        root = root.rstrip("/")
        return cls(f"{root}/lake", f"{root}/keys", f"{root}/staging")

    def lake_path(self, name: str) -> str:
        return f"{self.lake_root}/{name}"

    def key_path(self, name: str) -> str:
        return f"{self.key_root}/{name}_keys"

    def staging_path(self, name: str, tag: str) -> str:
        return f"{self.staging_root}/{name}/{tag}-{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- lake tables


def schema_path(path: str) -> str:
    return f"{path}/_schema.json"


def lake_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Data columns of an existing lake table (partition columns left out), or None.

    Read from the table's schema file, written when the table is created, so no file
    listing of a large table is needed; tables without one are read once for their schema.
    """
    if not fs.has_data(spark, path):
        return None
    text = fs.read_text(spark, schema_path(path))
    if text is not None:
        return T.StructType.fromJson(json.loads(text))
    schema = spark.read.parquet(path).schema
    return T.StructType([f for f in schema.fields if f.name not in (LOAD_DATE, BATCH_ID)])


def lake_append(df: DataFrame, path: str) -> None:
    """Create the day-partitioned lake table if missing, then append the batch (see write_lake)."""
    write_lake(df, path)


def write_lake(df: DataFrame, path: str, sort_by: str | None = None, laid_out: bool = False) -> None:
    """Append a batch (with ``row_loaded_ts`` and ``batch_id`` columns) to a lake table.

    The table is created on first write (with its schema file).  Only the batch's own
    (load_date, batch_id) partitions are replaced, so reruns never double rows.

    A night's window is a small slice of every input split; written as is, each scan task
    would leave a tiny file in the day's partition.  The rebalance hint lets adaptive
    execution regroup the rows by partition into files of the advisory size, splitting a
    large partition over several tasks rather than funnelling it through one.  Rows that are
    ``laid_out`` by day already are written where they are.  The write sorts by
    partition anyway; ``sort_by`` adds a column to that order, so that a search for one of its
    values reads few pages of each file.
    """
    created = not fs.exists(df.sparkSession, path)
    out = df.withColumn(LOAD_DATE, F.to_date(F.col(LOAD_STAMP)))
    if not laid_out:
        out = out.hint("rebalance", LOAD_DATE, BATCH_ID)
    if sort_by is not None:
        out = out.sortWithinPartitions(LOAD_DATE, BATCH_ID, sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_DATE, BATCH_ID)
        .parquet(path)
    )
    if created or fs.read_text(df.sparkSession, schema_path(path)) is None:
        data = T.StructType([f for f in df.schema.fields if f.name not in (LOAD_DATE, BATCH_ID)])
        fs.write_text(df.sparkSession, schema_path(path), data.json())


def read_lake(spark: SparkSession, path: str, batch_ids: Sequence[str] | None = None) -> DataFrame:
    """A lake table with its load_date; restricted to some batches by partition pruning."""
    data = lake_schema(spark, path)
    reader = spark.read
    if data is not None:
        reader = reader.schema(_with_partitions(data))
    df = reader.parquet(path)
    if batch_ids is not None:
        df = df.where(F.col(BATCH_ID).isin(list(batch_ids)))
    return df.drop(BATCH_ID)


def read_partitions(
    spark: SparkSession, path: str, partitions: Sequence[tuple[dt.date, str]], schema: T.StructType
) -> DataFrame | None:
    """Only the given (load_date, batch_id) partitions of a lake table, by their paths.

    No listing of the rest of the table and no schema inference, however many loads the table
    holds; None when none of the partitions exists.
    """
    paths = [f"{path}/{LOAD_DATE}={d.isoformat()}/{BATCH_ID}={b}" for d, b in partitions]
    paths = [p for p in paths if fs.exists(spark, p)]
    if not paths:
        return None
    df = spark.read.schema(_with_partitions(schema)).option("basePath", path).parquet(*paths)
    return df.drop(BATCH_ID)


def read_batches(spark: SparkSession, path: str, batch_ids: Sequence[str]) -> DataFrame:
    """Lake rows of some batches with both partition columns, as a rewrite of them needs."""
    schema = _with_partitions(lake_schema(spark, path))
    return spark.read.schema(schema).parquet(path).where(F.col(BATCH_ID).isin(list(batch_ids)))


def _with_partitions(data: T.StructType) -> T.StructType:
    return T.StructType(list(data.fields) + [T.StructField(LOAD_DATE, T.DateType()), T.StructField(BATCH_ID, T.StringType())])


# ---------------------------------------------------------------- key tables


def read_keys(spark: SparkSession, path: str, batch_ids: Iterable[str] | None = None) -> DataFrame | None:
    """Stored keys (key_id, keyset, rows, batch_id), optionally only those of some batches.

    None when there are none: the table is missing, or none of the batches has a key
    partition yet (checked on the file system, without a Spark job).  Rows without a key id
    only stand for a batch whose keys were all removed.
    """
    if not fs.has_data(spark, path):
        return None
    keys = spark.read.schema(KEY_SCHEMA).parquet(path)
    if batch_ids is not None:
        batch_ids = list(batch_ids)
        present = set(fs.list_names(spark, path))
        if not any(f"{BATCH_ID}={b}" in present for b in batch_ids):
            return None
        keys = keys.where(F.col(BATCH_ID).isin(batch_ids))
    return keys.where(F.col("key_id").isNotNull())


def append_keys(keys: DataFrame, path: str) -> None:
    """Append new keys; the write is one job, committed only when every task succeeded.

    Files are sorted by key id, so that looking up one person's keys skips most of them.
    """
    ordered = keys.select("key_id", "keyset", "rows", BATCH_ID).sortWithinPartitions(BATCH_ID, "key_id")
    ordered.write.mode("append").partitionBy(BATCH_ID).parquet(path)


# ---------------------------------------------------------------- staging


def stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Freeze a batch: write it once and return a reader of the written rows.

    Later steps read the same rows even if the source changes in between, and random or
    clock-dependent expressions are evaluated exactly once.  With ``partition_by`` each
    partition (e.g. one replayed run) can later be read alone by partition pruning.
    """
    writer = df.write.mode("errorifexists").option("parquet.block.size", STAGING_ROW_GROUP_BYTES)
    writer = writer.option("compression", "zstd")  # plain texts shrink well, and are read only once or twice
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def staging(df: DataFrame, path: str, partition_by: Sequence[str] = ()):
    """Context manager around :func:`stage`: the staged rows, removed when the block succeeds.

    After a failure the staged rows are kept, so the failed step can be retried from them.
    """
    staged = stage(df, path, partition_by)
    yield staged
    fs.remove_own(df.sparkSession, path)


# ---------------------------------------------------------------- run ledger


def ledger_path(lake_path: str) -> str:
    return f"{lake_path}/_runs"


def finished_batches(spark: SparkSession, lake_path: str) -> set[str]:
    """Batch ids the ledger records as completely written (one marker file per batch)."""
    return set(fs.list_names(spark, ledger_path(lake_path)))


def record_batches(
    spark: SparkSession, lake_path: str, runs: Sequence[tuple[str, dt.datetime]], rows: Mapping[str, int]
) -> None:
    """Record finished batches: a marker file per batch with its load stamp, rows written and finish time."""
    now = dt.datetime.now(dt.timezone.utc).isoformat()
    for batch, stamp in runs:
        record = {"batch_id": batch, "row_loaded_ts": stamp.isoformat(), "rows": rows.get(batch, 0), "finished_at": now}
        fs.write_text(spark, f"{ledger_path(lake_path)}/{batch}", json.dumps(record))


LEDGER_SCHEMA = "batch_id string, row_loaded_ts timestamp, rows bigint, finished_at timestamp"


def read_ledger(spark: SparkSession, lake_path: str) -> DataFrame:
    """One row per finished batch of a lake table, also of those that had nothing to write."""
    if not fs.list_names(spark, ledger_path(lake_path)):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).json(ledger_path(lake_path))


def rows_per_batch(spark: SparkSession, lake_path: str, batch_ids: Sequence[str]) -> dict[str, int]:
    """Stored rows of each given batch that has any."""
    if lake_schema(spark, lake_path) is None:
        return {}
    counts = read_batches(spark, lake_path, batch_ids).groupBy(BATCH_ID).count().collect()
    return {r[BATCH_ID]: r["count"] for r in counts}


def empty_partition(spark: SparkSession, path: str, load_date: dt.date, batch_id: str) -> None:
    """Leave a batch's partition without rows, if it has any (its load found nothing this time)."""
    partition = f"{path}/{LOAD_DATE}={load_date.isoformat()}/{BATCH_ID}={batch_id}"
    if fs.has_data(spark, partition):
        spark.createDataFrame([], lake_schema(spark, path)).write.mode("overwrite").parquet(partition)
