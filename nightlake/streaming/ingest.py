"""Continuous load of a source table with the nightly load's cleaning, typing and encryption.

Rows arrive through Structured Streaming; each micro-batch is one load with its own load
time: it is cleaned, stamped, conformed, staged, gets its keys written and is appended
with its personal data encrypted, exactly like a nightly batch.  No date window applies:
every arriving row loads once.

Exactly-once: before a micro-batch writes anything, its (epoch, load time) is recorded in
an intent ledger kept with the output.  If the batch is replayed after a failure, the
same load time and therefore the same batch id are reused, so its lake partition is
replaced (never doubled) and its keys are not created twice.  The stream's progress
checkpoint lives with the output as well, so a restarted stream resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nightlake import fs
from nightlake.plans.config import TableSpec
from nightlake.plans.ingest import Run, TableLoad
from nightlake.sinks.lake import LakeLayout
from nightlake.sources.schemas import declared_schema


def _intent_path(lake_path: str, epoch_id: int) -> str:
    return f"{lake_path}/_stream_batches/epoch={int(epoch_id)}"


def _load_time(spark: SparkSession, lake_path: str, epoch_id: int) -> dt.datetime:
    """The load time of a micro-batch: recorded on first attempt, reused on replay.

    One small file per epoch, read by name, so the cost does not grow with the stream's age.
    """
    path = _intent_path(lake_path, epoch_id)
    recorded = fs.read_text(spark, path)
    if recorded:
        return dt.datetime.fromisoformat(recorded.strip())
    now = dt.datetime.now(dt.timezone.utc)
    fs.write_text(spark, path, now.isoformat())
    return now


def stream_source(spark: SparkSession, source_dir: str, table: str, bytes_per_batch: int = 16 << 30) -> DataFrame:
    """The files of a table as a stream, whether it is one file or a folder that grows.

    The pattern in the path makes Spark accept both; it matches no other name.  A micro-batch takes as many new files as ``bytes_per_batch`` allows, one at least.
    """
    return (
        spark.readStream.schema(declared_schema(table))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(f"{source_dir}/{table}.parque[t]")
    )


def start_stream_load(
    spark: SparkSession,
    stream: DataFrame,
    source,
    spec: TableSpec,
    dictionary: DataFrame,
    catalog: DataFrame,
    layout: LakeLayout,
    available_now: bool = True,
):
    """Start the continuous load; returns the StreamingQuery."""
    probe = TableLoad(spark, source, spec, dictionary, catalog, [Run.nightly(dt.datetime(2000, 1, 1))], layout)
    columns, lake_path = probe.columns, probe.lake_path

    def load_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        loaded_at = _load_time(spark, lake_path, epoch_id)
        load = TableLoad(spark, source, spec, dictionary, catalog, [Run(loaded_at, loaded_at)], layout, columns)
        if batch.isEmpty():
            return
        prepared = load.prepared(batch)
        key_rows = None
        if load.plan is not None:
            prepared = load.stage_batch(prepared)
            _, key_rows = load.store_keys(prepared)
        load.append(prepared, key_rows)
        load.drop_staging()

    writer = stream.writeStream.foreachBatch(load_micro_batch).option(
        "checkpointLocation", f"{lake_path}/_stream_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), probe
