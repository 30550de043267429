"""Login attempts loaded continuously into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightlake.jobs.common import Workspace
from nightlake.streaming.ingest import start_stream_load, stream_source


def stream_ingest_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream every login row into the lake (per micro-batch load time and keys); return the lake."""
    ws = Workspace(spark, source_dir)
    stream = stream_source(spark, source_dir, "logins")
    query, load = start_stream_load(
        spark, stream, ws.source, ws.spec("logins"), ws.dictionary, ws.catalog, ws.layout("stream-logins")
    )
    query.awaitTermination()
    return load.lake_table()
