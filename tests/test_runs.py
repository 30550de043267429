import pytest
"""Backfills, reruns and the continuous load behave like the nightly runs they replace."""

from pyspark.sql import functions as F

from nightlake.jobs import loads, reports
from nightlake.jobs.common import Workspace
from nightlake.operators import pii
from nightlake.streaming.ingest import start_stream_load, stream_source
from tests.oracle import connect


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_approx_users_within_five_percent(spark, sf001):
    got = {(r.table_name, r.change_date): r.approx_users for r in reports.approx_users_per_day(spark, sf001).collect()}
    con = connect(sf001)
    exact = {}
    for table, col in [("registrations", "updated_datetime"), ("logins", "update_date"), ("devices", "created_date"),
                       ("otp_failures", "updated_date"), ("accounts", "updated_date")]:
        for d, n in con.execute(
            f"SELECT CAST({col} AS DATE), count(DISTINCT user_id) FROM {table} WHERE user_id IS NOT NULL "
            f"AND {col} >= TIMESTAMP '2026-02-01' AND {col} < TIMESTAMP '2026-03-03' GROUP BY 1"
        ).fetchall():
            exact[(table, d)] = n
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_month_reports_obey_their_laws(spark, sf001):
    volume = reports.daily_load_volume(spark, sf001)
    assert volume.count() == 7 * 31
    overlap = reports.run_overlap_rows(spark, sf001).collect()
    assert all(r.both_rows <= min(r.first_rows, r.second_rows) for r in overlap)
    unloaded = {r.table_name: r for r in reports.unloaded_rows_report(spark, sf001).collect()}
    for table, r in unloaded.items():
        total = spark.read.parquet(f"{sf001}/{table}.parquet").count()
        assert r.loaded_rows + r.null_change_rows + r.excluded_rows + r.outside_rows == total


def test_stream_with_several_micro_batches(spark, tiny, tmp_path):
    # The small logins table split into three files, so the stream sees three micro-batches, beside
    # an old copy under a longer name, which is not part of the table.
    logins = spark.read.parquet(f"{tiny}/logins.parquet")
    folder = str(tmp_path / "arrivals")
    for i in range(3):
        part = logins.where(F.pmod(F.col("login_id"), F.lit(3)) == i)
        part.coalesce(1).write.parquet(f"{folder}/part{i}")
        for f in (tmp_path / "arrivals" / f"part{i}").glob("*.parquet"):
            (tmp_path / "arrivals" / "logins.parquet").mkdir(exist_ok=True)
            f.rename(tmp_path / "arrivals" / "logins.parquet" / f"{i}.parquet")
    logins.write.parquet(f"{folder}/logins.parquet_old")
    ws = Workspace(spark, tiny)
    stream = stream_source(spark, folder, "logins", bytes_per_batch=1)  # one file each
    query, load = start_stream_load(spark, stream, ws.source, ws.spec("logins"), ws.dictionary, ws.catalog,
                                    ws.layout("test-stream-batches"))
    query.awaitTermination()
    lake_rows = load.lake_table().cache()
    assert lake_rows.count() == logins.count()
    assert lake_rows.select("row_loaded_ts").distinct().count() == 3
    keys = load.keys()
    assert keys.count() == keys.select("key_id").distinct().count() == \
        lake_rows.where(F.col("user_id").isNotNull()).select("user_id", "row_loaded_ts").distinct().count()


def test_replayed_micro_batch_reuses_its_load_time(spark):
    from nightlake import session
    from nightlake.streaming.ingest import _load_time

    lake_path = session.fresh_folder(spark, "test-intent")
    first = _load_time(spark, lake_path, 3)
    assert _load_time(spark, lake_path, 3) == first
    assert _load_time(spark, lake_path, 4) >= first


def test_stream_reads_a_table_stored_as_a_folder(spark, tiny, tmp_path):
    from nightlake.streaming.ingest import stream_source

    rows = spark.read.parquet(f"{tiny}/logins.parquet")
    rows.repartition(5).write.parquet(str(tmp_path / "logins.parquet"))
    for folder in (str(tmp_path), tiny):
        name = f"logins_{abs(hash(folder))}"
        query = stream_source(spark, folder, "logins").writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == rows.count()
