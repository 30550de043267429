"""First loads, time slices, value histories, loads of query results, drift and exclusions."""

import datetime as dt
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from nightlake import fs
from nightlake.jobs.common import Workspace
from nightlake.jobs.loads import load_query
from nightlake.operators.incremental import exclude_keys
from nightlake.plans.config import specs_from_yaml, table_specs
from nightlake.sources.drift import source_definitions


def _day(n, **time):
    return dt.datetime(2026, 1, 1, **time) + dt.timedelta(days=n)


def test_failing_select_writes_nothing(spark, tiny):
    ws = Workspace(spark, tiny)
    layout = ws.layout("test-query")
    ws.layout = lambda label: layout
    with pytest.raises(Exception, match="nowhere"):
        load_query(ws, "SELECT * FROM nowhere", "lost", "updated_date")
    with pytest.raises(Exception, match="not a number"):
        load_query(ws, "SELECT raise_error('not a number') AS n, updated_date FROM accounts", "lost", "updated_date")
    assert not fs.exists(spark, layout.lake_root) or not fs.has_data(spark, layout.lake_root)
    found = load_query(ws, "SELECT count(*) AS n, max(updated_date) AS latest FROM accounts WHERE updated_date < '2026-02-15'", "sums", "latest")
    assert found.appended().columns == ["row_loaded_ts", "n", "latest", "load_date"] and found.appended().count() == 1


def test_definitions_need_no_rows(spark, tmp_path):
    from nightlake.sources.tables import ParquetSource

    spark.createDataFrame([], "Id int, tags array<string>, at timestamp_ntz, va_trx_id decimal(20,0), log_data string").write.parquet(f"{tmp_path}/t.parquet")
    found = source_definitions(spark, ParquetSource(spark, str(tmp_path)), ["t"])
    assert [tuple(r)[1:] for r in found.collect()] == [("Id", "INT64"), ("tags", "STRING"), ("at", "TIMESTAMP"), ("va_trx_id", "NUMERIC")]


def test_configured_exclusions_drop_listed_and_unknown_ids(spark, tiny):
    text = """
database: identity
schema: idm
tables:
  - {name: devices, date_col: created_date, exclude_column: device_id, exclude_values: [3, 5]}
  - {name: logins, date_col: update_date}
"""
    devices, logins = specs_from_yaml(text, {"logins": ("user_id", (1,)), "devices": ("user_id", (9,))})
    assert devices.exclude == ("device_id", (3, 5)) and logins.exclude == ("user_id", (1,))
    config = Workspace(spark, tiny).config.withColumn("exclude_column", F.lit("id")).withColumn("exclude_values", F.array(F.lit("7")))
    assert {s.exclude for s in table_specs(config)} == {("id", ("7",))}
    rows = spark.createDataFrame([(i, "x") for i in (1, 3, 3, 4, None)], "id long, v string")
    listed, table = exclude_keys(rows, "id", ["3"]), exclude_keys(rows, "id", spark.createDataFrame([("3",), (None,)], "bad string"))
    assert sorted(listed.collect()) == sorted(table.collect()) == [(1, "x"), (4, "x")] and table.columns == ["id", "v"]
