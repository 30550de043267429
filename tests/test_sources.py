"""Sources: whole-table reads with declared schemas, SQL over sources, text formats, no row cap."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightlake import session
from nightlake.sources.tables import source_query, source_scan

UTC = dt.timezone.utc


def test_declared_schema_rejects_other_types(spark, tiny, tmp_path):
    path = str(tmp_path / "src")
    spark.read.parquet(f"{tiny}/registrations.parquet").withColumn("status", F.col("status").cast("string")) \
        .write.parquet(f"{path}/registrations.parquet")
    with pytest.raises(Exception):
        source_scan(spark, path, "registrations").collect()


def test_source_query_over_parquet_tables(spark, tiny):
    df = source_query(spark, tiny, "SELECT count(*) AS n FROM agencies WHERE is_active", tables=["agencies"])
    assert df.first().n == spark.read.parquet(f"{tiny}/agencies.parquet").where("is_active").count()


def test_yaml_config_with_old_and_new_table_entries():
    from nightlake.plans.config import specs_from_yaml

    # A made-up config in the YAML layout: YAML reads a bare `on` as a boolean.
    text = """
database: identity
type: postgresql
schema: idm
dataset: lake_raw
schedule: "5 3 * * *"
tables:
  - {name: registrations, encryption: true, date_col: updated_datetime}
  - {name: logins, encryption: "True", date_col: update_date, status: on}
  - {name: token_denylist, encryption: false, date_col: created_date, status: "off"}
  - {name: devices, encryption: false, date_col: created_date, schema: legacy}
"""
    specs = {s.table_name: s for s in specs_from_yaml(text, {"registrations": ("id", [7934])})}
    assert set(specs) == {"registrations", "logins", "devices"}
    assert specs["logins"].encryption and not specs["devices"].encryption
    assert specs["devices"].source_schema == "legacy" and specs["logins"].source_schema == "idm"
    assert specs["registrations"].exclude == ("id", (7934,))
    assert specs["devices"].lake_name == "dl__identity__legacy__devices__dev"


def test_staging_kept_on_failure_and_removed_on_success(spark):
    from nightlake import fs
    from nightlake.sinks.lake import staging

    root = session.fresh_folder(spark, "test-staging")
    df = spark.range(5)
    with staging(df, f"{root}/ok") as staged:
        assert staged.count() == 5
    assert not fs.exists(spark, f"{root}/ok")
    with pytest.raises(RuntimeError):
        with staging(df, f"{root}/failed"):
            raise RuntimeError("step failed")
    assert fs.exists(spark, f"{root}/failed")
    assert spark.read.parquet(f"{root}/failed").count() == 5
