"""Keys and column encryption: the laws of encrypt, decrypt and the key table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from nightlake.functions import crypto
from nightlake.operators import pii
from nightlake.operators.conform import LakeColumn
from nightlake.plans.config import TableSpec
from pyspark.sql import types as T

UTC = dt.timezone.utc
LOADED = dt.datetime(2026, 2, 16, 3, 5, tzinfo=UTC)


def _plan():
    cols = [
        LakeColumn("t", 1, "row_loaded_ts", T.TimestampType(), False, None, None),
        LakeColumn("t", 2, "id", T.LongType(), False, None, None),
        LakeColumn("t", 3, "user_id", T.LongType(), False, None, None),
        LakeColumn("t", 4, "secret", T.StringType(), True, "user_id", "id"),
    ]
    return pii.pii_plan(cols)


def _batch(spark, rows):
    return spark.createDataFrame(rows, "row_loaded_ts timestamp, id bigint, user_id bigint, secret string")


def _keys(spark, batch, plan):
    fresh = pii.new_keys(batch, plan.key_column)
    return spark.createDataFrame(fresh.collect(), "key_id string, keyset binary, rows bigint")


def test_encrypt_decrypt_round_trip_and_laws(spark):
    plan = _plan()
    # Made-up personal values for the test.
    batch = _batch(
        spark,
        [(LOADED, 1, 7, "hello"), (LOADED, 2, 7, "hello"), (LOADED, 3, None, "lost"),
         (LOADED, None, 8, "no aad"), (LOADED, 5, 9, None)],
    )
    keys = _keys(spark, batch, plan)
    assert keys.count() == 3
    assert {len(r.keyset) for r in keys.collect()} == {32}
    enc = pii.encrypt_pii(pii.key_lookup(batch, keys, "user_id", 3), plan).cache()
    by_id = {r.id: r.secret for r in enc.collect()}
    assert len(by_id[1]) == len("hello".encode()) + 28 == 33
    assert by_id[1] != by_id[2]
    assert by_id[3] is None and by_id[None] is None and by_id[5] is None
    plain = {r.id: r.secret for r in pii.decrypt_pii(enc, keys, plan, strict=True).collect()}
    assert plain[1] == plain[2] == "hello"


def test_changed_aad_and_missing_key(spark):
    plan = _plan()
    batch = _batch(spark, [(LOADED, 1, 7, "hello"), (LOADED, 2, 8, "world")])
    keys = _keys(spark, batch, plan)
    enc = pii.encrypt_pii(pii.key_lookup(batch, keys, "user_id", 2), plan)
    stored = spark.createDataFrame(enc.collect(), enc.schema)
    tampered = stored.withColumn("id", F.col("id") + 100)
    lenient = pii.decrypt_pii(tampered, keys, plan)
    assert [r.secret for r in lenient.collect()] == [None, None]
    with pytest.raises(Exception):
        pii.decrypt_pii(tampered, keys, plan, strict=True).collect()
    without_user_8 = keys.where(~F.col("key_id").startswith("8"))
    decrypted = {r.id: r.secret for r in pii.decrypt_pii(stored, without_user_8, plan).collect()}
    assert decrypted == {1: "hello", 2: None}


def test_key_per_load(spark):
    plan = _plan()
    later = LOADED + dt.timedelta(days=1)
    batch = _batch(spark, [(LOADED, 1, 7, "a"), (later, 2, 7, "b")])
    ids = sorted(r.key_id for r in pii.new_keys(batch, plan.key_column).collect())
    assert ids == ["72026-02-16 03:05:00.000000", "72026-02-17 03:05:00.000000"]


def _spec(encryption=True):
    return TableSpec("db", "sch", "raw", "t", encryption, "changed")


def _control(spark, pii_flag="TRUE"):
    dictionary = spark.createDataFrame(
        [("t", 1, "id", "INT64", "FALSE", None, None), ("t", 2, "user_id", "INT64", "FALSE", None, None),
         ("t", 3, "secret", "STRING", pii_flag, "user_id", "id"), ("t", 4, "changed", "TIMESTAMP", "FALSE", None, None)],
        "table_name string, ordinal int, column_name string, data_type string, pii string, "
        "encrypted_key string, supported_key string",
    )
    catalog = spark.createDataFrame(
        [("t", "id", "int8"), ("t", "user_id", "int8"), ("t", "secret", "text"), ("t", "changed", "timestamp")],
        "table_name string, column_name string, data_type string",
    )
    return dictionary, catalog


def _source(spark):
    rows = [(i, 7 if i % 3 else None, f"v{i}", dt.datetime(2026, 2, 15, 1, i)) for i in range(1, 9)]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, secret string, changed timestamp_ntz")
    return lambda table: df


def test_key_stamp_text():
    assert crypto.stamp_text(LOADED) == "2026-02-16 03:05:00.000000"


def test_hot_keys_split_from_the_shuffled_join(spark):
    plan = _plan()
    # Made-up rows: user 7 holds most of the batch.
    rows = [(LOADED, i, 7 if i % 10 else i, f"v{i}") for i in range(1, 201)] + [(LOADED, 999, None, "x")]
    batch = _batch(spark, rows)
    keys = spark.createDataFrame(pii.new_keys(batch, plan.key_column).collect(), "key_id string, keyset binary, rows bigint")
    hot = keys.orderBy(F.desc("rows")).limit(1)
    split = pii.key_lookup(batch, keys, "user_id", None, hot)
    plain = pii.key_lookup(batch, keys, "user_id", 10**9)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    executed = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in executed
    assert pii.hot_keys(keys).count() == 0 and keys.where("rows = 180").count() == 1
