"""Conforming batches to the dictionary, catalog types and existing tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.operators import conform


def _control(spark, dictionary_rows, catalog_rows):
    dictionary = spark.createDataFrame(
        dictionary_rows,
        "table_name string, ordinal int, column_name string, data_type string, pii string, "
        "encrypted_key string, supported_key string",
    )
    catalog = spark.createDataFrame(catalog_rows, "table_name string, column_name string, data_type string")
    return dictionary, catalog


def test_type_precedence(spark):
    dictionary, catalog = _control(
        spark,
        [
            ("t", 1, "a", "STRING", "FALSE", None, None),
            ("t", 2, "log_data", "STRING", "FALSE", None, None),
            ("t", 3, "amount", "NUMERIC", "FALSE", None, None),
            ("t", 4, "va_trx_id", "FLOAT64", "FALSE", None, None),
            ("t", 5, "secret", "STRING", "TRUE", "a", "a"),
        ],
        [("t", "a", "int4"), ("t", "log_data", "jsonb"), ("t", "amount", "numeric"),
         ("t", "va_trx_id", "numeric"), ("t", "secret", "varchar"), ("t", "dropped", "text")],
    )
    cols = {c.column_name: c for c in conform.lake_columns(dictionary, catalog, "t")}
    assert list(cols) == ["row_loaded_ts", "a", "log_data", "amount", "va_trx_id", "secret"]
    assert cols["a"].plain_type == T.LongType()
    assert cols["log_data"].plain_type == T.StringType()
    assert cols["amount"].plain_type == T.DoubleType()
    assert cols["va_trx_id"].plain_type == T.DecimalType(38, 9)
    assert cols["secret"].pii and cols["secret"].lake_type == T.BinaryType()
    resolved = conform.resolve_lake_schema(dictionary, catalog).orderBy("ordinal").collect()
    assert [(r.column_name, r.spark_type, r.pii) for r in resolved] == [
        ("row_loaded_ts", "timestamp", False), ("a", "bigint", False), ("log_data", "string", False),
        ("amount", "double", False), ("va_trx_id", "decimal(38,9)", False), ("secret", "binary", True),
    ]


def test_conform_drops_extra_and_fails_on_missing(spark):
    dictionary, catalog = _control(
        spark, [("t", 1, "a", "INT64", "FALSE", None, None)], [("t", "a", "int4")]
    )
    cols = conform.lake_columns(dictionary, catalog, "t")
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1), 1, "x")], "row_loaded_ts timestamp, a int, extra string")
    assert conform.conform_to_dictionary(df, cols).columns == ["row_loaded_ts", "a"]
    with pytest.raises(ValueError):
        conform.conform_to_dictionary(df.drop("a"), cols)


def test_bad_value_fails_the_cast(spark):
    df = spark.createDataFrame([("1",), ("x",)], "status string")
    out = conform.normalize_types(df, overrides={"status": "INT64"})
    with pytest.raises(Exception):
        out.collect()


def test_align_by_name(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "id bigint, name string, new_col double")
    target = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType()),
                           T.StructField("old_col", T.StringType())])
    out = conform.align_to_target(df, target)
    assert out.columns == ["name", "id", "old_col"]
    assert out.collect()[0].asDict() == {"name": "a", "id": 1, "old_col": None}


def test_binary_array_and_naive_time_types(spark):
    df = spark.createDataFrame(
        [(bytearray(b"\x0a\xff"), ["A", "B"], [], dt.datetime(2026, 2, 14, 1, 2, 3))],
        "fp binary, perms array<string>, none_granted array<string>, changed timestamp_ntz",
    )
    out = conform.normalize_types(df, {"fp": "bytea", "perms": "_text", "none_granted": "_text", "changed": "timestamp"})
    row = out.collect()[0]
    assert row.fp == "\\x0aff" and row.perms == '["A","B"]' and row.none_granted == "[]"
    assert row.changed == dt.datetime(2026, 2, 14, 1, 2, 3)
    assert dict(out.dtypes)["changed"] == "timestamp"
    assert out.select(F.hour("changed")).first()[0] == 1
