"""Compare source tables' own definitions with the stored type catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightlake.functions import types as lt
from nightlake.operators.conform import source_catalog_query


def source_definitions(spark: SparkSession, source, tables: Sequence[str]) -> DataFrame:
    """``table_name``, ``column_name`` and lake type of every column, read from the source's metadata.

    Only definitions are read (file footers, or a database's own catalog), never rows.  Columns that
    the catalog hides are left out.
    """
    rows = [
        (table, f.name, lt.lake_type_of_spark(f.name, f.dataType))
        for table in tables
        for f in source.definition(table).fields
        if f.name not in lt.HIDDEN_CATALOG_COLUMNS
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, source_type string")


def schema_drift(spark: SparkSession, source, catalog: DataFrame, tables: Sequence[str]) -> DataFrame:
    """One row per column that the source or the catalog knows, with both types and a ``status``.

    'same', 'type_differs', 'not_in_catalog' or 'not_in_source'; names match exactly.
    """
    known = source_catalog_query(catalog.where(F.col("table_name").isin(list(tables)))).select(
        "table_name", "column_name", F.col("data_type").alias("catalog_type")
    )
    both = source_definitions(spark, source, tables).join(known, ["table_name", "column_name"], "full_outer")
    status = (
        F.when(F.col("catalog_type").isNull(), "not_in_catalog")
        .when(F.col("source_type").isNull(), "not_in_source")
        .when(F.col("source_type") == F.col("catalog_type"), "same")
        .otherwise("type_differs")
    )
    return both.select("table_name", "column_name", "source_type", "catalog_type", status.alias("status"))
