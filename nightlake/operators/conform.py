"""Fit a batch to the lake: resolve each table's lake columns, then select, order and cast.

The column dictionary picks a table's lake columns and their order; the source catalog
picks their types, with per-column overrides ahead of it and the dictionary's own type as
the fallback.  Personal-data columns (dictionary flag exactly 'TRUE') are binary in the
lake; before encryption they keep their plain type.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.functions import types as lt

LOAD_STAMP = "row_loaded_ts"


@dataclass(frozen=True)
class LakeColumn:
    """One lake column of a table, as resolved from dictionary and catalog."""

    table_name: str
    ordinal: int
    column_name: str
    plain_type: T.DataType  # type before encryption
    pii: bool
    encrypted_key: str | None
    supported_key: str | None

    @property
    def lake_type(self) -> T.DataType:
        return T.BinaryType() if self.pii else self.plain_type


def source_catalog_query(catalog: DataFrame) -> DataFrame:
    """Catalog rows as the load's catalog query returns them: lake type names, hidden columns left out."""
    visible = catalog.where(~F.col("column_name").isin(*lt.HIDDEN_CATALOG_COLUMNS))
    description = F.col("description") if "description" in catalog.columns else F.lit(None).cast("string")
    return visible.select(
        "table_name",
        "column_name",
        lt.lake_type_expr(F.col("column_name"), F.col("data_type")).alias("data_type"),
        description.alias("description"),
    ).distinct()


def resolve_lake_schema(dictionary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every table's lake columns with order, Spark type and personal-data flag.

    ``row_loaded_ts`` is column 1 (added when the dictionary lacks it); the dictionary's
    other columns follow in its order and are renumbered from 2.
    Columns: table_name, ordinal, column_name, spark_type, pii, plain_type, encrypted_key,
    supported_key, data_type.
    """
    dict_rows = dictionary.select(
        "table_name", "ordinal", "column_name", "data_type", "pii", "encrypted_key", "supported_key"
    ).distinct()
    cat = source_catalog_query(catalog).select(
        "table_name", "column_name", F.col("data_type").alias("catalog_type")
    )
    stamp_rows = (
        dict_rows.select("table_name").distinct()
        .join(dict_rows.where(F.col("column_name") == LOAD_STAMP).select("table_name"), "table_name", "left_anti")
        .select(
            "table_name",
            F.lit(0).alias("ordinal"),
            F.lit(LOAD_STAMP).alias("column_name"),
            F.lit("TIMESTAMP").alias("data_type"),
            F.lit("FALSE").alias("pii"),
            F.lit(None).cast("string").alias("encrypted_key"),
            F.lit(None).cast("string").alias("supported_key"),
        )
    )
    rows = dict_rows.unionByName(stamp_rows).join(cat, ["table_name", "column_name"], "left")
    override = None
    for name, lake in lt.NAME_OVERRIDES.items():
        cond = F.col("column_name") == F.lit(name)
        override = F.when(cond, F.lit(lake)) if override is None else override.when(cond, F.lit(lake))
    is_stamp = F.col("column_name") == LOAD_STAMP
    plain_lake = (
        F.when(is_stamp, F.lit("TIMESTAMP"))
        .otherwise(F.coalesce(override, F.col("catalog_type"), F.col("data_type")))
    )
    pii = (F.col("pii") == F.lit("TRUE")) & ~is_stamp
    order = Window.partitionBy("table_name").orderBy(F.when(is_stamp, 0).otherwise(1), "ordinal")
    plain_name = lt.spark_type_name_expr(plain_lake)
    return rows.select(
        "table_name",
        F.row_number().over(order).cast("int").alias("ordinal"),
        "column_name",
        F.when(pii, F.lit("binary")).otherwise(plain_name).alias("spark_type"),
        F.coalesce(pii, F.lit(False)).alias("pii"),
        plain_name.alias("plain_type"),
        "encrypted_key",
        "supported_key",
        F.col("data_type").alias("data_type"),
    )


def lake_columns(dictionary: DataFrame, catalog: DataFrame, table_name: str) -> list[LakeColumn]:
    """The resolved lake columns of one table, in order (empty when it has no dictionary).

    Control tables are fixed-size metadata (one row per column), so one table's rows are
    collected and resolved on the driver with the same rules as :func:`resolve_lake_schema`.
    """
    dict_rows = (
        dictionary.where(F.col("table_name") == table_name)
        .select("ordinal", "column_name", "data_type", "pii", "encrypted_key", "supported_key")
        .distinct()
        .collect()
    )
    if not dict_rows:
        return []
    cat_types = {
        r["column_name"]: r["data_type"]
        for r in catalog.where(F.col("table_name") == table_name).select("column_name", "data_type").distinct().collect()
        if r["column_name"] not in lt.HIDDEN_CATALOG_COLUMNS
    }
    others = sorted((r for r in dict_rows if r["column_name"] != LOAD_STAMP), key=lambda r: r["ordinal"])
    out = [LakeColumn(table_name, 1, LOAD_STAMP, T.TimestampType(), False, None, None)]
    for i, r in enumerate(others, start=2):
        name = r["column_name"]
        if name in lt.NAME_OVERRIDES:
            lake = lt.NAME_OVERRIDES[name]
        elif name in cat_types:
            lake = lt.lake_type_of_source(name, cat_types[name])
        else:
            lake = r["data_type"]
        if lake not in lt.LAKE_TO_SPARK:
            raise ValueError(f"{table_name}.{name}: type {lake!r} has no lake type")
        out.append(
            LakeColumn(
                table_name=table_name,
                ordinal=i,
                column_name=name,
                plain_type=lt.spark_type(lake),
                pii=r["pii"] == "TRUE",
                encrypted_key=r["encrypted_key"],
                supported_key=r["supported_key"],
            )
        )
    return out


def normalize_types(
    df: DataFrame,
    source_types: dict[str, str] | None = None,
    overrides: dict[str, str] | None = None,
) -> DataFrame:
    """Cast every column to its lake type, keeping names and order.

    ``source_types`` maps column name to source type name (e.g. 'int4'); a column without
    one keeps its Spark type.  ``overrides`` maps column name to a lake type name and wins
    over the source type; by default the standard name overrides apply.
    """
    source_types = source_types or {}
    overrides = dict(lt.NAME_OVERRIDES) if overrides is None else overrides
    cols = []
    for f in df.schema.fields:
        if f.name in overrides:
            target = lt.spark_type(overrides[f.name])
        elif f.name in source_types:
            target = lt.spark_type(lt.lake_type_of_source(f.name, source_types[f.name]))
        else:
            cols.append(F.col(f.name))
            continue
        cols.append(lt.to_lake_value(F.col(f.name), f.dataType, target, f.name).alias(f.name))
    return df.select(*cols)


def conform_to_dictionary(
    df: DataFrame,
    columns: Sequence[LakeColumn],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select, order and cast the dictionary's columns; personal data keeps its plain type.

    Source columns the dictionary lacks are dropped, except ``carry`` (key and associated-data
    columns the encryption still needs), which are appended unchanged.  A dictionary column
    missing from the data is an error; a value that does not cast fails the batch.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c.column_name for c in columns if c.column_name not in fields]
    if missing:
        raise ValueError(f"dictionary columns missing from the data: {missing}")
    names = [c.column_name for c in columns]
    out = [
        lt.to_lake_value(F.col(c.column_name), fields[c.column_name], c.plain_type, c.column_name).alias(c.column_name)
        for c in columns
    ]
    out += [F.col(c) for c in carry if c not in names]
    return df.select(*out)


def align_to_target(df: DataFrame, target: T.StructType) -> DataFrame:
    """Fit a batch to an existing table: the table's columns and order win, matched by name.

    Columns the table lacks are dropped; table columns the batch lacks are typed NULLs.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in fields:
            cols.append(lt.to_lake_value(F.col(f.name), fields[f.name], f.dataType, f.name).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
