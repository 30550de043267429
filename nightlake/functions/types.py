"""Type rules of the lake: source type names -> lake type names -> Spark types.

The lake knows seven type names (plus BYTES for encrypted columns).  A source column's
lake type comes, first match wins, from a per-column override, then its source type;
when the source catalog has no entry the column dictionary's type applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the catalog query hides; the dictionary's type applies to them.
HIDDEN_CATALOG_COLUMNS = ("log_data", "call_to_action")

# Lake types forced by column name, ahead of the source type.
NAME_OVERRIDES = {
    "logo_web": "STRING",
    "bni_trx_id_va": "NUMERIC",
    "va_trx_id": "NUMERIC",
}

# Source (PostgreSQL) type names and the lake type each maps to, in rule order.
SOURCE_TYPE_RULES = (
    (("int8", "int4", "int2", "bigserial"), "INT64"),
    (("bytea",), "STRING"),
    (("varchar", "text", "bpchar", "jsonb", "json", "uuid", "UUID", "_text"), "STRING"),
    (("float8", "float4", "numeric"), "FLOAT64"),
    (("timestamptz", "timestamp"), "TIMESTAMP"),
)

# Lake type name -> Spark type.  TIME and INTERVAL have no Spark column type and load as text.
LAKE_TO_SPARK = {
    "STRING": T.StringType(),
    "INT64": T.LongType(),
    "FLOAT64": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
    "BOOL": T.BooleanType(),
    "BYTES": T.BinaryType(),
    "TIME": T.StringType(),
    "INTERVAL": T.StringType(),
}


def lake_type_of_source(column_name: str, source_type: str) -> str:
    """Python form of the catalog rule, for single values."""
    if column_name in NAME_OVERRIDES:
        return NAME_OVERRIDES[column_name]
    for names, lake in SOURCE_TYPE_RULES:
        if source_type in names:
            return lake
    return source_type.upper()


def lake_type_of_spark(column_name: str, dtype: T.DataType) -> str:
    """Lake type name of a column as its source declares it; lists, structs and binary become text."""
    if column_name in NAME_OVERRIDES:
        return NAME_OVERRIDES[column_name]
    kinds = (
        (T.IntegralType, "INT64"),
        (T.FractionalType, "FLOAT64"),
        ((T.TimestampType, T.TimestampNTZType), "TIMESTAMP"),
        (T.DateType, "DATE"),
        (T.BooleanType, "BOOL"),
    )
    return next((lake for kind, lake in kinds if isinstance(dtype, kind)), "STRING")


def lake_type_expr(column_name: Column, source_type: Column) -> Column:
    """Column form of the catalog rule: the lake type name of a catalog row."""
    expr = None
    for name, lake in NAME_OVERRIDES.items():
        cond = column_name == F.lit(name)
        expr = F.when(cond, F.lit(lake)) if expr is None else expr.when(cond, F.lit(lake))
    for names, lake in SOURCE_TYPE_RULES:
        expr = expr.when(source_type.isin(*names), F.lit(lake))
    return expr.otherwise(F.upper(source_type))


def spark_type_name_expr(lake_type: Column) -> Column:
    """Spark simple type name (e.g. 'bigint', 'decimal(38,9)') for a lake type name column."""
    pairs = []
    for lake, dtype in LAKE_TO_SPARK.items():
        pairs += [F.lit(lake), F.lit(dtype.simpleString())]
    return F.try_element_at(F.create_map(*pairs), lake_type)


def spark_type(lake_type: str) -> T.DataType:
    try:
        return LAKE_TO_SPARK[lake_type]
    except KeyError:
        raise ValueError(f"lake type {lake_type!r} has no Spark type") from None


def _strict(c: Column, target: T.DataType, name: str) -> Column:
    """Cast that fails the batch on a value that does not convert, whatever the session's ANSI mode."""
    converted = c.try_cast(target)
    message = F.concat(
        F.lit(f"value of column {name} does not cast to {target.simpleString()}: "),
        c.cast("string"),
    )
    return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)


def to_lake_value(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Convert a source column to its lake type.

    * binary to text is ``\\x`` plus lower-case hex (the source's bytea text form);
    * arrays, maps and structs to text are compact JSON;
    * naive timestamps become instants with the same UTC wall clock (session zone UTC);
    * text to anything else is a strict cast.
    """
    if source == target:
        return c
    if isinstance(target, T.StringType):
        if isinstance(source, T.BinaryType):
            return F.when(c.isNotNull(), F.concat(F.lit("\\x"), F.lower(F.hex(c))))
        if isinstance(source, (T.ArrayType, T.MapType, T.StructType)):
            return F.to_json(c, {"ignoreNullFields": "false"})
        return c.cast(target)
    if isinstance(source, T.StringType):
        return _strict(c, target, name)
    if isinstance(target, (T.LongType, T.IntegerType, T.ShortType)) and isinstance(
        source, (T.DoubleType, T.FloatType, T.DecimalType)
    ):
        return _strict(F.round(c), target, name)
    return c.cast(target)
