"""Load the result of a SELECT that runs in the source as if it were a source table."""

from __future__ import annotations

from pyspark.sql import types as T

from nightlake.functions import types as lt
from nightlake.operators.conform import LOAD_STAMP, LakeColumn
from nightlake.plans.config import TableSpec
from nightlake.sources.schemas import SOURCE_TABLES
from nightlake.sources.tables import source_query


def result_columns(name: str, schema: T.StructType) -> list[LakeColumn]:
    """Lake columns of a query result: its own columns in order, with the lake types of its own types."""
    stamp = LakeColumn(name, 1, LOAD_STAMP, T.TimestampType(), False, None, None)
    own = [
        LakeColumn(name, i, f.name, lt.spark_type(lt.lake_type_of_spark(f.name, f.dataType)), False, None, None)
        for i, f in enumerate(schema.fields, 2)
    ]
    return [stamp, *own]
