"""Read source tables: a folder of Parquet tables, or a database over JDBC.

Both readers return lazy DataFrames, so the load's window reaches the scan as a pushed
filter and only the needed columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightlake.sources.schemas import SOURCE_SCHEMAS, declared_schema
from nightlake.sources.slices import TimeSlice


@dataclass
class ParquetSource:
    """Tables stored as ``<root>/<table>.parquet`` (a file or a folder of files)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in SOURCE_SCHEMAS:
            reader = reader.schema(declared_schema(table))
        return reader.parquet(self.path(table))

    def definition(self, table: str) -> StructType:
        """Columns and types as the files declare them, from a footer."""
        return self.spark.read.parquet(self.path(table)).schema

    __call__ = read


@dataclass
class JdbcSource:
    """A relational database read in parallel over JDBC.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)``: Spark then
    issues one range query per partition instead of a single cursor.  ``fetchsize`` sets
    rows per round trip; there is no cap on rows.
    """

    spark: SparkSession
    url: str
    schema: str | None = None
    properties: dict = field(default_factory=dict)
    partitioning: dict = field(default_factory=dict)
    fetchsize: int = 10_000

    def _name(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def read(self, table: str) -> DataFrame:
        props = {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": "true", **self.properties}
        if table in self.partitioning:
            column, lower, upper, parts = self.partitioning[table]
            return self.spark.read.jdbc(
                self.url, self._name(table), column=column, lowerBound=lower,
                upperBound=upper, numPartitions=parts, properties=props,
            )
        return self.spark.read.jdbc(self.url, self._name(table), properties=props)

    __call__ = read

    def read_slices(self, table: str, date_col: str, slices: Sequence[TimeSlice]) -> DataFrame:
        """The table read over one connection per slice, each with its own condition on the date."""
        props = {"fetchsize": str(self.fetchsize), "preferTimestampNTZ": "true", **self.properties}
        conditions = [s.condition(date_col) for s in slices]
        return self.spark.read.jdbc(self.url, self._name(table), predicates=conditions, properties=props)

    def definition(self, table: str) -> StructType:
        """Columns and types from the database's metadata; no row is read."""
        return self.read(table).schema

    def query(self, sql: str) -> DataFrame:
        """Run a SELECT in the source and return its rows as a table."""
        reader = self.spark.read.format("jdbc").option("url", self.url).option("query", sql)
        reader = reader.option("fetchsize", str(self.fetchsize)).option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.load()


def source_query(spark: SparkSession, source, sql: str, tables=()) -> DataFrame:
    """Run a SELECT in the source and return its rows.

    A database source runs the statement itself (pushed down over JDBC); for a folder of
    Parquet tables the named ``tables`` are exposed as temporary views and Spark runs it.
    """
    if isinstance(source, JdbcSource):
        return source.query(sql)
    if isinstance(source, str):
        source = ParquetSource(spark, source)
    for table in tables:
        source.read(table).createOrReplaceTempView(table)
    return spark.sql(sql)


def source_scan(spark: SparkSession, source, table: str) -> DataFrame:
    """All rows and columns of a source table, as stored, with its declared schema."""
    if isinstance(source, str):
        source = ParquetSource(spark, source)
    return source.read(table)
