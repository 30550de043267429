"""What every job shares: the sources, the control tables and the standard run parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightlake import session
from nightlake.plans.config import TableSpec, table_specs
from nightlake.plans.ingest import Run, daily_runs
from nightlake.sinks.lake import LakeLayout
from nightlake.sources.tables import ParquetSource

UTC = dt.timezone.utc

# The standard nightly run: logical time 2026-02-15 03:05 UTC, stamped when it fires a day later.
NIGHTLY_RUN = Run.nightly(dt.datetime(2026, 2, 15, 3, 5, tzinfo=UTC))

# The month of nightly runs: run days 2026-02-01 to 2026-03-03.
MONTH_FIRST = dt.datetime(2026, 2, 1, 3, 5, tzinfo=UTC)
MONTH_LAST = dt.datetime(2026, 3, 3, 3, 5, tzinfo=UTC)

# Eight missed nights caught up by a backfill: logical times 2026-02-08 to 2026-02-15.
BACKFILL_FIRST = dt.datetime(2026, 2, 8, 3, 5, tzinfo=UTC)
BACKFILL_LAST = dt.datetime(2026, 2, 15, 3, 5, tzinfo=UTC)

# Known-bad source ids kept out of both the run's count and its extract.
KNOWN_BAD_KEYS = {"registrations": ("id", (7934,))}


def month_runs() -> list[Run]:
    return daily_runs(MONTH_FIRST, MONTH_LAST)


def backfill_runs() -> list[Run]:
    return daily_runs(BACKFILL_FIRST, BACKFILL_LAST)


@dataclass
class Workspace:
    """Sources and control tables of one job."""

    spark: SparkSession
    source_dir: str

    def __post_init__(self):
        session.configure(self.spark)
        self.source = ParquetSource(self.spark, self.source_dir)
        self._specs: list[TableSpec] | None = None

    def table(self, name: str) -> DataFrame:
        return self.source(name)

    @property
    def dictionary(self) -> DataFrame:
        return self.source("column_dictionary")

    @property
    def catalog(self) -> DataFrame:
        return self.source("source_catalog")

    @property
    def config(self) -> DataFrame:
        return self.source("ingest_config")

    def specs(self, db_name: str | None = None, config: DataFrame | None = None) -> list[TableSpec]:
        """Enabled tables of the config (read once per workspace unless another config is given)."""
        if config is not None:
            return table_specs(config, db_name, KNOWN_BAD_KEYS)
        if self._specs is None:
            self._specs = table_specs(self.config, None, KNOWN_BAD_KEYS)
        return [s for s in self._specs if db_name is None or s.db_name == db_name]

    def spec(self, table: str, config: DataFrame | None = None) -> TableSpec:
        for s in self.specs(config=config):
            if s.table_name == table:
                return s
        raise KeyError(f"{table} is not an enabled table of the ingest config")

    def layout(self, label: str) -> LakeLayout:
        return LakeLayout.under(session.fresh_folder(self.spark, label))


# SQL (DuckDB dialect, RE2 regular expressions) of the load's text cleaning, used by the
# reference SQL that states what several jobs return.
BREAK_RE2 = r"(?:\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\x{2028}\x{2029}])"


def flatten_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '{BREAK_RE2}\\z', ''), '{BREAK_RE2}', ' ', 'g')"


def clean_sql(col: str) -> str:
    flat = flatten_sql(col)
    return f"CASE WHEN {flat} IN ('None', 'NaT', 'nan', '') THEN NULL ELSE {flat} END"


def scrub_sql(col: str) -> str:
    return f"CASE WHEN {col} IN ('None', 'NaT', 'nan', '') THEN NULL ELSE {col} END"
