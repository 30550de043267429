"""Nightly loads, backfills and replays of the source tables into the lake."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlake.jobs.common import NIGHTLY_RUN, Workspace, backfill_runs, clean_sql, month_runs
from nightlake.operators import incremental
from nightlake.plans import ingest
from nightlake.plans.config import TableSpec
from nightlake.plans.ingest import Run, TableLoad
from nightlake.plans.query_load import query_load
from nightlake.sources.schemas import SOURCE_TABLES


def load_table(ws: Workspace, table: str, runs: Sequence[Run] = (NIGHTLY_RUN,), layout=None, config=None) -> TableLoad:
    """Run the load of one table for the given runs (one pass) and return it."""
    layout = layout or ws.layout(f"load-{table}")
    load = TableLoad(ws.spark, ws.source, ws.spec(table, config), ws.dictionary, ws.catalog, runs, layout)
    load.run(record=len(runs) > 1)
    return load


def nightly(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The standard nightly run of one table; returns the rows it appended."""
    return load_table(Workspace(spark, source_dir), table).appended()


def ingest_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of registrations (known-bad id excluded)."""
    return nightly(spark, source_dir, "registrations")


def ingest_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of login attempts; one automation user holds many rows."""
    return nightly(spark, source_dir, "logins")


def ingest_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain nightly load of new devices."""
    return nightly(spark, source_dir, "devices")


def ingest_otp_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of failed one-time-password checks; unknown users load with NULL ciphertext."""
    return nightly(spark, source_dir, "otp_failures")


def ingest_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of accounts; the 20-digit virtual-account reference stays exact."""
    return nightly(spark, source_dir, "accounts")


def ingest_donations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of donation transactions."""
    return nightly(spark, source_dir, "donations")


def ingest_agencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encrypted nightly load of the small agency table; most nights it has nothing to load."""
    return nightly(spark, source_dir, "agencies")


def ingest_database(spark: SparkSession, source_dir: str, db_name: str) -> DataFrame:
    """Nightly run of every enabled table of one database; one report row per table."""
    ws = Workspace(spark, source_dir)
    layout = ws.layout(f"load-{db_name}")
    results = ingest.ingest_all(
        spark, ws.source, ws.specs(db_name), ws.dictionary, ws.catalog, [NIGHTLY_RUN], layout
    )
    return ingest.report_frame(spark, results)


def ingest_all_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_database(spark, source_dir, "identity")


def ingest_all_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_database(spark, source_dir, "account")


def backfill_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Eight missed nights of one table caught up in one pass; returns what the runs appended."""
    ws = Workspace(spark, source_dir)
    load, _ = ingest.backfill(
        spark, ws.source, ws.spec(table), ws.dictionary, ws.catalog, backfill_runs(), ws.layout(f"backfill-{table}")
    )
    return load.appended()


def backfill_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_table(spark, source_dir, "devices")


def backfill_otp_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return backfill_table(spark, source_dir, "otp_failures")


def lake_append_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the device lake table with one night's load, append the next night's, read it all."""
    ws = Workspace(spark, source_dir)
    layout = ws.layout("append-devices")
    first = Run.nightly(NIGHTLY_RUN.logical_time - dt.timedelta(days=1))
    load_table(ws, "devices", [first], layout)
    return load_table(ws, "devices", [NIGHTLY_RUN], layout).lake_table()


#: Donations with their agency's name and category, as a report wants them.
DONATIONS_WITH_AGENCY = (
    "SELECT d.trx_id, d.status, d.amount, a.agency_name, a.category, d.updated_date "
    "FROM donations d LEFT JOIN agencies a ON a.agency_id = d.agency_id"
)


def load_query(ws: Workspace, sql: str, table: str, date_col: str, run: Run = NIGHTLY_RUN) -> TableLoad:
    """Run the nightly load of a SELECT's result, which the source works out."""
    spec = TableSpec("account", "wallet", "lake", table, encryption=False, date_col=date_col)
    load = query_load(ws.spark, ws.source, sql, spec, run, ws.layout(f"query-{table}"))
    load.run()
    return load


def ingest_query_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly load of donations joined to their agencies in the source; returns the rows it appended."""
    return load_query(Workspace(spark, source_dir), DONATIONS_WITH_AGENCY, "donation_agencies", "updated_date").appended()


def count_and_load(ws: Workspace, config: DataFrame) -> DataFrame:
    """Nightly run of a configuration's tables: rows in the window, rows counted after exclusions, rows loaded."""
    specs, layout = [s for s in ws.specs(config=config) if s.table_name in SOURCE_TABLES], ws.layout("exclusions")
    results = ingest.ingest_all(ws.spark, ws.source, specs, ws.dictionary, ws.catalog, [NIGHTLY_RUN], layout)
    ingest.require_loaded(results, SOURCE_TABLES)
    report = []
    for spec in specs:
        load = TableLoad(ws.spark, ws.source, spec, ws.dictionary, ws.catalog, [NIGHTLY_RUN], layout)
        window, counted = (
            incremental.window_count(ws.table(spec.table_name), spec.date_col, NIGHTLY_RUN.logical_time, exclude).first()[0]
            for exclude in (None, spec.exclude)
        )
        report.append((spec.table_name, window, counted, load.appended().count()))
    return ws.spark.createDataFrame(report, "table_name string, window_rows bigint, counted_rows bigint, lake_rows bigint")


def replay_daily_runs_otp_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month's nightly OTP-failure loads run one after another on the same lake and keys.

    Each run reads the key table as the previous run left it.  One report row per run day
    with what it appended and the running totals of lake and key rows.
    """
    ws = Workspace(spark, source_dir)
    layout = ws.layout("replay-otp_failures")
    spec = ws.spec("otp_failures")
    load, columns = None, None
    for run in month_runs():
        load = TableLoad(spark, ws.source, spec, ws.dictionary, ws.catalog, [run], layout, columns)
        columns = load.columns
        load.run()
    runs = spark.createDataFrame(
        [(r.day, incremental.as_utc(r.loaded_at), r.batch_id) for r in month_runs()],
        "run_day date, row_loaded_ts timestamp, batch_id string",
    )
    # Counted in the tables themselves: a load that doubled or vanished would show.
    stored = load.lake_table().groupBy("row_loaded_ts").agg(F.count("*").alias("row_count"))
    keys = load.keys_with_batches().groupBy("batch_id").agg(F.count("*").alias("new_keys"))
    report = runs.join(stored, "row_loaded_ts", "left").join(keys, "batch_id", "left").na.fill(0, ["row_count", "new_keys"])
    upto = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "run_day",
        "row_count",
        "new_keys",
        F.sum("row_count").over(upto).cast("bigint").alias("lake_total"),
        F.sum("new_keys").over(upto).cast("bigint").alias("key_total"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the plain device loads return: rows of each run's
# window, cleaned and conformed, stamped one day after the run's logical time (03:05).


def _device_runs_sql(first_day: str, last_day: str) -> str:
    stamp = "CAST(r.run_day AS TIMESTAMP) + INTERVAL '1 day 3 hours 5 minutes'"
    text_cols = ("os_name", "os_version", "app_version", "device_model", "push_token")
    return f"""
WITH r AS (SELECT CAST(d AS DATE) AS run_day
           FROM range(DATE '{first_day}', DATE '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT {stamp} AS row_loaded_ts, device_id, user_id,
       {", ".join(f"{clean_sql(c)} AS {c}" for c in text_cols)},
       CASE WHEN fingerprint IS NULL THEN NULL ELSE '\\x' || lower(hex(fingerprint)) END AS fingerprint,
       CAST(to_json(permissions) AS VARCHAR) AS permissions, is_rooted, CAST(battery AS DOUBLE) AS battery,
       CAST(screen_dpi AS BIGINT) AS screen_dpi, created_date, last_seen, CAST({stamp} AS DATE) AS load_date
FROM devices JOIN r
  ON created_date >= CAST(r.run_day AS TIMESTAMP) - INTERVAL 1 DAY
 AND created_date < CAST(r.run_day AS TIMESTAMP) + INTERVAL 1 DAY
"""


NIGHTLY_DEVICE_LOAD_SQL = _device_runs_sql("2026-02-15", "2026-02-15")
DEVICE_BACKFILL_SQL = _device_runs_sql("2026-02-08", "2026-02-15")
TWO_NIGHTS_DEVICE_LAKE_SQL = _device_runs_sql("2026-02-14", "2026-02-15")

_OTP_WINDOW = (
    "updated_date >= CAST(r.run_day AS TIMESTAMP) - INTERVAL 1 DAY "
    "AND updated_date < CAST(r.run_day AS TIMESTAMP) + INTERVAL 1 DAY"
)

OTP_REPLAY_REPORT_SQL = f"""
WITH r AS (SELECT CAST(d AS DATE) AS run_day
           FROM range(DATE '2026-02-01', DATE '2026-03-04', INTERVAL 1 DAY) t(d)),
per_run AS (
  SELECT r.run_day, count(o.id) AS row_count, count(DISTINCT o.user_id) AS new_keys
  FROM r LEFT JOIN otp_failures o ON {_OTP_WINDOW.replace("updated_date", "o.updated_date")}
  GROUP BY r.run_day
)
SELECT run_day, row_count, new_keys,
       CAST(sum(row_count) OVER (ORDER BY run_day) AS BIGINT) AS lake_total,
       CAST(sum(new_keys) OVER (ORDER BY run_day) AS BIGINT) AS key_total
FROM per_run
"""


def _window_sql(col: str, first: str = "2026-02-14", last: str = "2026-02-16") -> str:
    return f"{col} >= TIMESTAMP '{first}' AND {col} < TIMESTAMP '{last}'"


def _lost_sql(values: list[tuple[str, str]], key: str) -> str:
    """Rows where some non-NULL cleaned personal value has a NULL key or associated data."""
    terms = [f"({v} IS NOT NULL AND ({key} IS NULL OR {aad} IS NULL))" for v, aad in values]
    return "count(*) FILTER (WHERE " + " OR ".join(terms) + ")"


_NIGHT_REG = f"FROM registrations WHERE {_window_sql('updated_datetime')} AND id <> 7934"
_NIGHT_LOG = f"FROM logins WHERE {_window_sql('update_date')}"
_NIGHT_DEV = f"FROM devices WHERE {_window_sql('created_date')}"
_NIGHT_OTP = f"FROM otp_failures WHERE {_window_sql('updated_date')}"
_NIGHT_ACC = f"FROM accounts WHERE {_window_sql('updated_date')}"
_NIGHT_DON = f"FROM donations WHERE {_window_sql('updated_date')}"
_NIGHT_AGE = f"FROM agencies WHERE {_window_sql('updated_date')}"

IDENTITY_NIGHT_REPORT_SQL = f"""
SELECT 'devices' AS table_name, 'loaded' AS status, count(*) AS row_count, CAST(0 AS BIGINT) AS new_keys,
       CAST(0 AS BIGINT) AS lost_rows {_NIGHT_DEV}
UNION ALL
SELECT 'logins', 'loaded', count(*), count(DISTINCT user_id),
       {_lost_sql([(clean_sql('ip_address'), 'login_id'), (clean_sql('session_id'), 'login_id')], 'user_id')} {_NIGHT_LOG}
UNION ALL
SELECT 'otp_failures', 'loaded', count(*), count(DISTINCT user_id),
       {_lost_sql([(clean_sql('destination'), 'id'), (clean_sql('ip_address'), clean_sql('purpose'))], 'user_id')} {_NIGHT_OTP}
UNION ALL
SELECT 'registrations', 'loaded', count(*), count(DISTINCT user_id),
       {_lost_sql([(clean_sql('full_name'), 'id'), (clean_sql('email'), 'id'), (clean_sql('phone_number'), 'id'),
                   (clean_sql('id_number'), 'user_id'), ('birth_date', 'id')], 'user_id')} {_NIGHT_REG}
UNION ALL
SELECT 'user_settings', 'skipped', 0, 0, 0
"""

ACCOUNT_NIGHT_REPORT_SQL = f"""
SELECT 'accounts' AS table_name, 'loaded' AS status, count(*) AS row_count, count(DISTINCT user_id) AS new_keys,
       {_lost_sql([(clean_sql('account_number'), 'account_id'), (clean_sql('holder_name'), 'account_id')], 'user_id')}
       AS lost_rows {_NIGHT_ACC}
UNION ALL
SELECT 'agencies', 'loaded', count(*), count(DISTINCT agency_id),
       {_lost_sql([(clean_sql('bank_account'), 'agency_id'), (clean_sql('contact_email'), clean_sql('agency_name'))], 'agency_id')}
       {_NIGHT_AGE}
UNION ALL
SELECT 'donations', 'loaded', count(*), count(DISTINCT account_id),
       {_lost_sql([(clean_sql('donor_name'), 'trx_id')], 'account_id')} {_NIGHT_DON}
UNION ALL
SELECT 'push_settings', 'failed', 0, 0, 0
"""

DONATION_AGENCIES_SQL = f"""
SELECT TIMESTAMP '2026-02-16 03:05:00' AS row_loaded_ts, d.trx_id, {clean_sql('d.status')} AS status,
       CAST(d.amount AS DOUBLE) AS amount, {clean_sql('a.agency_name')} AS agency_name, {clean_sql('a.category')} AS category,
       d.updated_date, DATE '2026-02-16' AS load_date
FROM donations d LEFT JOIN agencies a ON a.agency_id = d.agency_id
WHERE {_window_sql('d.updated_date')}
"""
