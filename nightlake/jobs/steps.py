"""Single steps of the load, run over whole source tables: what each step does to real data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightlake.functions import text
from nightlake.functions import types as lt
from nightlake.jobs.common import KNOWN_BAD_KEYS, NIGHTLY_RUN, UTC, Workspace, clean_sql, flatten_sql, scrub_sql
from nightlake.operators import checks, clean, conform, incremental
from nightlake.sources import files
from nightlake.sources.schemas import SOURCE_TABLES, declared_schema
from nightlake.sources.tables import source_scan


def flatten_lines_donations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donation messages with their lines joined by single spaces."""
    ws = Workspace(spark, source_dir)
    d = ws.table("donations")
    return d.select("trx_id", text.flatten_lines(F.col("message")).alias("message"))


def scrub_sentinels_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins with sentinel text cells ('None', 'NaT', 'nan', '') blanked to NULL."""
    return clean.scrub_sentinels(Workspace(spark, source_dir).table("logins"))


def clean_text_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations with the load's text cleaning applied to every string column."""
    return clean.clean_text(Workspace(spark, source_dir).table("registrations"))


def incremental_window_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logins the standard nightly run takes (run day 2026-02-15)."""
    ws = Workspace(spark, source_dir)
    return incremental.incremental_window(ws.table("logins"), "update_date", NIGHTLY_RUN.logical_time)


def incremental_window_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations a run at 2026-03-01 20:30 UTC takes: the offset moves its run day to 2026-03-02."""
    ws = Workspace(spark, source_dir)
    t = dt.datetime(2026, 3, 1, 20, 30, tzinfo=UTC)
    return incremental.incremental_window(ws.table("registrations"), "updated_datetime", t)


def since_filter_donations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donations changed at or after 2026-02-25 00:00 (wall clock), with no upper bound."""
    ws = Workspace(spark, source_dir)
    return incremental.since_filter(ws.table("donations"), "updated_date", dt.datetime(2026, 2, 25))


def exclude_keys_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly window of registrations without the known-bad ids."""
    ws = Workspace(spark, source_dir)
    rows = incremental.incremental_window(ws.table("registrations"), "updated_datetime", NIGHTLY_RUN.logical_time)
    return incremental.exclude_keys(rows, *KNOWN_BAD_KEYS["registrations"])


def stamp_load_time_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every device row with the load stamp 2026-02-16 03:05 UTC prepended."""
    ws = Workspace(spark, source_dir)
    return incremental.stamp_load_time(ws.table("devices"), NIGHTLY_RUN.loaded_at)


WINDOW_COUNT_SCHEMA = "db_name string, table_name string, date_col string, row_count bigint"


def window_counts(ws: Workspace, run=NIGHTLY_RUN) -> DataFrame:
    """Rows each enabled source table would load in one run; one aggregate per table, unioned."""
    parts = []
    for spec in ws.specs():
        if spec.table_name not in SOURCE_TABLES:
            continue
        rows = incremental.incremental_window(ws.table(spec.table_name), spec.date_col, run.logical_time)
        if spec.exclude:
            rows = incremental.exclude_keys(rows, *spec.exclude)
        parts.append(
            rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(spec.db_name).alias("db_name"),
                F.lit(spec.table_name).alias("table_name"),
                F.lit(spec.date_col).alias("date_col"),
                "row_count",
            )
        )
    if not parts:
        return ws.spark.createDataFrame([], WINDOW_COUNT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def window_count_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per configured table, the rows the nightly run would load; zero means the table is skipped."""
    counts = window_counts(Workspace(spark, source_dir))
    return counts.withColumn("skipped", F.col("row_count") == 0)


def catalog_types(ws: Workspace, table: str) -> dict[str, str]:
    """Source type per column of a table, as the catalog query sees them (fixed-size metadata)."""
    rows = (
        ws.catalog.where((F.col("table_name") == table) & ~F.col("column_name").isin(*lt.HIDDEN_CATALOG_COLUMNS))
        .select("column_name", "data_type")
        .distinct()
        .collect()
    )
    return {r["column_name"]: r["data_type"] for r in rows}


def normalize_types_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts cast to lake types; the virtual-account reference is NUMERIC by override."""
    ws = Workspace(spark, source_dir)
    return conform.normalize_types(ws.table("accounts"), catalog_types(ws, "accounts"))


def normalize_types_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices cast to lake types: bytes as \\x-hex text, text arrays as JSON, float widened."""
    ws = Workspace(spark, source_dir)
    return conform.normalize_types(ws.table("devices"), catalog_types(ws, "devices"))


def conform_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every registrations row, stamped, with the dictionary's columns, order and types."""
    ws = Workspace(spark, source_dir)
    columns = conform.lake_columns(ws.dictionary, ws.catalog, "registrations")
    stamped = incremental.stamp_load_time(ws.table("registrations"), NIGHTLY_RUN.loaded_at)
    return conform.conform_to_dictionary(stamped, columns)


# An existing accounts lake table whose column set and order differ from the dictionary's.
LEGACY_ACCOUNTS_TABLE = T.StructType(
    [
        T.StructField("row_loaded_ts", T.TimestampType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("opened_date", T.DateType()),
        T.StructField("updated_date", T.TimestampType()),
        T.StructField("legacy_segment", T.StringType()),
    ]
)


def align_to_target_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A conformed, stamped accounts batch fitted by name to an older accounts table layout."""
    ws = Workspace(spark, source_dir)
    typed = conform.normalize_types(ws.table("accounts"), catalog_types(ws, "accounts"))
    stamped = incremental.stamp_load_time(typed, NIGHTLY_RUN.loaded_at)
    return conform.align_to_target(stamped, LEGACY_ACCOUNTS_TABLE)


def resolve_lake_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lake columns, order, Spark types and personal-data flags of the seven source tables."""
    ws = Workspace(spark, source_dir)
    resolved = conform.resolve_lake_schema(ws.dictionary, ws.catalog)
    return resolved.where(F.col("table_name").isin(*SOURCE_TABLES)).select(
        "table_name", "ordinal", "column_name", "spark_type", "pii"
    )


def source_catalog_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog as the load's catalog query returns it: lake type names, hidden columns left out."""
    return conform.source_catalog_query(Workspace(spark, source_dir).catalog)


def source_scan_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All of registrations, read with its declared schema, no filter and no cap."""
    Workspace(spark, source_dir)
    return source_scan(spark, source_dir, "registrations")


def json_records_donations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donations encoded as JSON objects and decoded back; the round trip is exact."""
    ws = Workspace(spark, source_dir)
    records = files.json_records(ws.table("donations"))
    return files.from_json_records(records, declared_schema("donations"))


def preview_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten logins with the smallest ids: id, user, status and change time."""
    ws = Workspace(spark, source_dir)
    return checks.preview(
        ws.table("logins"), ["login_id", "user_id", "login_status", "update_date"], 10, ["login_id"]
    )


def check_unique_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login ids that occur more than once in the source, with how often."""
    return checks.check_unique(Workspace(spark, source_dir).table("logins"), "login_id")


def check_not_null_otp_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """OTP failures whose user is unknown (NULL user_id), raw."""
    return checks.check_not_null(Workspace(spark, source_dir).table("otp_failures"), "user_id")


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) stating what the
# jobs above return; the tests compare each job with it.

_LOGIN_TEXT = ("ip_address", "login_status", "failure_reason", "user_agent", "session_id")
_REG_TEXT = ("full_name", "email", "phone_number", "id_number", "address", "referral_code", "channel", "log_data")

FLATTENED_DONATION_MESSAGES_SQL = f"SELECT trx_id, {flatten_sql('message')} AS message FROM donations"

SCRUBBED_LOGINS_SQL = (
    "SELECT login_id, user_id, device_id, "
    + ", ".join(f"{scrub_sql(c)} AS {c}" for c in _LOGIN_TEXT[:4])
    + f", geo, {scrub_sql('session_id')} AS session_id, created_date, update_date FROM logins"
)

CLEANED_REGISTRATIONS_SQL = (
    "SELECT id, user_id, "
    + ", ".join(f"{clean_sql(c)} AS {c}" for c in _REG_TEXT[:4])
    + f", birth_date, {clean_sql('address')} AS address, {clean_sql('referral_code')} AS referral_code, "
    f"{clean_sql('channel')} AS channel, status, is_verified, {clean_sql('log_data')} AS log_data, "
    "created_datetime, updated_datetime FROM registrations"
)

NIGHTLY_LOGINS_WINDOW_SQL = (
    "SELECT * FROM logins WHERE update_date >= TIMESTAMP '2026-02-14 00:00:00' "
    "AND update_date < TIMESTAMP '2026-02-16 00:00:00'"
)

EVENING_RUN_REGISTRATIONS_SQL = (
    "SELECT * FROM registrations WHERE updated_datetime >= TIMESTAMP '2026-03-01 00:00:00' "
    "AND updated_datetime < TIMESTAMP '2026-03-03 00:00:00'"
)

DONATIONS_SINCE_SQL = "SELECT * FROM donations WHERE updated_date >= TIMESTAMP '2026-02-25 00:00:00'"

NIGHTLY_REGISTRATIONS_WITHOUT_BAD_IDS_SQL = (
    "SELECT * FROM registrations WHERE updated_datetime >= TIMESTAMP '2026-02-14 00:00:00' "
    "AND updated_datetime < TIMESTAMP '2026-02-16 00:00:00' AND id <> 7934"
)

STAMPED_DEVICES_SQL = "SELECT TIMESTAMP '2026-02-16 03:05:00' AS row_loaded_ts, * FROM devices"

NIGHTLY_WINDOW_COUNTS_SQL = """
SELECT c.db_name, c.table_name, c.date_col, n.row_count, n.row_count = 0 AS skipped
FROM (SELECT DISTINCT db_name, table_name, date_col, status FROM ingest_config) c
JOIN (
  SELECT 'registrations' AS t, count(*) AS row_count FROM registrations
   WHERE updated_datetime >= TIMESTAMP '2026-02-14' AND updated_datetime < TIMESTAMP '2026-02-16' AND id <> 7934
  UNION ALL SELECT 'logins', count(*) FROM logins
   WHERE update_date >= TIMESTAMP '2026-02-14' AND update_date < TIMESTAMP '2026-02-16'
  UNION ALL SELECT 'devices', count(*) FROM devices
   WHERE created_date >= TIMESTAMP '2026-02-14' AND created_date < TIMESTAMP '2026-02-16'
  UNION ALL SELECT 'otp_failures', count(*) FROM otp_failures
   WHERE updated_date >= TIMESTAMP '2026-02-14' AND updated_date < TIMESTAMP '2026-02-16'
  UNION ALL SELECT 'accounts', count(*) FROM accounts
   WHERE updated_date >= TIMESTAMP '2026-02-14' AND updated_date < TIMESTAMP '2026-02-16'
  UNION ALL SELECT 'donations', count(*) FROM donations
   WHERE updated_date >= TIMESTAMP '2026-02-14' AND updated_date < TIMESTAMP '2026-02-16'
  UNION ALL SELECT 'agencies', count(*) FROM agencies
   WHERE updated_date >= TIMESTAMP '2026-02-14' AND updated_date < TIMESTAMP '2026-02-16'
) n ON n.t = c.table_name
WHERE c.status IS DISTINCT FROM 'off'
"""

ACCOUNTS_LAKE_TYPES_SQL = """
SELECT account_id, user_id, account_number, holder_name, account_type, CAST(balance AS DOUBLE) AS balance,
       CAST(va_trx_id AS DECIMAL(38, 9)) AS va_trx_id, currency, status, opened_date,
       CAST(updated_date AS TIMESTAMP) AS updated_date
FROM accounts
"""

DEVICES_LAKE_TYPES_SQL = r"""
SELECT device_id, user_id, os_name, os_version, app_version, device_model, push_token,
       CASE WHEN fingerprint IS NULL THEN NULL ELSE '\x' || lower(hex(fingerprint)) END AS fingerprint,
       CAST(to_json(permissions) AS VARCHAR) AS permissions, is_rooted, CAST(battery AS DOUBLE) AS battery,
       CAST(screen_dpi AS BIGINT) AS screen_dpi, created_date, last_seen
FROM devices
"""

CONFORMED_REGISTRATIONS_SQL = """
SELECT TIMESTAMP '2026-02-16 03:05:00' AS row_loaded_ts, id, user_id, full_name, email, phone_number, id_number,
       birth_date, address, channel, CAST(status AS BIGINT) AS status, is_verified, log_data,
       created_datetime, updated_datetime
FROM registrations
"""

LEGACY_ALIGNED_ACCOUNTS_SQL = """
SELECT TIMESTAMP '2026-02-16 03:05:00' AS row_loaded_ts, account_id, status, currency, user_id, account_number,
       holder_name, account_type, CAST(balance AS DOUBLE) AS balance, opened_date,
       CAST(updated_date AS TIMESTAMP) AS updated_date, CAST(NULL AS VARCHAR) AS legacy_segment
FROM accounts
"""

_LAKE_TYPE_CASE = """CASE
    WHEN column_name = 'logo_web' THEN 'STRING'
    WHEN column_name IN ('bni_trx_id_va', 'va_trx_id') THEN 'NUMERIC'
    WHEN data_type IN ('int8', 'int4', 'int2', 'bigserial') THEN 'INT64'
    WHEN data_type = 'bytea' THEN 'STRING'
    WHEN data_type IN ('varchar', 'text', 'bpchar', 'jsonb', 'json', 'uuid', 'UUID', '_text') THEN 'STRING'
    WHEN data_type IN ('float8', 'float4', 'numeric') THEN 'FLOAT64'
    WHEN data_type IN ('timestamptz', 'timestamp') THEN 'TIMESTAMP'
    ELSE upper(data_type) END"""

CATALOG_LAKE_TYPES_SQL = f"""
SELECT DISTINCT table_name, column_name, {_LAKE_TYPE_CASE} AS data_type, description
FROM source_catalog WHERE column_name NOT IN ('log_data', 'call_to_action')
"""

LAKE_SCHEMAS_SQL = f"""
WITH d AS (SELECT DISTINCT table_name, ordinal, column_name, data_type, pii FROM column_dictionary),
c AS ({CATALOG_LAKE_TYPES_SQL}),
s AS (
  SELECT DISTINCT table_name, 0 AS ordinal, 'row_loaded_ts' AS column_name, 'TIMESTAMP' AS data_type, 'FALSE' AS pii
  FROM d WHERE table_name NOT IN (SELECT table_name FROM d WHERE column_name = 'row_loaded_ts')
),
a AS (SELECT * FROM d UNION ALL SELECT * FROM s),
r AS (
  SELECT a.table_name, a.column_name, a.ordinal,
         coalesce(a.pii = 'TRUE' AND a.column_name <> 'row_loaded_ts', false) AS pii,
         CASE WHEN a.column_name = 'row_loaded_ts' THEN 'TIMESTAMP'
              WHEN a.column_name = 'logo_web' THEN 'STRING'
              WHEN a.column_name IN ('bni_trx_id_va', 'va_trx_id') THEN 'NUMERIC'
              ELSE coalesce(c.data_type, a.data_type) END AS lake
  FROM a LEFT JOIN c ON a.table_name = c.table_name AND a.column_name = c.column_name
)
SELECT table_name,
       CAST(row_number() OVER (PARTITION BY table_name
            ORDER BY CASE WHEN column_name = 'row_loaded_ts' THEN 0 ELSE 1 END, ordinal) AS INTEGER) AS ordinal,
       column_name,
       CASE WHEN pii THEN 'binary' ELSE CASE lake WHEN 'STRING' THEN 'string' WHEN 'INT64' THEN 'bigint'
            WHEN 'FLOAT64' THEN 'double' WHEN 'NUMERIC' THEN 'decimal(38,9)' WHEN 'TIMESTAMP' THEN 'timestamp'
            WHEN 'DATE' THEN 'date' WHEN 'BOOL' THEN 'boolean' WHEN 'BYTES' THEN 'binary'
            WHEN 'TIME' THEN 'string' WHEN 'INTERVAL' THEN 'string' END END AS spark_type,
       pii
FROM r
WHERE table_name IN ('registrations', 'logins', 'devices', 'otp_failures', 'accounts', 'donations', 'agencies')
"""

REGISTRATIONS_AS_STORED_SQL = "SELECT * FROM registrations"

DONATIONS_ROUND_TRIP_SQL = "SELECT * FROM donations"

FIRST_TEN_LOGINS_SQL = "SELECT login_id, user_id, login_status, update_date FROM logins ORDER BY login_id LIMIT 10"

REPEATED_LOGIN_IDS_SQL = (
    "SELECT login_id, count(*) AS n FROM logins WHERE login_id IS NOT NULL GROUP BY login_id HAVING count(*) > 1"
)

OTP_FAILURES_WITHOUT_USER_SQL = "SELECT * FROM otp_failures WHERE user_id IS NULL"
