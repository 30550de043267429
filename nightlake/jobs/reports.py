"""Reports on what the nightly runs load, skip, lose and find dirty, computed from the sources.

Every report pre-aggregates per table (per day, per key or per row class) before anything
is combined, so its shuffles carry a handful of rows per task whatever the table size.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlake.functions import text
from nightlake.jobs.common import BREAK_RE2, NIGHTLY_RUN, Workspace, clean_sql, month_runs
from nightlake.operators import clean, conform, incremental, pii
from nightlake.plans.ingest import Run
from nightlake.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, USER_KEYED_TABLES


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _source_specs(ws: Workspace):
    return [s for s in ws.specs() if s.table_name in SOURCE_TABLES]


def _excluded(spec) -> Column:
    """True for rows the run's exclusion list drops (NULL ids included, as with SQL '<>')."""
    if not spec.exclude:
        return F.lit(False)
    col, values = spec.exclude
    return F.coalesce(F.col(col).isin(list(values)), F.lit(True))


def _day(spec) -> Column:
    return F.to_date(F.col(spec.date_col))


def _date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def daily_load_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each source table would load on each night of the month, zeros included.

    Rows are counted per change date first; each date feeds the runs of that day and the
    next, so the month's 31 runs cost one scan and one tiny aggregate per table.
    """
    ws = Workspace(spark, source_dir)
    runs = month_runs()
    first, last = runs[0].day, runs[-1].day
    lo, hi = incremental.window_bounds(first)[0], incremental.window_bounds(last)[1]
    parts, calendar = [], []
    for spec in _source_specs(ws):
        src = ws.table(spec.table_name)
        rows = src.where(incremental.between_wall_clock(src, spec.date_col, lo, hi) & ~_excluded(spec))
        per_day = rows.groupBy(_day(spec).alias("d")).agg(F.count(F.lit(1)).alias("n"))
        per_run = (
            per_day.select(F.explode(F.sequence("d", F.date_add("d", incremental.LOOKBACK_DAYS))).alias("run_day"), "n")
            .where(F.col("run_day").between(_date_lit(first), _date_lit(last)))
            .groupBy("run_day")
            .agg(F.sum("n").alias("row_count"))
            .select(F.lit(spec.table_name).alias("table_name"), "run_day", "row_count")
        )
        parts.append(per_run)
        calendar += [(spec.table_name, r.day) for r in runs]
    counts = _union(parts, spark, "table_name string, run_day date, row_count bigint")
    grid = spark.createDataFrame(calendar, "table_name string, run_day date")
    return grid.join(counts, ["table_name", "run_day"], "left").select(
        "table_name", "run_day", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def run_overlap_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows two consecutive nightly runs each load, and rows both load, per source table."""
    ws = Workspace(spark, source_dir)
    one = NIGHTLY_RUN
    two = Run.nightly(one.logical_time + dt.timedelta(days=1))
    (a0, a1), (b0, b1) = incremental.window_bounds(one.day), incremental.window_bounds(two.day)
    parts = []
    for spec in _source_specs(ws):
        src = ws.table(spec.table_name)
        rows = src.where(incremental.between_wall_clock(src, spec.date_col, min(a0, b0), max(a1, b1)) & ~_excluded(spec))
        in_a = incremental.between_wall_clock(rows, spec.date_col, a0, a1)
        in_b = incremental.between_wall_clock(rows, spec.date_col, b0, b1)
        parts.append(
            rows.agg(
                F.count(F.when(in_a, 1)).alias("first_rows"),
                F.count(F.when(in_b, 1)).alias("second_rows"),
                F.count(F.when(in_a & in_b, 1)).alias("both_rows"),
            ).select(F.lit(spec.table_name).alias("table_name"), "first_rows", "second_rows", "both_rows")
        )
    return _union(parts, spark, "table_name string, first_rows bigint, second_rows bigint, both_rows bigint")


def _window_rows(ws: Workspace, spec, run=NIGHTLY_RUN) -> DataFrame:
    rows = incremental.incremental_window(ws.table(spec.table_name), spec.date_col, run.logical_time)
    if spec.exclude:
        rows = incremental.exclude_keys(rows, *spec.exclude)
    return rows


def _encrypted_specs(ws: Workspace):
    """Encrypted source tables with their encryption plans (tables without a dictionary left out)."""
    out = []
    for spec in _source_specs(ws):
        if not spec.encryption:
            continue
        columns = conform.lake_columns(ws.dictionary, ws.catalog, spec.table_name)
        plan = pii.pii_plan(columns) if columns else None
        if plan is not None:
            out.append((spec, plan))
    return out


def keys_per_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys one nightly run creates per encrypted table, and how rows spread over them.

    Rows are counted per key value first (map-side partial counts), so a hot key is one row
    per task in the shuffle; the summary is a second, tiny aggregate.
    """
    ws = Workspace(spark, source_dir)
    parts = []
    for spec, plan in _encrypted_specs(ws):
        key = F.col(plan.key_column)
        per_key = _window_rows(ws, spec).groupBy(key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count("k").cast("bigint").alias("key_count"),
                F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
                F.coalesce(F.max(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("top_key_rows"),
            ).select(
                F.lit(spec.table_name).alias("table_name"),
                F.lit(plan.key_column).alias("key_column"),
                "row_count", "key_count", "null_key_rows", "top_key_rows",
            )
        )
    return _union(
        parts, spark,
        "table_name string, key_column string, row_count bigint, key_count bigint, null_key_rows bigint, top_key_rows bigint",
    )


# Relative standard deviation of the distinct-user sketch; 1% keeps estimates well inside 5%.
APPROX_USERS_RSD = 0.01


def approx_users_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users changed per day (2026-02-01 to 2026-03-02) per user-keyed table.

    A HyperLogLog++ sketch per (table, day): partial sketches merge across tasks, so the
    shuffle is one sketch per day per task, never the users themselves.
    """
    ws = Workspace(spark, source_dir)
    runs = month_runs()
    lo = dt.datetime.combine(runs[0].day, dt.time())
    hi = dt.datetime.combine(runs[-1].day, dt.time())
    parts = []
    for spec in _source_specs(ws):
        if spec.table_name not in USER_KEYED_TABLES:
            continue
        src = ws.table(spec.table_name)
        rows = src.where(incremental.between_wall_clock(src, spec.date_col, lo, hi) & F.col("user_id").isNotNull())
        parts.append(
            rows.groupBy(_day(spec).alias("change_date"))
            .agg(F.approx_count_distinct("user_id", APPROX_USERS_RSD).cast("double").alias("approx_users"))
            .select(F.lit(spec.table_name).alias("table_name"), "change_date", "approx_users")
        )
    return _union(parts, spark, "table_name string, change_date date, approx_users double")


def _month_span():
    """First and last run day of the month, and the wall-clock range their windows cover."""
    runs = month_runs()
    first, last = runs[0].day, runs[-1].day
    lo, hi = incremental.window_bounds(first)[0], incremental.window_bounds(last)[1]
    return first, last, lo, hi


def unloaded_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows a month of nightly runs never loads, by reason; the four columns sum to the table."""
    ws = Workspace(spark, source_dir)
    parts = []
    for spec in _source_specs(ws):
        first, last, lo, hi = _month_span()
        src = ws.table(spec.table_name)
        is_null = F.col(spec.date_col).isNull()
        covered = incremental.between_wall_clock(src, spec.date_col, lo, hi)
        excluded = covered & _excluded(spec)
        outside = ~is_null & ~covered
        loaded = covered & ~_excluded(spec)
        parts.append(
            src.agg(
                F.count(F.when(loaded, 1)).alias("loaded_rows"),
                F.count(F.when(is_null, 1)).alias("null_change_rows"),
                F.count(F.when(excluded, 1)).alias("excluded_rows"),
                F.count(F.when(outside, 1)).alias("outside_rows"),
            ).select(F.lit(spec.table_name).alias("table_name"), "loaded_rows", "null_change_rows", "excluded_rows", "outside_rows")
        )
    return _union(
        parts, spark,
        "table_name string, loaded_rows bigint, null_change_rows bigint, excluded_rows bigint, outside_rows bigint",
    )


def load_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many source rows a month of overlapping runs loads 0, 1 or 2 times, per table."""
    ws = Workspace(spark, source_dir)
    parts = []
    for spec in _source_specs(ws):
        first, last, lo, hi = _month_span()
        src = ws.table(spec.table_name)
        taken = incremental.between_wall_clock(src, spec.date_col, lo, hi) & ~_excluded(spec)
        d = _day(spec)

        def in_runs(day: Column) -> Column:
            return F.when(day.between(_date_lit(first), _date_lit(last)), 1).otherwise(0)

        times = F.when(taken, in_runs(d) + in_runs(F.date_add(d, 1))).otherwise(0)
        parts.append(
            src.groupBy(times.cast("int").alias("times"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(spec.table_name).alias("table_name"), "times", "row_count")
        )
    return _union(parts, spark, "table_name string, times int, row_count bigint")


def text_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table and string column: NULL, blanked, multi-line and look-alike cells.

    The string columns are unpivoted into (column_name, value) rows, the four tests run once
    per value, and a grouped count per column follows (map-side partial counts, one small
    shuffle of one row per column per task).  Columns without any cell still get a row.
    """
    ws = Workspace(spark, source_dir)
    parts, grid = [], []
    for table in SOURCE_TABLES:
        src = ws.table(table)
        cols = clean.string_columns(src)
        if not cols:
            continue
        grid += [(table, c) for c in cols]
        cells = src.select(*cols).unpivot([], cols, "column_name", "v")
        cells = cells.withColumn("multi", text.has_line_break(F.col("v")))
        flags = cells.select(
            "column_name",
            F.col("v").isNull().alias("is_null"),
            "multi",
            text.is_lookalike(F.col("v")).alias("look"),
            F.when(F.col("multi"), text.join_lines(F.col("v"))).otherwise(F.col("v")).alias("flat"),
        ).select(
            "column_name", "is_null", "multi", "look",
            (~F.col("is_null") & F.col("flat").isin(*text.SENTINELS)).alias("blank"),
        )
        parts.append(
            flags.groupBy("column_name").agg(
                F.count(F.when(F.col("is_null"), 1)).alias("null_cells"),
                F.count(F.when(F.col("blank"), 1)).alias("blanked_cells"),
                F.count(F.when(F.col("multi"), 1)).alias("multiline_cells"),
                F.count(F.when(~F.col("is_null") & ~F.col("blank") & F.col("look"), 1)).alias("lookalike_cells"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    schema = "table_name string, column_name string, null_cells bigint, blanked_cells bigint, multiline_cells bigint, lookalike_cells bigint"
    counts = _union(parts, spark, schema)
    names = spark.createDataFrame(grid, "table_name string, column_name string")
    return names.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("null_cells", "blanked_cells", "multiline_cells", "lookalike_cells")],
    )


def pii_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per encrypted table and personal-data column: values the nightly run loses and NULL values.

    A value is lost when it is present after cleaning but its row's key or associated data
    is NULL, so it cannot be encrypted.  One aggregate pass per table.
    """
    ws = Workspace(spark, source_dir)
    parts = []
    for spec, plan in _encrypted_specs(ws):
        rows = clean.clean_text(_window_rows(ws, spec))
        key_null = F.col(plan.key_column).isNull()
        aggs, structs = [], []
        for i, (col, aad) in enumerate(plan.columns):
            v = F.col(col)
            aggs += [
                F.count(F.when(v.isNotNull() & (key_null | F.col(aad).isNull()), 1)).alias(f"l{i}"),
                F.count(F.when(v.isNull(), 1)).alias(f"n{i}"),
            ]
            structs.append(
                F.struct(
                    F.lit(col).alias("column_name"),
                    F.lit(plan.key_column).alias("key_column"),
                    F.lit(aad).alias("aad_column"),
                    F.col(f"l{i}").alias("lost_rows"),
                    F.col(f"n{i}").alias("null_values"),
                )
            )
        parts.append(
            rows.agg(*aggs).select(F.inline(F.array(*structs))).select(F.lit(spec.table_name).alias("table_name"), "*")
        )
    return _union(
        parts, spark,
        "table_name string, column_name string, key_column string, aad_column string, lost_rows bigint, null_values bigint",
    )


def dictionary_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column dictionary problems that change or block a load, found before any run.

    Kinds: pii_flag_not_exact, key_ignored, not_in_dictionary, not_in_catalog, type_differs,
    no_dictionary, flag_mismatch (the last two are table findings with NULL column_name).
    """
    ws = Workspace(spark, source_dir)
    d = ws.dictionary.select("table_name", "ordinal", "column_name", "data_type", "pii", "encrypted_key").distinct()
    cat = ws.catalog.select("table_name", "column_name", "data_type").distinct()
    seen = conform.source_catalog_query(ws.catalog).select("table_name", "column_name", F.col("data_type").alias("lake_type"))
    stamp = F.col("column_name") == conform.LOAD_STAMP

    def finding(df: DataFrame, kind: str, column: Column | None = None) -> DataFrame:
        col = column if column is not None else F.col("column_name")
        return df.select("table_name", F.lit(kind).alias("kind"), col.cast("string").alias("column_name"))

    pii_exact = F.col("pii") == F.lit("TRUE")
    not_exact = d.where(~F.coalesce(pii_exact, F.lit(False)) & (F.upper(F.regexp_replace("pii", r"\s", "")) == "TRUE"))
    first_key = Window.partitionBy("table_name").orderBy("ordinal")
    pii_rows = d.where(pii_exact).withColumn("_first_key", F.first("encrypted_key").over(first_key))
    ignored = pii_rows.where(F.col("encrypted_key").isNotNull() & ~F.col("encrypted_key").eqNullSafe(F.col("_first_key")))
    not_in_dict = cat.join(d, ["table_name", "column_name"], "left_anti")
    not_in_cat = d.where(~stamp).join(seen, ["table_name", "column_name"], "left_anti")
    differs = d.join(seen, ["table_name", "column_name"]).where(~F.col("data_type").eqNullSafe(F.col("lake_type")))

    specs = ws.specs()
    dict_tables = {r["table_name"] for r in d.select("table_name").distinct().collect()}
    pii_tables = {r["table_name"] for r in d.where(pii_exact).select("table_name").distinct().collect()}
    table_rows = []
    for s in specs:
        if s.table_name not in dict_tables:
            table_rows.append((s.table_name, "no_dictionary", None))
        if s.encryption != (s.table_name in pii_tables):
            table_rows.append((s.table_name, "flag_mismatch", None))
    table_findings = spark.createDataFrame(table_rows, "table_name string, kind string, column_name string")
    return reduce(
        DataFrame.unionByName,
        [
            finding(not_exact, "pii_flag_not_exact"),
            finding(ignored, "key_ignored"),
            finding(not_in_dict, "not_in_dictionary"),
            finding(not_in_cat, "not_in_catalog"),
            finding(differs, "type_differs"),
            table_findings,
        ],
    ).distinct()


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return.

_SOURCES_CTE = """
src AS (
  SELECT 'registrations' AS table_name, updated_datetime AS ts, coalesce(id <> 7934, false) AS kept FROM registrations
  UNION ALL SELECT 'logins', update_date, true FROM logins
  UNION ALL SELECT 'devices', created_date, true FROM devices
  UNION ALL SELECT 'otp_failures', updated_date, true FROM otp_failures
  UNION ALL SELECT 'accounts', updated_date, true FROM accounts
  UNION ALL SELECT 'donations', updated_date, true FROM donations
  UNION ALL SELECT 'agencies', updated_date, true FROM agencies
),
tables(table_name) AS (VALUES ('registrations'), ('logins'), ('devices'), ('otp_failures'), ('accounts'),
  ('donations'), ('agencies'))
"""

MONTH_DAILY_VOLUME_SQL = f"""
WITH {_SOURCES_CTE},
r AS (SELECT CAST(d AS DATE) AS run_day FROM range(DATE '2026-02-01', DATE '2026-03-04', INTERVAL 1 DAY) t(d)),
per_day AS (SELECT table_name, CAST(ts AS DATE) AS d, count(*) AS n FROM src WHERE kept AND ts IS NOT NULL GROUP BY ALL)
SELECT t.table_name, r.run_day,
       CAST((SELECT coalesce(sum(p.n), 0) FROM per_day p
             WHERE p.table_name = t.table_name AND p.d IN (r.run_day - 1, r.run_day)) AS BIGINT) AS row_count
FROM tables t, r
"""

CONSECUTIVE_RUN_OVERLAP_SQL = f"""
WITH {_SOURCES_CTE}
SELECT t.table_name,
  (SELECT count(*) FROM src s WHERE s.table_name = t.table_name AND s.kept
     AND s.ts >= TIMESTAMP '2026-02-14' AND s.ts < TIMESTAMP '2026-02-16') AS first_rows,
  (SELECT count(*) FROM src s WHERE s.table_name = t.table_name AND s.kept
     AND s.ts >= TIMESTAMP '2026-02-15' AND s.ts < TIMESTAMP '2026-02-17') AS second_rows,
  (SELECT count(*) FROM src s WHERE s.table_name = t.table_name AND s.kept
     AND s.ts >= TIMESTAMP '2026-02-15' AND s.ts < TIMESTAMP '2026-02-16') AS both_rows
FROM tables t
"""

_NIGHT = "ts >= TIMESTAMP '2026-02-14' AND ts < TIMESTAMP '2026-02-16'"

NIGHTLY_KEY_SPREAD_SQL = f"""
WITH w AS (
  SELECT 'registrations' AS table_name, 'user_id' AS key_column, user_id AS k, updated_datetime AS ts
  FROM registrations WHERE coalesce(id <> 7934, false)
  UNION ALL SELECT 'logins', 'user_id', user_id, update_date FROM logins
  UNION ALL SELECT 'otp_failures', 'user_id', user_id, updated_date FROM otp_failures
  UNION ALL SELECT 'accounts', 'user_id', user_id, updated_date FROM accounts
  UNION ALL SELECT 'donations', 'account_id', account_id, updated_date FROM donations
  UNION ALL SELECT 'agencies', 'agency_id', agency_id, updated_date FROM agencies
),
t(table_name, key_column) AS (VALUES ('registrations', 'user_id'), ('logins', 'user_id'), ('otp_failures', 'user_id'),
  ('accounts', 'user_id'), ('donations', 'account_id'), ('agencies', 'agency_id')),
per_key AS (SELECT table_name, k, count(*) AS n FROM w WHERE {_NIGHT} GROUP BY ALL)
SELECT t.table_name, t.key_column,
  CAST((SELECT coalesce(sum(n), 0) FROM per_key p WHERE p.table_name = t.table_name) AS BIGINT) AS row_count,
  (SELECT count(k) FROM per_key p WHERE p.table_name = t.table_name) AS key_count,
  CAST((SELECT coalesce(sum(n), 0) FROM per_key p WHERE p.table_name = t.table_name AND k IS NULL) AS BIGINT) AS null_key_rows,
  CAST((SELECT coalesce(max(n), 0) FROM per_key p WHERE p.table_name = t.table_name AND k IS NOT NULL) AS BIGINT)
    AS top_key_rows
FROM t
"""

_COVERED = "ts >= TIMESTAMP '2026-01-31' AND ts < TIMESTAMP '2026-03-04'"

MONTH_UNLOADED_ROWS_SQL = f"""
WITH {_SOURCES_CTE}
SELECT t.table_name,
  count(s.table_name) FILTER (WHERE {_COVERED} AND kept) AS loaded_rows,
  count(s.table_name) FILTER (WHERE ts IS NULL) AS null_change_rows,
  count(s.table_name) FILTER (WHERE {_COVERED} AND NOT kept) AS excluded_rows,
  count(s.table_name) FILTER (WHERE ts < TIMESTAMP '2026-01-31' OR ts >= TIMESTAMP '2026-03-04') AS outside_rows
FROM tables t LEFT JOIN src s ON s.table_name = t.table_name
GROUP BY t.table_name
"""

MONTH_LOAD_MULTIPLICITY_SQL = f"""
WITH {_SOURCES_CTE}
SELECT table_name, CAST(times AS INTEGER) AS times, count(*) AS row_count
FROM (
  SELECT table_name,
    CASE WHEN {_COVERED} AND kept THEN
      (CASE WHEN CAST(ts AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-03-03' THEN 1 ELSE 0 END) +
      (CASE WHEN CAST(ts AS DATE) + 1 BETWEEN DATE '2026-02-01' AND DATE '2026-03-03' THEN 1 ELSE 0 END)
    ELSE 0 END AS times
  FROM src
)
GROUP BY ALL
"""


def _string_columns(table: str) -> list[str]:
    depth, name, cols = 0, "", []
    for part in SOURCE_SCHEMAS[table].split(", "):
        name = part.split(" ")[0] if depth == 0 else name
        if depth == 0 and part.split(" ", 1)[1] == "string":
            cols.append(name)
        depth += part.count("<") - part.count(">")
    return cols


_EDGE_RE2 = r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{2028}\x{2029}]"

TEXT_QUALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS null_cells,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {clean_sql(c)} IS NULL) AS blanked_cells,
  count(*) FILTER (WHERE regexp_matches({c}, '{BREAK_RE2}')) AS multiline_cells,
  count(*) FILTER (WHERE {clean_sql(c)} IS NOT NULL
    AND lower(regexp_replace({c}, '^{_EDGE_RE2}+|{_EDGE_RE2}+$', '', 'g')) IN ('none', 'nan', 'nat')) AS lookalike_cells
FROM {t}"""
    for t in SOURCE_TABLES
    for c in _string_columns(t)
)

_PII = {
    "registrations": ("user_id", [("full_name", "id"), ("email", "id"), ("phone_number", "id"),
                                  ("id_number", "user_id"), ("birth_date", "id")], "updated_datetime", "AND id <> 7934"),
    "logins": ("user_id", [("ip_address", "login_id"), ("session_id", "login_id")], "update_date", ""),
    "otp_failures": ("user_id", [("destination", "id"), ("ip_address", "purpose")], "updated_date", ""),
    "accounts": ("user_id", [("account_number", "account_id"), ("holder_name", "account_id")], "updated_date", ""),
    "donations": ("account_id", [("donor_name", "trx_id")], "updated_date", ""),
    "agencies": ("agency_id", [("bank_account", "agency_id"), ("contact_email", "agency_name")], "updated_date", ""),
}


def _cleaned(table: str, col: str) -> str:
    return clean_sql(col) if col in _string_columns(table) else col


PII_LOSS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{v}' AS column_name, '{key}' AS key_column, '{aad}' AS aad_column,
  count(*) FILTER (WHERE {_cleaned(t, v)} IS NOT NULL AND ({key} IS NULL OR {_cleaned(t, aad)} IS NULL)) AS lost_rows,
  count(*) FILTER (WHERE {_cleaned(t, v)} IS NULL) AS null_values
FROM {t} WHERE {date_col} >= TIMESTAMP '2026-02-14' AND {date_col} < TIMESTAMP '2026-02-16' {extra}"""
    for t, (key, pairs, date_col, extra) in _PII.items()
    for v, aad in pairs
)

DICTIONARY_FINDINGS_SQL = """
WITH d AS (SELECT DISTINCT table_name, ordinal, column_name, data_type, pii, encrypted_key FROM column_dictionary),
seen AS (
  SELECT DISTINCT table_name, column_name, CASE
    WHEN column_name = 'logo_web' THEN 'STRING'
    WHEN column_name IN ('bni_trx_id_va', 'va_trx_id') THEN 'NUMERIC'
    WHEN data_type IN ('int8', 'int4', 'int2', 'bigserial') THEN 'INT64'
    WHEN data_type = 'bytea' THEN 'STRING'
    WHEN data_type IN ('varchar', 'text', 'bpchar', 'jsonb', 'json', 'uuid', 'UUID', '_text') THEN 'STRING'
    WHEN data_type IN ('float8', 'float4', 'numeric') THEN 'FLOAT64'
    WHEN data_type IN ('timestamptz', 'timestamp') THEN 'TIMESTAMP'
    ELSE upper(data_type) END AS lake_type
  FROM source_catalog WHERE column_name NOT IN ('log_data', 'call_to_action')
),
pii AS (SELECT *, first(encrypted_key ORDER BY ordinal) OVER (PARTITION BY table_name) AS first_key
        FROM d WHERE pii = 'TRUE'),
cfg AS (SELECT DISTINCT table_name, lower(trim(encryption)) = 'true' AS enc FROM ingest_config
        WHERE status IS NULL OR lower(trim(status)) <> 'off')
SELECT DISTINCT * FROM (
  SELECT table_name, 'pii_flag_not_exact' AS kind, column_name FROM d
   WHERE pii IS DISTINCT FROM 'TRUE' AND upper(regexp_replace(pii, '\\s', '', 'g')) = 'TRUE'
  UNION ALL
  SELECT table_name, 'key_ignored', column_name FROM pii
   WHERE encrypted_key IS NOT NULL AND encrypted_key IS DISTINCT FROM first_key
  UNION ALL
  SELECT c.table_name, 'not_in_dictionary', c.column_name FROM source_catalog c
   WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.table_name = c.table_name AND d.column_name = c.column_name)
  UNION ALL
  SELECT d.table_name, 'not_in_catalog', d.column_name FROM d
   WHERE d.column_name <> 'row_loaded_ts'
     AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.table_name = d.table_name AND s.column_name = d.column_name)
  UNION ALL
  SELECT d.table_name, 'type_differs', d.column_name FROM d JOIN seen s
    ON s.table_name = d.table_name AND s.column_name = d.column_name
   WHERE d.data_type IS DISTINCT FROM s.lake_type
  UNION ALL
  SELECT table_name, 'no_dictionary', NULL FROM cfg WHERE table_name NOT IN (SELECT table_name FROM d)
  UNION ALL
  SELECT table_name, 'flag_mismatch', NULL FROM cfg
   WHERE enc <> (table_name IN (SELECT table_name FROM d WHERE pii = 'TRUE'))
)
"""
