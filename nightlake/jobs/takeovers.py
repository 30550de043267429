"""Signs of account takeovers: what failed before a login succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightlake.jobs.common import Workspace

FAILED_STATUSES = ("FAILED", "LOCKED")


def failed_attempts_before_login(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every successful login: failed logins and one-time passwords since the user's last success."""
    ws = Workspace(spark, source_dir)
    return attempts_before_success(ws.table("logins"), ws.table("otp_failures"))


def attempts_before_success(logins: DataFrame, otp_failures: DataFrame) -> DataFrame:
    """One row per successful login of a known user, with the failures that led up to it.

    Failures count after the user's previous success, up to and including the login's own instant;
    without a previous success, all earlier ones do.  Rows that repeat a ``login_id`` count once.
    ``otp_failures.created_date`` is local time, seven hours ahead of UTC.

    One user may own a large share of all rows, so running counts are taken per user and day, and
    only one total per day is added up over a user's whole history.
    """
    status = F.upper("login_status")
    attempts = (
        logins.where("user_id IS NOT NULL")
        .select("login_id", "user_id", F.col("created_date").alias("at"), (status == "SUCCESS").alias("succeeded"), status.isin(*FAILED_STATUSES).alias("failed"))
        .where("succeeded OR failed")
        .dropDuplicates(["login_id"])
    )
    otps = otp_failures.where("user_id IS NOT NULL").select(
        "user_id",
        (F.col("created_date").cast("timestamp") - F.expr("INTERVAL 7 HOURS")).alias("at"),
        F.lit(False).alias("succeeded"),
        F.lit(0).alias("login"),
        F.lit(1).alias("otp"),
    )
    events = attempts.select("user_id", "at", "succeeded", F.col("failed").cast("int").alias("login"), F.lit(0).alias("otp")).unionByName(otps)
    instants = (
        events.groupBy("user_id", "at")
        .agg(F.max("succeeded").alias("succeeded"), F.sum("login").alias("logins"), F.sum("otp").alias("otps"))
        .withColumn("day", F.to_date("at"))
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    running = instants.select("user_id", "day", "at", "succeeded", F.sum("logins").over(in_day).alias("logins"), F.sum("otps").over(in_day).alias("otps"))
    # Of a day's successes the last one has the highest counts, and it is what later days start from.
    success = F.when(F.col("succeeded"), F.struct("at", "logins", "otps"))
    days = running.groupBy("user_id", "day").agg(F.max("logins").alias("day_logins"), F.max("otps").alias("day_otps"), F.max(success).alias("last"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "user_id",
        "day",
        "last",
        F.coalesce(F.sum("day_logins").over(earlier), F.lit(0)).alias("logins_before"),
        F.coalesce(F.sum("day_otps").over(earlier), F.lit(0)).alias("otps_before"),
    )
    total = F.when(
        F.col("last").isNotNull(),
        F.struct(F.col("last.at").alias("at"), (F.col("last.logins") + F.col("logins_before")).alias("logins"), (F.col("last.otps") + F.col("otps_before")).alias("otps")),
    )
    before = before.select("user_id", "day", "logins_before", "otps_before", F.max(total).over(earlier).alias("earlier"))
    successes = running.where("succeeded").join(before, ["user_id", "day"]).select(
        "user_id",
        "day",
        "at",
        "earlier",
        (F.col("logins") + F.col("logins_before")).alias("logins"),
        (F.col("otps") + F.col("otps_before")).alias("otps"),
    )
    previous = F.coalesce(F.lag(F.struct("at", "logins", "otps")).over(in_day), "earlier")
    figures = successes.withColumn("previous", previous).select(
        "user_id",
        "at",
        F.col("previous.at").alias("previous_success"),
        (F.col("logins") - F.coalesce("previous.logins", F.lit(0))).alias("failed_logins"),
        (F.col("otps") - F.coalesce("previous.otps", F.lit(0))).alias("failed_otps"),
    )
    return (
        attempts.where("succeeded")
        .select("login_id", "user_id", "at")
        .join(figures, ["user_id", "at"])
        .select("login_id", "user_id", F.col("at").alias("logged_in_at"), "previous_success", "failed_logins", "failed_otps")
    )


FAILURES_BEFORE_LOGIN_SQL = """
WITH attempts AS (
    SELECT DISTINCT ON (login_id) login_id, user_id, upper(login_status) AS status, created_date AS moment
    FROM logins WHERE user_id IS NOT NULL
), successes AS (
    SELECT * FROM attempts WHERE status = 'SUCCESS'
), spans AS (
    SELECT s.login_id, s.user_id, s.moment, max(p.moment) AS previous
    FROM successes s LEFT JOIN successes p ON p.user_id = s.user_id AND p.moment < s.moment
    GROUP BY ALL
), failures AS (
    SELECT user_id, moment, 1 AS login, 0 AS otp FROM attempts WHERE status IN ('FAILED', 'LOCKED')
    UNION ALL
    SELECT user_id, created_date AT TIME ZONE 'Asia/Jakarta', 0, 1 FROM otp_failures
)
SELECT s.login_id, s.user_id, s.moment AS logged_in_at, s.previous AS previous_success,
       coalesce(sum(f.login), 0)::BIGINT AS failed_logins, coalesce(sum(f.otp), 0)::BIGINT AS failed_otps
FROM spans s LEFT JOIN failures f
  ON f.user_id = s.user_id AND f.moment <= s.moment AND (s.previous IS NULL OR f.moment > s.previous)
GROUP BY ALL
"""
