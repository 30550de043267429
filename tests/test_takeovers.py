import datetime as dt

import pytest

from nightlake.jobs import takeovers
from tests.oracle import assert_same, connect


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_failures_before_logins_match_reference_sql(spark, request, data):
    source_dir = request.getfixturevalue(data)
    assert_same(takeovers.failed_attempts_before_login(spark, source_dir), connect(source_dir), takeovers.FAILURES_BEFORE_LOGIN_SQL)


def test_failures_count_once_and_up_to_the_login(spark):
    # Logins and one-time passwords made up for this test: minutes after 23:50 UTC, so that some cross midnight.
    start = dt.datetime(2026, 2, 1, 23, 50, tzinfo=dt.timezone.utc)
    tries = [(1, 7, "failed", 0), (1, 7, "failed", 0), (2, 7, "SUCCESS", 5), (3, 7, "LOCKED", 5), (4, 7, "FAILED", 8), (5, 7, None, 9)]
    tries += [(6, 7, "Success", 30), (7, 7, "success", 30), (8, 7, "FAILED", 31), (9, None, "SUCCESS", 3), (10, 8, "SUCCESS", 3)]
    logins = spark.createDataFrame(
        [(i, user, status, start + dt.timedelta(minutes=m)) for i, user, status, m in tries],
        "login_id long, user_id long, login_status string, created_date timestamp",
    )
    local = start.replace(tzinfo=None) + dt.timedelta(hours=7)
    otps = spark.createDataFrame(
        [(7, local + dt.timedelta(minutes=m)) for m in (5, 6, 20, 30, 32)] + [(None, local)], "user_id long, created_date timestamp_ntz"
    )
    found = takeovers.attempts_before_success(logins, otps)
    got = {r.login_id: (r.previous_success is not None, r.failed_logins, r.failed_otps) for r in found.collect()}
    assert got == {2: (False, 2, 1), 6: (True, 1, 3), 7: (True, 1, 3), 10: (False, 0, 0)}
    assert takeovers.attempts_before_success(logins.limit(0), otps.limit(0)).count() == 0
