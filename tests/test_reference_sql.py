"""Every job with reference SQL returns exactly what the SQL returns, on the standard and odd tables."""

import pytest

from nightlake.jobs import steps
from tests.oracle import assert_same, connect

CASES = [
    (steps.flatten_lines_donations, steps.FLATTENED_DONATION_MESSAGES_SQL),
    (steps.scrub_sentinels_logins, steps.SCRUBBED_LOGINS_SQL),
    (steps.clean_text_registrations, steps.CLEANED_REGISTRATIONS_SQL),
    (steps.incremental_window_logins, steps.NIGHTLY_LOGINS_WINDOW_SQL),
    (steps.incremental_window_registrations, steps.EVENING_RUN_REGISTRATIONS_SQL),
    (steps.since_filter_donations, steps.DONATIONS_SINCE_SQL),
    (steps.exclude_keys_registrations, steps.NIGHTLY_REGISTRATIONS_WITHOUT_BAD_IDS_SQL),
    (steps.stamp_load_time_devices, steps.STAMPED_DEVICES_SQL),
    (steps.window_count_all, steps.NIGHTLY_WINDOW_COUNTS_SQL),
    (steps.normalize_types_accounts, steps.ACCOUNTS_LAKE_TYPES_SQL),
    (steps.normalize_types_devices, steps.DEVICES_LAKE_TYPES_SQL),
    (steps.conform_registrations, steps.CONFORMED_REGISTRATIONS_SQL),
    (steps.align_to_target_accounts, steps.LEGACY_ALIGNED_ACCOUNTS_SQL),
    (steps.resolve_lake_schema, steps.LAKE_SCHEMAS_SQL),
    (steps.source_catalog_query, steps.CATALOG_LAKE_TYPES_SQL),
    (steps.source_scan_registrations, steps.REGISTRATIONS_AS_STORED_SQL),
    (steps.json_records_donations, steps.DONATIONS_ROUND_TRIP_SQL),
    (steps.preview_logins, steps.FIRST_TEN_LOGINS_SQL),
    (steps.check_unique_logins, steps.REPEATED_LOGIN_IDS_SQL),
    (steps.check_not_null_otp_user, steps.OTP_FAILURES_WITHOUT_USER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, data, job, sql):
    source_dir = request.getfixturevalue(data)
    assert_same(job(spark, source_dir), connect(source_dir), sql)
