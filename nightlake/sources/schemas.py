"""Declared schemas of the source tables, as the source databases define them.

Reading with a declared schema means a stored column of another type fails the read
instead of loading silently under a different type.  Source types map as: int2 smallint,
int4 int, int8/bigserial bigint, varchar/text/bpchar/uuid string, jsonb struct (as
stored), numeric decimal, bytea binary, _text array<string>, float4 float, bool boolean,
date date, timestamp timestamp_ntz (naive wall clock), timestamptz timestamp (instant).
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_SCHEMAS = {
    "registrations": (
        "id bigint, user_id bigint, full_name string, email string, phone_number string, "
        "id_number string, birth_date date, address string, referral_code string, channel string, "
        "status smallint, is_verified boolean, log_data string, created_datetime timestamp_ntz, "
        "updated_datetime timestamp_ntz"
    ),
    "logins": (
        "login_id bigint, user_id bigint, device_id bigint, ip_address string, login_status string, "
        "failure_reason string, user_agent string, geo struct<lat:double,lon:double,city:string>, "
        "session_id string, created_date timestamp, update_date timestamp_ntz"
    ),
    "devices": (
        "device_id bigint, user_id bigint, os_name string, os_version string, app_version string, "
        "device_model string, push_token string, fingerprint binary, permissions array<string>, "
        "is_rooted boolean, battery float, screen_dpi int, created_date timestamp_ntz, last_seen timestamp"
    ),
    "otp_failures": (
        "id bigint, user_id bigint, channel string, destination string, purpose string, "
        "attempt_count int, ip_address string, error_message string, created_date timestamp_ntz, "
        "updated_date timestamp_ntz"
    ),
    "accounts": (
        "account_id bigint, user_id bigint, account_number string, holder_name string, "
        "account_type string, balance decimal(20,2), va_trx_id decimal(20,0), currency string, "
        "status string, opened_date date, updated_date timestamp_ntz"
    ),
    "donations": (
        "trx_id bigint, account_id bigint, agency_id bigint, donor_name string, amount decimal(18,2), "
        "currency string, message string, is_anonymous boolean, status string, channel string, "
        "created_date timestamp, updated_date timestamp_ntz"
    ),
    "agencies": (
        "agency_id bigint, agency_name string, bank_account string, category string, "
        "contact_email string, is_active boolean, created_date timestamp_ntz, updated_date timestamp_ntz"
    ),
    "column_dictionary": (
        "table_name string, ordinal int, column_name string, data_type string, pii string, "
        "encrypted_key string, supported_key string, required string, description string"
    ),
    "source_catalog": "table_name string, column_name string, data_type string, description string",
    "ingest_config": (
        "db_name string, source_schema string, dataset string, table_name string, encryption string, "
        "date_col string, status string, schedule string"
    ),
}

# The seven operational tables a nightly load reads.
SOURCE_TABLES = ("registrations", "logins", "devices", "otp_failures", "accounts", "donations", "agencies")

# Tables whose rows carry a user key.
USER_KEYED_TABLES = ("registrations", "logins", "devices", "otp_failures", "accounts")


def declared_schema(table: str) -> T.StructType:
    return T._parse_datatype_string(SOURCE_SCHEMAS[table])
