import json
import math

from assayline.operators.validation import (
    validate_transactions,
    filter_valid,
    filter_rejected,
)
from assayline.plans.silver import bronze_to_quarantine
from assayline.plans.silver_sql import QUARANTINE_WITHOUT_PAYLOAD
from assayline.schemas import TRANSACTION
from assayline.settings import ValidationRules
from assayline.sources.export import BRONZE, SCHEMAS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    parse_naive_utc,
    collect_rows,
    transaction,
    collect_values,
)


def bronze(spark, *row_overrides):
    """Create a bronze DataFrame by applying each override dict to a valid row, indexed by ``batch_id``."""
    rows = [
        transaction("t", batch_id=n) | overrides
        for n, overrides in enumerate(row_overrides)
    ]
    return create_df(spark, SCHEMAS[BRONZE], rows)


def assert_reasons(spark, cases, rules=ValidationRules()):
    validated_df = validate_transactions(
        bronze(spark, *[overrides for overrides, _ in cases]), rules
    )
    assert collect_rows(validated_df, "batch_id", "validation_reason") == [
        (n, reason) for n, (_, reason) in enumerate(cases)
    ]


def test_each_rule_sets_its_validation_reason(spark):
    cases = [
        ({}, None),
        ({"transaction_id": None}, "MISSING_TRANSACTION_ID"),
        ({"transaction_id": "  "}, "MISSING_TRANSACTION_ID"),
        ({"transaction_id": "\t"}, None),
        ({"user_id": ""}, "MISSING_USER_ID"),
        ({"amount": None}, "AMOUNT_NULL"),
        ({"amount": 0.0}, "AMOUNT_NON_POSITIVE"),
        ({"amount": -math.inf}, "AMOUNT_NON_POSITIVE"),
        ({"amount": math.nan}, None),
        ({"amount": math.inf}, None),
        ({"currency": " eur "}, None),
        ({"currency": None}, "CURRENCY_INVALID"),
        ({"currency": "GBP"}, "CURRENCY_INVALID"),
        ({"timestamp": "2024-02-30T00:00:00Z"}, "TIMESTAMP_INVALID"),
    ]
    assert_reasons(spark, cases)


def test_first_failed_rule_determines_validation_reason(spark):
    cases = [
        (dict.fromkeys(TRANSACTION.names), "MISSING_TRANSACTION_ID"),
        ({"user_id": " ", "amount": None}, "MISSING_USER_ID"),
        ({"amount": -1.0, "currency": "GBP"}, "AMOUNT_NON_POSITIVE"),
        ({"currency": "", "timestamp": None}, "CURRENCY_INVALID"),
    ]
    assert_reasons(spark, cases)


def test_strict_rules_are_applied_after_standard_rules(spark):
    cases = [
        ({"ingested_at": at("08:00")}, None),
        ({"ingested_at": at("07:59:59.999999")}, "TIMESTAMP_IN_FUTURE"),
        ({"amount": math.nan, "timestamp": "2042"}, "AMOUNT_NOT_FINITE"),
        ({"amount": math.inf, "currency": "GBP"}, "CURRENCY_INVALID"),
    ]
    assert_reasons(spark, cases, ValidationRules(strict=True))


def test_event_date_of_rejected_rows_ignores_source_timezone(spark):
    evening_overrides = {"timestamp": "2024-01-01T22:00:00Z"}
    rules = ValidationRules(source_timezone="America/Argentina/Buenos_Aires")
    validated_df = validate_transactions(
        bronze(spark, evening_overrides, evening_overrides | {"amount": None}), rules
    )

    expected_ts_utc = parse_naive_utc("2024-01-02 01:00")
    columns = ("event_ts_utc", "event_date")
    assert collect_rows(filter_valid(validated_df), *columns) == [
        (expected_ts_utc, expected_ts_utc.date())
    ]
    assert collect_rows(filter_rejected(validated_df), *columns) == [
        (expected_ts_utc, at("22:00").date())
    ]


def test_raw_payload_omits_nulls_and_non_transaction_columns(spark):
    null_fields = dict.fromkeys(TRANSACTION.names)
    quarantine_df = filter_rejected(
        validate_transactions(
            bronze(spark, null_fields, null_fields | {"currency": " usd"})
        )
    )
    assert collect_values(quarantine_df, "raw_payload") == ['{"currency":"USD"}', "{}"]


def test_quarantine_stream_writes_every_rejected_row_with_its_payload(spark, each_dir):
    quarantine_df = bronze_to_quarantine(spark, each_dir)
    assert_matches_sql(
        quarantine_df.drop("raw_payload"), each_dir, QUARANTINE_WITHOUT_PAYLOAD
    )

    for *fields, payload in collect_rows(
        quarantine_df, *TRANSACTION.names, "raw_payload"
    ):
        parsed_payload = json.loads(payload)
        if "amount" in parsed_payload:
            parsed_payload["amount"] = float(parsed_payload["amount"])
        assert_same_rows(
            [[parsed_payload.get(name) for name in TRANSACTION.names]], [fields]
        )
