"""Tests for message decoding and encoding. The malformed payloads are synthetic."""

import json
import math

from pyspark.sql import functions as F

from assayline.operators.messages import (
    decode_leniently,
    decode_messages,
    encode_messages,
)
from assayline.plans.ingest import lenient_message_decode, silver_replay_to_topic
from assayline.reports.topic import field_usage
from assayline.schemas import MESSAGES, TRANSACTION, TRANSACTION_WITH_ORIGIN
from assayline.sources.export import SILVER, TOPIC, read_table
from tests.helpers import (
    assert_same_rows,
    create_df,
    make_message,
    parse_naive_utc,
    collect_rows,
    transaction,
    collect_values,
)


def topic(spark, bodies):
    return create_df(
        spark,
        MESSAGES,
        [make_message(offset, body) for offset, body in enumerate(bodies)],
    )


def decode(spark, bodies, *columns, fields=TRANSACTION):
    decoded_df = decode_messages(topic(spark, bodies), fields)
    return [row[1:] for row in collect_rows(decoded_df, "msg_offset", *columns)]


def test_decodes_fields_without_normalization(spark):
    body = b"""{"transaction_id": " t1 ", "user_id": 1234, "amount": 12, "Currency": "EUR",
                "timestamp": "2024-01-01T23:30:00-03:00", "note": {"amount": 1}}"""
    event_ts = parse_naive_utc("2024-01-02 02:30")
    assert decode(spark, [body], *TRANSACTION.names, "event_ts", "event_date") == [
        (
            " t1 ",
            "1234",
            12.0,
            None,
            "2024-01-01T23:30:00-03:00",
            event_ts,
            event_ts.date(),
        )
    ]


def test_amount_type_mismatch_does_not_affect_other_fields(spark):
    amounts = {
        "1e2": 100.0,
        '"NaN"': math.nan,
        '"Infinity"': math.inf,
        '"-Infinity"': -math.inf,
        '"+Infinity"': None,
        '"nan"': None,
        '"12.5"': None,
        "true": None,
        '["NaN"]': None,
        '{"value": 1}': None,
    }
    bodies = [
        f'{{"amount": {text}, "user_id": {n}}}'.encode()
        for n, text in enumerate(amounts)
    ]
    assert_same_rows(
        decode(spark, bodies, "user_id", "amount"),
        [(str(n), amount) for n, amount in enumerate(amounts.values())],
    )


def test_decodes_to_nulls_unless_body_is_single_json_object(spark):
    valid_body = b'{"transaction_id": "t", "amount": "NaN"}'
    bodies = [
        None,
        b"",
        valid_body[:-1],
        valid_body + b" x",
        valid_body + valid_body,
        valid_body + b"," + valid_body,
        valid_body + b"]",
        b"[" + valid_body + b"]",
        valid_body.replace(b'"', b"'"),
        valid_body.replace(b'"NaN"', b"NaN"),
        valid_body.replace(b'"t"', b'"\xff"'),
        json.dumps(valid_body.decode()).encode(),
    ]
    assert decode(spark, bodies, *TRANSACTION.names, "event_date") == [
        (None,) * 6
    ] * len(bodies)


def test_extended_schema_flattens_device_struct(spark):
    bodies = [
        b'{"channel": "app", "merchant_id": 5000000001, "device": {"os": "a}b"}}',
        b'{"merchant_id": "m-1", "device": "unknown", "channel": "web"}',
    ]
    columns = ("channel", "merchant_id", "device_os")
    assert decode(spark, bodies, *columns, fields=TRANSACTION_WITH_ORIGIN) == [
        ("app", 5_000_000_001, "a}b"),
        ("web", None, None),
    ]


def test_lenient_decoding_classifies_body_types(spark):
    long_number = "0." + "123456789" * 6
    cases = {
        None: ("NO_BODY", None, None, None),
        b"\xff\x00a": ("NOT_UTF8", None, "FF0061", 3),
        b"": ("MALFORMED", None, "", 0),
        b" 1 2": ("MALFORMED", None, " 1 2", 4),
        b"1,2": ("MALFORMED", None, "1,2", 3),
        b"[1,]": ("MALFORMED", None, "[1,]", 4),
        b"NaN": ("MALFORMED", None, "NaN", 3),
        '\n{"é":1} '.encode(): ("OBJECT", '{"é":1}', None, 10),
        b"[]": ("ARRAY", "[]", None, 2),
        b"null": ("SCALAR", "null", None, 4),
        b'"{}"': ("SCALAR", '"{}"', None, 4),
        long_number.encode(): ("SCALAR", long_number, None, 56),
    }
    decoded = collect_rows(decode_leniently(topic(spark, cases)))
    assert [row[2:] for row in decoded] == list(cases.values())


def test_lenient_decoding_matches_python_json_parser(spark, sample_dir):
    def parse_body(body):
        if body is None:
            return "NO_BODY", None
        try:
            value = json.loads(body.decode())
        except UnicodeDecodeError:
            return "NOT_UTF8", body.hex().upper()
        except ValueError:
            return "MALFORMED", body.decode()
        return {dict: "OBJECT", list: "ARRAY"}.get(type(value), "SCALAR"), value

    messages = collect_rows(
        read_table(spark, sample_dir, TOPIC), "partition_id", "msg_offset", "body"
    )
    decoded = collect_rows(lenient_message_decode(spark, sample_dir))
    assert [
        (body_type, json.loads(parsed) if parsed else raw)
        for _, _, body_type, parsed, raw, _ in decoded
    ] == [parse_body(body) for _, _, body in messages]


def test_field_usage_counts_duplicate_key_once_using_last_value(spark):
    usage_df = field_usage(topic(spark, [b'{"a": 1, "a": "x"}', b"{}", b"[]"]))
    columns = ("field_name", "json_type", "message_count", "message_share")
    assert collect_rows(usage_df, *columns) == [("a", "string", 1, 0.5)]


def test_encodes_user_ids_as_numbers_only_when_lossless(spark):
    expected_ids = {"1007": 1007, "9" * 18: 10**18 - 1} | {
        text: text for text in ("9" * 19, "007", "0", "12\n", "١٢")
    }
    transactions_df = create_df(
        spark, TRANSACTION, [transaction(user, user_id=user) for user in expected_ids]
    )
    bodies = [
        json.loads(body)
        for body in collect_values(encode_messages(transactions_df), "body")
    ]
    assert {body["transaction_id"]: body["user_id"] for body in bodies} == expected_ids
    assert all(list(body) == TRANSACTION.names for body in bodies)


def test_silver_replay_round_trip_preserves_values(spark, awkward_dir):
    replayed_df = silver_replay_to_topic(spark, awkward_dir)
    original = collect_rows(read_table(spark, awkward_dir, SILVER), *TRANSACTION.names)
    assert repr(collect_rows(replayed_df.drop("body"))) == repr(original)
    assert replayed_df.filter(F.col("body").contains("\n")).isEmpty()


def test_malformed_nested_object_invalidates_entire_body(spark):
    body = b'{"transaction_id": "t1", "amount": 1, "device":{"os":}'
    assert decode(spark, [body], "transaction_id", fields=TRANSACTION_WITH_ORIGIN) == [
        (None,)
    ]
