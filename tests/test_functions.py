import math
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from assayline.functions.columns import ceil_div, floor_div
from assayline.functions.money import cents, is_finite, sum_cents, to_amount
from assayline.functions.times import parse_iso_time, parse_legacy_time, time_slot
from assayline.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from tests.helpers import at, create_df, parse_naive_utc, collect_rows


def evaluate(spark, data_type, column_fn, inputs):
    """Apply a column function to each input and return the results in input order."""
    rows = [{"position": position, "x": x} for position, x in enumerate(inputs)]
    result_df = create_df(spark, schema(position=INT, x=data_type), rows).withColumn(
        "x", column_fn("x")
    )
    return [value for _, value in collect_rows(result_df)]


def test_cents_rounds_decimal_representation_half_up(spark):
    cases = {
        19.99: 1999,
        1.005: 101,
        -1.005: -101,
        0.004: 0,
        0.125: 13,
        1e20: Decimal(10**22),
    }
    assert evaluate(spark, DOUBLE, lambda x: cents(x)["exact"], cases) == list(
        cases.values()
    )


def test_only_finite_amounts_convert_to_cents(spark):
    amounts = [math.nan, math.inf, -math.inf, 1e300, None]
    round_tripped = evaluate(spark, DOUBLE, lambda x: to_amount(cents(x)), amounts)
    assert round_tripped == [None, None, None, 1e300, None]
    assert evaluate(spark, DOUBLE, is_finite, amounts) == [
        False,
        False,
        False,
        True,
        None,
    ]


def test_sums_are_exact(spark):
    amounts_df = create_df(
        spark, schema(x=DOUBLE), [{"x": x} for x in (0.1, 1e15, 0.2, -1e15, math.nan)]
    )
    nan_only_sum = sum_cents("x", where=F.isnan("x"))
    assert collect_rows(
        amounts_df.agg(to_amount(sum_cents("x")), to_amount(nan_only_sum))
    ) == [(0.3, 0.0)]


def test_parses_iso_timestamps(spark):
    cases = {
        "2024": "2024-01-01",
        "2024-02": "2024-02-01",
        "2024-02-29": "2024-02-29",
        "2024-01-01 10:00:00": "10:00",
        "2024-01-01T10:00:00.1234567Z": "10:00:00.123456",
        "2024-01-01T23:30:00-03:00": "2024-01-02 02:30",
    }
    assert evaluate(spark, STRING, parse_iso_time, cases) == [
        parse_naive_utc(t) for t in cases.values()
    ]


def test_invalid_iso_timestamps_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        "nope",
        "10:00:00",
        "170410",
        "1704103200",
        "2023-02-29",
        "2024-01-01T24:00:00Z",
        "2024-01-01T10:00:00Z\n",
        "01/01/2024 10:00:00",
    ]
    assert evaluate(spark, STRING, parse_iso_time, invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_parses_legacy_timestamps(spark):
    cases = {
        "1704103200": parse_naive_utc("10:00"),
        "1704103200250": parse_naive_utc("10:00:00.25"),
        "02/01/2024 10:00:00": parse_naive_utc("2024-01-02 10:00"),
        "31/02/2024 10:00:00": None,
        "17041032000": None,
        "-170410320": None,
    }
    assert evaluate(spark, STRING, parse_legacy_time, cases) == list(cases.values())


def test_integer_division_is_exact_for_negative_and_large_numbers(spark):
    numbers = [-11, -10, -1, 0, 1, 10, 2**62 + 1]
    assert evaluate(spark, LONG, lambda x: floor_div(x, 10), numbers) == [
        n // 10 for n in numbers
    ]
    assert evaluate(spark, LONG, lambda x: ceil_div(x, 10), numbers) == [
        -(-n // 10) for n in numbers
    ]


def test_time_slot_handles_pre_epoch_timestamps(spark):
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("1970-01-01"),
        at("1970-01-01 01:00"),
    ]
    hours = evaluate(
        spark, TIMESTAMP, lambda x: time_slot(x, timedelta(hours=1)), timestamps
    )
    assert hours == [-1, 0, 1]
