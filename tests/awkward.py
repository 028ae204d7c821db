"""Generate a small export full of edge cases: ties, boundary values and invalid records.

All rows, IDs and malformed messages are synthetic. Values are sampled from short lists and
timestamps from a coarse grid, so that tied sums, tied timestamps and exact boundaries occur often.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from assayline.sources import export
from tests.helpers import at, transaction

# Spans a year boundary, with gaps of several days and of more than 30 days.
DAYS = [
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-08",
    "2024-02-12",
]

# The last two sort differently by code point than by UTF-16 code unit.
USERS = (
    ["1007"] * 8
    + [str(n) for n in range(12)]
    + ["007", "7\t", "É1", "é1", "～", "\U0001f600"]
)
ERASED_USER_IDS = [" 1007", "7", "7", "é1", "", None]
AMOUNTS = [50.0] * 8 + [
    0.1,
    0.2,
    0.3,
    0.004,
    1.005,
    19.99,
    500.0,
    2500.0,
    5000.0,
    3e6,
    1e12,
]
NON_FINITE_AMOUNTS = [math.nan, math.inf]
CURRENCIES = ["USD"] * 4 + ["EUR", "ARS"]
DELAYS = [timedelta(minutes=n) for n in (-15, 0, 0, 0, 0, 1, 30, 120, 1440, 4320)]

INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "10:00:00",
    "2024-02-30T00:00:00Z",
    "2024-04-01T25:00:00Z",
    "1711965600",
    "1711965600123",
    "01/04/2024 10:00:00",
    "31/02/2024 10:00:00",
]
MALFORMED_BODIES = [
    None,
    b"",
    b"  ",
    b"{}",
    b"{bad",
    b"17",
    b"null",
    b"\xff\xfe\x00",
    b'{"transaction_id": "caf\xe9"}',
    b'{"transaction_id": "cut", "amount": 5',
    b'{"transaction_id": "tail", "amount": "NaN"} x',
    b'{"transaction_id": "one"}{"transaction_id": "two"}',
    b"{'transaction_id': 'quotes'}",
    b'[{"transaction_id": "listed", "amount": "NaN"}]',
    b'"{\\"transaction_id\\": \\"quoted\\"}"',
]
EXTRA_FIELDS = [
    {},
    {},
    {"amount": "12.5"},
    {"amount": {"value": 3}},
    {"amount": True, "Currency": "USD"},
    {"timestamp": 1712277132000, "tags": []},
    {
        "channel": " web ",
        "merchant_id": 5_000_000_001,
        "device": {"os": "a}b", "build": 7},
    },
    {"channel": None, "merchant_id": "m-1", "device": "unknown"},
    {"merchant_id": 2**63, "device": {}},
    {"merchant_id": 1.5, "device": [{"os": "listed"}]},
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    silver_rows = _generate_silver_rows(rng)
    return {
        export.SILVER: silver_rows,
        export.BRONZE: _generate_bronze_rows(rng, silver_rows),
        export.QUARANTINE: _generate_quarantine_rows(rng, silver_rows),
        export.TOPIC: _generate_messages(rng),
        export.ERASURE_REQUESTS: [{"user_id": user_id} for user_id in ERASED_USER_IDS],
        export.GOLD_DAILY_STORED: _generate_gold_rows(silver_rows),
        export.OFFSET_COMMITS: _generate_offset_commits(),
        export.GOLD_PARTIALS: _generate_partial_aggregates(rng),
        export.CHARGEBACKS: _generate_chargebacks(rng, silver_rows),
        export.FX_RATES: _quotes(rng),
    }


def _random_boundary_timestamp(rng: Random) -> datetime:
    """Return a timestamp near midnight or noon, within one microsecond of a minute boundary."""
    return at(rng.choice(DAYS)) + timedelta(
        hours=rng.choice([0, 0, 1, 12, 23, 23]),
        minutes=rng.choice([0, 0, 1, 9, 10, 30, 59, 59]),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )


def _generate_silver_rows(rng: Random) -> list[dict]:
    ids = [f"s{n}" for n in range(700)] + ["S1", "s1\t", "\ns2", "É", "é"]
    rows = []
    for transaction_id in ids:
        event_ts = _random_boundary_timestamp(rng)
        ingested_at = event_ts + rng.choice(DELAYS)
        partition_ts = event_ts - timedelta(hours=3 if rng.random() < 0.05 else 0)
        rows.append(
            transaction(
                transaction_id,
                event_ts.isoformat(),
                user_id=rng.choice(USERS),
                amount=rng.choice(AMOUNTS + NON_FINITE_AMOUNTS + [-2500.0]),
                currency=rng.choice(CURRENCIES),
                event_date=partition_ts.date(),
                batch_id=int(ingested_at.timestamp()) // 43_200,
                ingested_at=ingested_at,
            )
        )
    nan_only_row = transaction(
        "lonely", currency="GBP", amount=math.nan, batch_id=rows[0]["batch_id"]
    )
    return [*rows, nan_only_row]


def _generate_raw_fields(rng: Random, ids: list[str], base_ts: datetime) -> dict:
    """Generate the five raw transaction fields, with mixed formats and some invalid values."""

    def sample_value(typical_values: list, bad_values: list) -> object:
        return rng.choice(bad_values if rng.random() < 0.08 else typical_values)

    event_ts = base_ts + timedelta(
        hours=rng.choice([-30, -6, -5, -4, -3, -2, -1, -1, 0, 0])
    )
    timestamp_variants = [
        event_ts.strftime("%Y-%m-%dT%H:%M:%SZ"),
        event_ts.strftime("%Y-%m-%d %H:%M:%S.000"),
        (event_ts - timedelta(hours=3)).strftime("%Y-%m-%dT%H:%M:%S-03:00"),
    ]
    transaction_id = rng.choice(ids)
    rare_user_ids = [f"{transaction_id}-{n}" for n in range(50)]
    return {
        "transaction_id": sample_value(
            [transaction_id, f" {transaction_id} "], [None, "", " ", "\t"]
        ),
        "user_id": sample_value(USERS + [" 3 "] + rare_user_ids, [None, " "]),
        "amount": sample_value(
            AMOUNTS + NON_FINITE_AMOUNTS, [None, 0.0, -0.0, -1.005, -math.inf]
        ),
        "currency": sample_value(
            CURRENCIES + [" usd "], [None, "", "GBP", " brl", "USD\t", "ＵSD"]
        ),
        "timestamp": sample_value(
            timestamp_variants, INVALID_TIMESTAMPS + ["2024", "2024-04", "1970-01-01"]
        ),
    }


def _generate_bronze_rows(rng: Random, silver_rows: list[dict]) -> list[dict]:
    ids = (
        ["retry"] * 60
        + [f"b{n}" for n in range(150)]
        + ["B1"]
        + [f"s{n}" for n in range(20)]
    )
    rows = []
    for batch_id in (3, 4, 7, 9, 10, 11):
        batch_ts = at("2024-04-01 09:00") + timedelta(hours=2 * batch_id)
        for _ in range(70):
            ingested_at = batch_ts - timedelta(hours=rng.choice([0, 0, 0, 2, 3]))
            arrival_fields = dict(
                batch_id=batch_id,
                ingested_at=ingested_at,
                ingestion_date=ingested_at.date(),
            )
            rows.append(_generate_raw_fields(rng, ids, batch_ts) | arrival_fields)
    invalid_batch_rows = [
        rows[0] | {"amount": None, "batch_id": batch_id} for batch_id in (2, 8)
    ]
    replayed_rows = [row | arrival_fields for row in silver_rows[20:60]]
    return rows + invalid_batch_rows + replayed_rows + rng.sample(rows, 30)


def _generate_quarantine_rows(rng: Random, silver_rows: list[dict]) -> list[dict]:
    retry_delays = [timedelta(hours=n) for n in (-1, 0, 1, 23, 24)] + [
        timedelta(days=1, microseconds=1)
    ]
    rows = []
    for _ in range(200):
        accepted_row = rng.choice(silver_rows[:40])
        ids = [accepted_row["transaction_id"], f"q{rng.randrange(30)}"]
        fields = _generate_raw_fields(rng, ids, at("2024-01-01 12:00"))
        fields |= rng.choice(
            [{"currency": "GBP"}, {"timestamp": rng.choice(INVALID_TIMESTAMPS)}]
        )
        arrival_fields = {
            "batch_id": 1,
            "ingested_at": accepted_row["ingested_at"] - rng.choice(retry_delays),
        }
        reason = rng.choice(
            ["CURRENCY_INVALID"] * 9 + ["TIMESTAMP_INVALID"] * 9 + ["other"]
        )
        rows.append(
            fields
            | arrival_fields
            | {"validation_reason": reason, "raw_payload": repr(fields)}
        )
    return rows + rng.sample(rows, 20)


def _generate_messages(rng: Random) -> list[dict]:
    ids = [f"m{n}" for n in range(120)]
    # The first partition crosses from one block of 100,000 offsets into the next.
    offsets = {0: 99_990, 1: 50, 2: 5_000_000_000, 3: 0}
    rows = []
    for broker_time in ("2024-04-05 23:00", "2024-04-06 01:00", "2024-04-07 00:00"):
        bodies = list(MALFORMED_BODIES)
        for _ in range(80):
            fields = _generate_raw_fields(rng, ids, at(broker_time))
            if fields["amount"] is not None and not math.isfinite(fields["amount"]):
                fields["amount"] = json.dumps(fields["amount"])
            if fields["user_id"] == "1007":
                fields["user_id"] = 1007
            payload = json.dumps(
                fields | rng.choice(EXTRA_FIELDS), indent=rng.choice([None, 1])
            )
            bodies.append(f"{payload}{rng.choice(['', '', ' '])}".encode())
        for body in bodies:
            partition = rng.choice([0, 0, 1, 2, 3])
            offsets[partition] += rng.choice([1] * 20 + [2, 300_000])
            position = {"partition_id": partition, "msg_offset": offsets[partition]}
            rows.append(position | {"broker_ts": at(broker_time), "body": body})
    return rows


def _generate_offset_commits() -> list[dict]:
    commits = [
        (0, 900_000, "01:00"),
        (0, 100_005, "02:00"),
        (0, 100_005, "02:00"),
        (1, 10, "01:00"),
        (2, 5_000_000_003, "01:00"),
        (2, 5_000_000_009, "01:00"),
        (9, 1, "01:00"),
    ]
    return [
        {"partition_id": partition, "next_offset": offset, "committed_at": at(time)}
        for partition, offset, time in commits
    ]


def _generate_partial_aggregates(rng: Random) -> list[dict]:
    rows = []
    for _ in range(60):
        total = rng.choice([0.1, 1.005, 7.0] + NON_FINITE_AMOUNTS)
        count = rng.choice([1, 3])
        group_key = dict(
            event_date=at(rng.choice(DAYS)).date(), currency=rng.choice(CURRENCIES)
        )
        metrics = {
            "total_amount": total,
            "tx_count": count,
            "avg_amount": total / count,
        }
        rows.append(group_key | metrics | {"unique_users": count})
    return rows


def _generate_gold_rows(silver_rows: list[dict]) -> list[dict]:
    """Generate one shard per transaction, with a missing date, a duplicate and an unmatched row."""
    rows = [
        row | {"shard_id": shard_id, "tx_count": 1, "total_amount": row["amount"]}
        for shard_id, row in enumerate(silver_rows)
        if row["event_date"] != at(DAYS[0]).date()
    ]
    return [*rows, rows[0], rows[0] | {"currency": "BRL"}]


def _generate_chargebacks(rng: Random, silver_rows: list[dict]) -> list[dict]:
    ids = [row["transaction_id"] for row in silver_rows[:60]] + [
        None,
        "unknown",
        " s70",
    ] * 3
    rows = [
        {
            "chargeback_id": n,
            "transaction_id": rng.choice(ids),
            "reported_at": _random_boundary_timestamp(rng),
        }
        for n in range(80)
    ]
    return rows + rows[:5]


def _quotes(rng: Random) -> list[dict]:
    rates = [1.1, 1.2, 0.001, 0.002, None, 0.0, -1.0] + NON_FINITE_AMOUNTS
    quotes = [
        {
            "currency": rng.choice(["EUR", "EUR", "ARS", "USD", "eur"]),
            "quoted_at": _random_boundary_timestamp(rng),
            "usd_rate": rng.choice(rates),
        }
        for _ in range(400)
    ]
    return [
        quote for quote in quotes if at(DAYS[1]) <= quote["quoted_at"] < at(DAYS[-1])
    ]
