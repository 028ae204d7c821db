"""DuckDB reference queries for the plans in ``silver``."""

from assayline.plans.common_sql import (
    EARLIEST_CTE,
    TRANSACTION_COLUMNS,
    MISSING,
    SILVER,
    STREAMING_CTES,
    VERSION_ORDER,
    parse_iso_time,
    validation_ctes,
    total,
)

_CLEAN_COLUMNS = f"{TRANSACTION_COLUMNS}, event_ts_utc, event_date"
_VALUE_COLUMNS = "user_id, amount, currency, event_ts_utc"

BRONZE_TO_SILVER = (
    f"WITH {validation_ctes()}, {STREAMING_CTES} SELECT {_CLEAN_COLUMNS} FROM accepted"
)

# Exclude raw_payload because JSON serializers format numbers differently.
QUARANTINE_WITHOUT_PAYLOAD = f"""
WITH {validation_ctes()}
SELECT {TRANSACTION_COLUMNS}, event_ts_utc, validation_reason, event_date
FROM judged WHERE validation_reason IS NOT NULL
"""

_OUTCOME_CTES = f"""{validation_ctes()}, {STREAMING_CTES},
outcomes AS (
    SELECT batch_id, currency, amount, validation_reason AS outcome, 'QUARANTINE' AS fate
    FROM judged WHERE validation_reason IS NOT NULL
    UNION ALL
    SELECT batch_id, currency, amount, outcome, replace(outcome, 'ACCEPTED', 'SILVER')
    FROM (
        SELECT *, CASE
            WHEN late THEN 'LATE'
            WHEN row_number() OVER (
                PARTITION BY transaction_id, late ORDER BY batch_id, {VERSION_ORDER}
            ) = 1 THEN 'ACCEPTED'
            ELSE 'DUPLICATE'
        END AS outcome
        FROM timed
    )
)"""

SILVER_BATCH_METRICS = f"""
WITH {_OUTCOME_CTES} SELECT batch_id, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
"""

LAYER_RECONCILIATION = f"""
WITH {_OUTCOME_CTES}
SELECT batch_id, if(currency IN ('USD', 'ARS', 'EUR'), currency, 'OTHER') AS currency, fate,
       count(*) AS row_count, {total()} AS amount_sum
FROM outcomes GROUP BY 1, 2, 3
"""

SILVER_BOUNDED_DEDUP = f"""
WITH RECURSIVE {validation_ctes()}, {STREAMING_CTES},
candidates AS (
    SELECT * FROM timed WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY transaction_id, batch_id ORDER BY {VERSION_ORDER}) = 1
),
emitted AS (
    SELECT transaction_id, batch_id, event_ts_utc FROM accepted
    UNION ALL
    SELECT later.transaction_id, min(later.batch_id), arg_min(later.event_ts_utc, later.batch_id)
    FROM emitted JOIN candidates AS later
      ON later.transaction_id = emitted.transaction_id
     AND later.batch_id > emitted.batch_id
     AND later.cutoff_ts >= emitted.event_ts_utc + INTERVAL 2 HOUR
    GROUP BY later.transaction_id
)
SELECT batch_id, transaction_id, {_VALUE_COLUMNS}
FROM candidates SEMI JOIN emitted USING (transaction_id, batch_id)
"""

LATE_ROWS_CAPTURE = f"""
WITH {validation_ctes()}, {STREAMING_CTES}
SELECT batch_id, transaction_id, {_VALUE_COLUMNS}, cutoff_ts,
       bool_and(late) OVER (PARTITION BY transaction_id) AS id_lost
FROM timed QUALIFY late
"""

STREAM_HOURLY_VOLUME = f"""
WITH {validation_ctes()}, {STREAMING_CTES}
SELECT date_trunc('hour', event_ts_utc) AS hour_start, currency, count(*) AS tx_count,
       {total()} AS total_amount
FROM accepted
WHERE hour_start + INTERVAL 3 HOUR <= (SELECT max(event_ts_utc) FROM valid)
GROUP BY ALL
"""

SILVER_BACKFILL = (
    f"WITH {validation_ctes()}, {EARLIEST_CTE} SELECT {_CLEAN_COLUMNS} FROM earliest"
)

_BUENOS_AIRES_TIME = f"timezone('UTC', timezone('America/Argentina/Buenos_Aires', {parse_iso_time('timestamp')}))"

SILVER_REGIONAL_SETTINGS = f"""
WITH {validation_ctes(event_time=_BUENOS_AIRES_TIME, currencies="'ARS', 'USD', 'BRL'")}
SELECT {TRANSACTION_COLUMNS}, event_ts_utc, validation_reason,
       if(validation_reason IS NULL, event_date, {parse_iso_time("timestamp")}::DATE) AS event_date
FROM judged
"""

STRICT_VALIDATION = f"""
WITH {validation_ctes()}
SELECT transaction_id, {_VALUE_COLUMNS}, ingested_at,
       if(isfinite(amount), 'TIMESTAMP_IN_FUTURE', 'AMOUNT_NOT_FINITE') AS validation_reason
FROM valid WHERE NOT isfinite(amount) OR event_ts_utc > ingested_at + INTERVAL 2 HOUR
"""

SILVER_MERGE_BACKLOG = f"""
WITH {validation_ctes()}, {MISSING}, {SILVER}
SELECT {_CLEAN_COLUMNS}, false AS inserted FROM silver
UNION ALL
SELECT {_CLEAN_COLUMNS}, true FROM missing
"""

SILVER_UPSERT_CORRECTIONS = f"""
WITH {validation_ctes()}, {SILVER},
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, event_ts_utc DESC, user_id DESC, amount DESC, currency DESC
    ) = 1
)
SELECT latest.transaction_id,
       if(silver.transaction_id IS NULL, 'INSERT', 'UPDATE') AS change_type,
       latest.user_id, latest.amount, latest.currency, latest.event_ts_utc,
       silver.amount AS old_amount, silver.event_date AS old_event_date
FROM latest LEFT JOIN silver ON silver.transaction_id = latest.transaction_id
WHERE latest.user_id IS DISTINCT FROM silver.user_id
   OR latest.amount IS DISTINCT FROM silver.amount
   OR latest.currency IS DISTINCT FROM silver.currency
   OR latest.event_ts_utc IS DISTINCT FROM silver.event_ts_utc
"""

SILVER_REPAIR_PARTITIONS = f"""
WITH {SILVER}
SELECT transaction_id, event_ts_utc, event_date AS old_event_date, event_ts_utc::DATE AS event_date
FROM silver WHERE silver.event_date <> event_ts_utc::DATE
"""

_LENIENT_EVENT_TIME = rf"""coalesce({parse_iso_time("timestamp")}, CASE
    WHEN regexp_full_match(timestamp, '\d{{10}}') THEN make_timestamp(timestamp::BIGINT * 1000000)
    WHEN regexp_full_match(timestamp, '\d{{13}}') THEN make_timestamp(timestamp::BIGINT * 1000)
    WHEN regexp_full_match(timestamp, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d')
        THEN try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')
END)"""

QUARANTINE_REPROCESS = f"""
WITH waiting AS (SELECT *, NULL AS ingestion_date FROM quarantine_transactions),
{validation_ctes("waiting", _LENIENT_EVENT_TIME, "'USD', 'ARS', 'EUR', 'GBP', 'BRL'")}, {MISSING}
SELECT {_CLEAN_COLUMNS} FROM missing
"""
