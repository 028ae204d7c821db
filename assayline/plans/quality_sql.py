"""DuckDB reference queries for the plans in ``quality``."""

from assayline.plans.common_sql import (
    MESSAGES_CTE,
    SILVER,
    STREAMING_CTES,
    validation_ctes,
    to_utc,
)

BRONZE_COLUMN_PROFILE = """
WITH counts AS (
    SELECT ingestion_date, column_name, value, count(*) AS n
    FROM (
        SELECT ingestion_date, transaction_id, user_id, (amount + 0)::VARCHAR AS amount, currency,
               timestamp
        FROM bronze_transactions
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (transaction_id, user_id, amount, currency, timestamp)
    )
    GROUP BY ALL
)
SELECT ingestion_date, column_name, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blank_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_value_rows,
       (max(length(value)) FILTER (WHERE column_name <> 'amount'))::INTEGER AS max_length
FROM counts GROUP BY ALL
"""

RULE_FAILURE_OVERLAP = f"""
WITH {validation_ctes()},
counts AS (
    SELECT ingestion_date, coalesce(nullif(concat_ws(',',
        if(coalesce(transaction_id, '') = '', 'MISSING_TRANSACTION_ID', NULL),
        if(coalesce(user_id, '') = '', 'MISSING_USER_ID', NULL),
        if(amount IS NULL, 'AMOUNT_NULL', NULL),
        if(amount <= 0, 'AMOUNT_NON_POSITIVE', NULL),
        if(currency IN ('USD', 'ARS', 'EUR'), NULL, 'CURRENCY_INVALID'),
        if(event_ts_utc IS NULL, 'TIMESTAMP_INVALID', NULL)
    ), ''), 'NONE') AS failed_rules, count(*) AS row_count
    FROM cleaned GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY ingestion_date) AS row_share FROM counts
"""

DUPLICATE_CONFLICTS = f"""
WITH {validation_ctes()}
SELECT transaction_id, count(*) AS copy_count,
       count(DISTINCT (user_id, amount, currency, event_ts_utc)) AS version_count,
       count(DISTINCT user_id) > 1 AS user_differs, count(DISTINCT amount) > 1 AS amount_differs,
       count(DISTINCT currency) > 1 AS currency_differs,
       count(DISTINCT event_ts_utc) > 1 AS time_differs,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM valid GROUP BY ALL HAVING version_count > 1
"""

SILVER_INTEGRITY_AUDIT = rf"""
WITH {SILVER},
checked AS (
    SELECT transaction_id, user_id, event_date,
           NOT isfinite(amount) AS AMOUNT_NOT_FINITE,
           event_date <> event_ts_utc::DATE AS WRONG_PARTITION,
           regexp_matches(transaction_id, '^[ \t\r\n]|[ \t\r\n]$')
               OR regexp_matches(user_id, '^[ \t\r\n]|[ \t\r\n]$') AS PADDED_ID,
           count(*) OVER (PARTITION BY translate(
               trim(transaction_id, E' \t\r\n'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           )) > 1 AS TWIN_ID
    FROM silver
)
SELECT transaction_id, finding, user_id, event_date
FROM checked
UNPIVOT (applies FOR finding IN (AMOUNT_NOT_FINITE, WRONG_PARTITION, PADDED_ID, TWIN_ID))
WHERE applies
"""

_ARRIVALS_CTE = f"""
arrivals AS (
    SELECT {to_utc("ingested_at")} AS arrived, validation_reason FROM quarantine_transactions
    UNION ALL
    SELECT {to_utc("ingested_at")}, NULL FROM silver_transactions
)"""

REJECT_RATES_DAILY = f"""
WITH {_ARRIVALS_CTE},
counts AS (
    SELECT arrived::DATE AS day, validation_reason, count(*) AS n FROM arrivals GROUP BY ALL
),
figures AS (
    SELECT own.day AS arrival_date, own.validation_reason, own.n AS rejected_rows,
           sum(if(other.day = own.day, other.n, 0)) AS all_rows,
           sum(if(other.day < own.day, other.n, 0)) AS rows_before,
           sum(if(other.day < own.day AND other.validation_reason = own.validation_reason,
                  other.n, 0)) AS rejected_before
    FROM counts AS own JOIN counts AS other ON other.day BETWEEN own.day - 7 AND own.day
    WHERE own.validation_reason IS NOT NULL GROUP BY ALL
)
SELECT arrival_date, validation_reason, rejected_rows, all_rows::BIGINT AS day_rows,
       rejected_rows / all_rows AS reject_rate,
       rejected_before / nullif(rows_before, 0) AS baseline_rate,
       rejected_rows * rows_before > 2 * rejected_before * all_rows AS spike
FROM figures
"""

QUARANTINE_REVIEW_SAMPLE = """
SELECT validation_reason,
       row_number() OVER (
           PARTITION BY validation_reason ORDER BY sha256(raw_payload)
       )::INTEGER AS sample_position,
       raw_payload, count(*) AS copy_count,
       count(*) OVER (PARTITION BY validation_reason) AS reason_payloads
FROM quarantine_transactions GROUP BY validation_reason, raw_payload
QUALIFY sample_position <= 25
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH {MESSAGES_CTE},
objects AS (
    SELECT *, broker_ts::DATE AS broker_date, count(*) OVER (PARTITION BY broker_date) AS objects
    FROM messages WHERE object IS NOT NULL
),
fields AS (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM objects),
counts AS (
    SELECT broker_date, objects, field_name, CASE json_type(object, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type, count(*) AS message_count, min(broker_ts) AS first_that_day
    FROM fields GROUP BY ALL
)
SELECT broker_date, field_name, json_type, message_count, message_count / objects AS message_share,
       field_name IN ('transaction_id', 'user_id', 'amount', 'currency', 'timestamp') AS declared,
       min(first_that_day) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM counts
"""

TOPIC_LOST_OFFSETS = f"""
WITH saved AS (
    SELECT partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS saved
    FROM offset_commits GROUP BY ALL
),
held AS (
    SELECT *, lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS previous
    FROM topic_messages LEFT JOIN saved USING (partition_id)
)
SELECT partition_id, coalesce(previous + 1, saved) AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       if(previous IS NULL, 'EXPIRED', 'HOLE') AS kind, {to_utc("broker_ts")} AS resumed_at
FROM held WHERE first_missing < msg_offset
"""

TOPIC_READER_LAG = f"""
WITH saved AS (
    SELECT partition_id, committed_at, max(next_offset) AS next_offset
    FROM offset_commits GROUP BY ALL
),
ends AS (
    SELECT *, (
        SELECT max(msg_offset) + 1 FROM topic_messages AS topic
        WHERE topic.partition_id = saved.partition_id AND broker_ts <= committed_at
    ) AS end_offset
    FROM saved
)
SELECT * REPLACE ({to_utc("committed_at")} AS committed_at),
       if(end_offset < next_offset, 0, end_offset - next_offset) AS lag_offsets
FROM ends
"""

INGEST_LAG_HOURLY = f"""
WITH {SILVER},
hours AS (
    SELECT date_trunc('hour', ingested_at) AS arrival_hour, count(*) AS tx_count,
           list(lag ORDER BY lag) AS lags, count(*) FILTER (WHERE lag >= 7200) AS delayed_rows,
           count(*) FILTER (WHERE lag < 0) AS early_rows
    FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(event_ts_utc)) / 1e6 AS lag FROM silver)
    GROUP BY ALL
)
SELECT arrival_hour, tx_count, lags[(50 * tx_count + 99) // 100] AS p50_seconds,
       lags[(95 * tx_count + 99) // 100] AS p95_seconds,
       lags[(99 * tx_count + 99) // 100] AS p99_seconds, lags[tx_count] AS max_seconds,
       delayed_rows, early_rows
FROM hours
"""

WATERMARK_DELAY_TUNING = f"""
WITH {validation_ctes()}, {STREAMING_CTES},
delays AS (SELECT unnest([10, 30, 60, 120, 360, 1440]) AS delay_minutes),
per_transaction AS (
    SELECT delay_minutes, transaction_id, count(*) AS copies,
           count(*) FILTER (WHERE event_ts_utc <= newest_before - to_minutes(delay_minutes)) AS lost
    FROM (SELECT *, unnest((SELECT list(delay_minutes) FROM delays)) AS delay_minutes FROM timed)
    GROUP BY ALL
)
SELECT delay_minutes, coalesce(sum(lost), 0)::BIGINT AS late_rows,
       sum(lost) / sum(copies) AS late_share,
       count(*) FILTER (WHERE lost = copies) AS lost_transactions
FROM delays LEFT JOIN per_transaction USING (delay_minutes) GROUP BY ALL
"""

DEDUP_HORIZON_TUNING = f"""
WITH {validation_ctes()}, {STREAMING_CTES},
repeated AS (
    SELECT accepted.event_ts_utc AS kept, max(later.cutoff_ts) AS last_cutoff
    FROM accepted JOIN timed AS later USING (transaction_id)
    WHERE later.batch_id > accepted.batch_id AND NOT later.late
    GROUP BY transaction_id, kept
),
horizons AS (
    SELECT horizon_hours, (SELECT count(*) FROM repeated) AS repeated_ids, (
        SELECT count(*) FROM repeated WHERE last_cutoff >= kept + to_hours(horizon_hours)
    ) AS missed_ids
    FROM (SELECT unnest([1, 2, 6, 24, 72]) AS horizon_hours)
)
SELECT *, missed_ids / nullif(repeated_ids, 0) AS missed_share FROM horizons
"""

SENDER_CLOCK_OFFSETS = f"""
WITH {validation_ctes()},
lags AS (
    SELECT currency, CASE
        WHEN length(timestamp) <= 10 THEN 'NO_CLOCK'
        WHEN timestamp LIKE '%Z' THEN 'UTC'
        WHEN timestamp[-6] IN ('+', '-') THEN 'OFFSET'
        ELSE 'LOCAL'
    END AS time_style,
    floor(epoch(ingested_at - event_ts_utc) / 3600 + 0.5)::BIGINT AS lag_hours, count(*) AS n
    FROM valid GROUP BY ALL
)
SELECT currency, time_style, sum(n)::BIGINT AS row_count,
       first(lag_hours ORDER BY n DESC, lag_hours) AS usual_lag_hours,
       max(n) / sum(n) AS usual_share
FROM lags GROUP BY ALL
"""

FEED_OUTAGES = f"""
WITH {SILVER}, {_ARRIVALS_CTE},
gaps AS (
    SELECT lag(arrived) OVER (ORDER BY arrived) AS silent_from, arrived AS silent_until
    FROM arrivals QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds, (
    SELECT count(*) FROM silver
    WHERE event_ts_utc > silent_from AND event_ts_utc < silent_until AND ingested_at >= silent_until
) AS held_up_rows
FROM gaps
"""
