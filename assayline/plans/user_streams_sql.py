"""DuckDB reference queries for the plans in ``user_streams``."""

from assayline.plans.common_sql import SILVER, exact, total, to_utc

STREAM_USER_TOTALS = f"""
WITH {SILVER}
SELECT user_id, currency, count(*) AS tx_count, {total()} AS amount_sum,
       count(DISTINCT event_date) AS active_days, min(event_ts_utc) AS first_ts,
       max(event_ts_utc) AS last_ts,
       last(transaction_id ORDER BY event_ts_utc, transaction_id) AS last_transaction_id
FROM silver GROUP BY ALL
"""

STREAM_USER_SESSIONS = f"""
WITH {SILVER},
marked AS (
    SELECT *, coalesce(event_ts_utc > lag(event_ts_utc) OVER (
        PARTITION BY user_id ORDER BY event_ts_utc
    ) + INTERVAL 30 MINUTE, true) AS opens
    FROM silver
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY event_ts_utc) AS session
    FROM marked
)
SELECT user_id, min(event_ts_utc) AS session_start, max(event_ts_utc) AS session_end,
       count(*) AS tx_count, count(DISTINCT currency) AS currency_count
FROM numbered GROUP BY user_id, session
"""

STREAM_VELOCITY_ALERTS = f"""
WITH {SILVER},
windows AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts_utc) - to_minutes(unnest([0, 5]))
        AS window_start
    FROM silver
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS tx_count, count(DISTINCT currency) AS currency_count
FROM windows GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_DAILY_LIMIT_BREACHES = f"""
WITH running AS (
    SELECT event_date, currency, user_id, transaction_id, batch_id,
           sum({exact("amount")}) OVER arrival AS running_amount,
           count(*) OVER arrival AS running_count
    FROM silver_transactions WHERE isfinite(amount)
    WINDOW arrival AS (
        PARTITION BY event_date, currency, user_id ORDER BY batch_id, ingested_at, transaction_id
    )
)
SELECT * REPLACE (running_amount::DOUBLE AS running_amount)
FROM running WHERE running_amount > if(currency = 'ARS', 5000000, 5000)
QUALIFY row_number() OVER (PARTITION BY event_date, currency, user_id ORDER BY running_count) = 1
"""

STREAM_REJECT_RECOVERY = f"""
WITH {SILVER},
rejections AS (
    SELECT DISTINCT transaction_id, validation_reason, {to_utc("ingested_at")} AS rejected_at
    FROM quarantine_transactions WHERE transaction_id <> ''
)
SELECT rejections.*, ingested_at IS NOT NULL AS recovered, ingested_at AS accepted_at,
       (epoch_us(ingested_at) - epoch_us(rejected_at)) / 1e6 AS wait_seconds
FROM rejections LEFT JOIN silver
  ON silver.transaction_id = rejections.transaction_id
 AND ingested_at BETWEEN rejected_at AND rejected_at + INTERVAL 24 HOUR
"""
