"""DuckDB reference queries for the plans in ``risk``."""

from assayline.plans.common_sql import SILVER, exact

TRANSACTION_VELOCITY_FEATURES = f"""
WITH {SILVER}
SELECT transaction_id, user_id, event_ts_utc,
       (time - max(time) OVER (own RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
           AS seconds_since_previous,
       count(*) OVER (own RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (own RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS count_24h,
       coalesce(sum({exact("amount")}) OVER (
           PARTITION BY user_id, currency ORDER BY time
           RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING
       ), 0)::DOUBLE AS amount_24h
FROM (SELECT *, epoch_us(event_ts_utc) AS time FROM silver)
WINDOW own AS (PARTITION BY user_id ORDER BY time)
"""

DOUBLE_CHARGE_SUSPECTS = f"""
WITH {SILVER}
SELECT transaction_id, lag(transaction_id) OVER same AS previous_transaction_id, user_id, currency,
       amount, event_ts_utc,
       (epoch_us(event_ts_utc) - epoch_us(lag(event_ts_utc) OVER same)) / 1e6 AS gap_seconds
FROM silver WHERE isfinite(amount)
WINDOW same AS (PARTITION BY user_id, currency, amount ORDER BY event_ts_utc, transaction_id)
QUALIFY gap_seconds <= 60
"""

USER_AMOUNT_OUTLIERS = f"""
WITH amounts AS (
    SELECT transaction_id, user_id, currency, {exact("amount")} AS x
    FROM silver_transactions WHERE isfinite(amount)
),
histories AS (
    SELECT user_id, currency, count(*) AS n, list(x ORDER BY x) AS sorted FROM amounts GROUP BY ALL
),
medians AS (SELECT *, sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS twice FROM histories)
SELECT transaction_id, user_id, currency, x::DOUBLE AS amount, twice::DOUBLE / 2 AS median_amount,
       amount / median_amount AS times_median, n AS history_count
FROM amounts JOIN medians USING (user_id, currency)
WHERE n >= 10 AND twice > 0 AND x > 5 * twice
"""

LINKED_USER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT trim(transaction_id, ' ') AS id, trim(user_id, ' ') AS user_id
    FROM bronze_transactions WHERE trim(transaction_id, ' ') <> '' AND trim(user_id, ' ') <> ''
),
shared AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY id) > 1),
reached AS (
    SELECT DISTINCT user_id, user_id AS other FROM shared
    UNION
    SELECT reached.user_id, onward.user_id
    FROM reached
    JOIN shared AS via ON via.user_id = reached.other
    JOIN shared AS onward ON onward.id = via.id
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM shared WHERE shared.user_id = reached.user_id) AS shared_ids
FROM reached GROUP BY user_id
"""
