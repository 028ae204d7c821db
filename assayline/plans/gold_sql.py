"""DuckDB reference queries for the plans in ``gold``."""

from assayline.plans.common_sql import (
    EARLIEST_CTE,
    MEAN_AMOUNT,
    MISSING,
    validation_ctes,
    total,
)

_METRICS = (
    f"{total()} AS total_amount, count(*) AS tx_count, {MEAN_AMOUNT} AS avg_amount"
)

GOLD_AGGREGATES_DAILY = f"""
SELECT event_date, currency, {_METRICS}, count(user_id) AS unique_users,
       count(DISTINCT user_id) AS distinct_users
FROM silver_transactions GROUP BY ALL
"""

GOLD_AGGREGATES_PER_BATCH = f"""
SELECT batch_id, event_date, currency, {_METRICS}, count(user_id) AS unique_users
FROM silver_transactions GROUP BY ALL
"""

GOLD_TOP_USERS_DAILY = f"""
SELECT *, dense_rank() OVER (
    PARTITION BY event_date, currency ORDER BY amount_sum DESC
)::INTEGER AS rank
FROM (
    SELECT event_date, currency, user_id, {total()} AS amount_sum, count(*) AS tx_count
    FROM silver_transactions GROUP BY ALL
)
QUALIFY rank <= 10
"""

GOLD_TOP_USERS_PER_BATCH = f"""
SELECT *, dense_rank() OVER (
    PARTITION BY batch_id, event_date, currency ORDER BY amount_sum DESC
)::INTEGER AS rank
FROM (
    SELECT batch_id, event_date, currency, user_id, {total()} AS amount_sum, count(*) AS tx_count
    FROM silver_transactions GROUP BY ALL
)
QUALIFY rank <= 10
"""

GOLD_BACKFILL_FROM_BRONZE = f"""
WITH {validation_ctes()}, {EARLIEST_CTE},
per_user AS (
    SELECT event_date, currency, user_id, {total()} AS user_amount FROM earliest GROUP BY ALL
)
SELECT event_date, currency, {_METRICS}, count(DISTINCT user_id) AS distinct_users,
       max(user_amount) AS top_user_amount
FROM earliest JOIN per_user USING (event_date, currency, user_id) GROUP BY ALL
"""

GOLD_REFRESH_TOUCHED_DATES = f"""
WITH {validation_ctes()}, {MISSING},
merged AS (
    SELECT event_date, currency, user_id, amount, true AS stored FROM silver_transactions
    UNION ALL
    SELECT event_date, currency, user_id, amount, false FROM missing
)
SELECT event_date, currency, count(*) FILTER (WHERE stored) AS old_tx_count,
       {total(where="stored")} AS old_total_amount, count(*) AS tx_count,
       {total()} AS total_amount, count(DISTINCT user_id) AS distinct_users
FROM merged GROUP BY ALL HAVING NOT bool_and(stored)
"""

GOLD_CONSOLIDATE_PARTIALS = f"""
WITH partials AS (SELECT *, count(*) AS copies FROM gold_partials GROUP BY ALL)
SELECT event_date, currency, {total("total_amount")} AS total_amount,
       sum(tx_count)::BIGINT AS tx_count,
       {total("total_amount")} / nullif(sum(tx_count) FILTER (WHERE isfinite(total_amount)), 0)
           AS avg_amount,
       sum(if(isfinite(total_amount), 0, tx_count))::BIGINT AS spoiled_tx_count,
       count(*) AS partial_rows, sum(copies - 1)::BIGINT AS repeated_rows
FROM partials GROUP BY ALL
"""

GOLD_CONSISTENCY_AUDIT = f"""
WITH truth AS (
    SELECT event_date, currency, count(*) AS n, {total()} AS amount
    FROM silver_transactions GROUP BY ALL
),
stored AS (
    SELECT event_date, currency, count(*) AS written, count(DISTINCT shard_id) AS shards,
           sum(tx_count)::BIGINT AS n, {total("total_amount")} AS amount,
           bool_and(isfinite(total_amount)) AS finite
    FROM gold_daily_stored GROUP BY ALL
)
SELECT event_date, currency, CASE
           WHEN stored.n IS NULL THEN 'MISSING'
           WHEN truth.n IS NULL THEN 'ORPHANED'
           WHEN written > shards THEN 'DOUBLED'
           WHEN stored.n <> truth.n OR stored.amount <> truth.amount OR NOT finite THEN 'STALE'
       END AS finding,
       coalesce(truth.n, 0) AS silver_tx_count, coalesce(truth.amount, 0) AS silver_amount,
       coalesce(written, 0) AS gold_rows, coalesce(stored.n, 0) AS gold_tx_count,
       coalesce(stored.amount, 0) AS gold_amount
FROM truth FULL JOIN stored USING (event_date, currency)
WHERE finding IS NOT NULL
"""
