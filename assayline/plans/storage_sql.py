"""DuckDB reference queries for the plans in ``storage``."""

from assayline.plans.common_sql import total, to_utc

LAYER_INSPECTION = """
WITH layers(layer, partition_column, partition_value, row_count) AS (
    SELECT 'topic_messages', NULL::VARCHAR, NULL::DATE, count(*) FROM topic_messages
    UNION ALL
    SELECT 'bronze_transactions', 'ingestion_date', ingestion_date, count(*)
    FROM bronze_transactions GROUP BY ALL
    UNION ALL
    SELECT 'silver_transactions', 'event_date', event_date, count(*)
    FROM silver_transactions GROUP BY ALL
    UNION ALL
    SELECT 'quarantine_transactions', 'event_date', event_date, count(*)
    FROM quarantine_transactions GROUP BY ALL
    UNION ALL
    SELECT 'gold_partials', 'event_date', event_date, count(*) FROM gold_partials GROUP BY ALL
)
SELECT layer,
       row_number() OVER (
           PARTITION BY layer ORDER BY partition_value NULLS FIRST
       )::INTEGER AS position,
       partition_column, partition_value, row_count,
       sum(row_count) OVER (PARTITION BY layer)::BIGINT AS layer_rows
FROM layers
"""

SILVER_ERASE_USERS = f"""
WITH layers(layer, day, user_id, currency, amount) AS (
    SELECT 'BRONZE', ingestion_date, user_id, currency, amount FROM bronze_transactions
    UNION ALL
    SELECT 'QUARANTINE', event_date, user_id, currency, amount FROM quarantine_transactions
    UNION ALL
    SELECT 'SILVER', event_date, user_id, currency, amount FROM silver_transactions
),
marked AS (
    SELECT *, coalesce(day::VARCHAR, 'NONE') AS partition_value, coalesce(
        trim(user_id, ' ') IN (SELECT nullif(trim(user_id, ' '), '') FROM erasure_requests), false
    ) AS erased
    FROM layers
),
leaders AS (
    SELECT day, currency, string_agg(user_id, ',' ORDER BY amount_sum DESC, user_id) AS names
    FROM (
        SELECT day, currency, user_id, {total()} AS amount_sum
        FROM marked WHERE layer = 'SILVER' AND NOT erased GROUP BY day, currency, user_id
        QUALIFY dense_rank() OVER (PARTITION BY day, currency ORDER BY amount_sum DESC) <= 10
    ) GROUP BY ALL
)
SELECT layer, partition_value, '*' AS currency, count(*) FILTER (erased) AS removed_rows,
       count(*) FILTER (NOT erased) AS kept_rows, NULL::BIGINT AS distinct_users,
       NULL::DOUBLE AS total_amount, NULL::VARCHAR AS top_users
FROM marked GROUP BY layer, partition_value HAVING bool_or(erased)
UNION ALL
SELECT 'GOLD', partition_value, currency, count(*) FILTER (erased), count(*) FILTER (NOT erased),
       count(DISTINCT user_id) FILTER (NOT erased), {total(where="NOT erased")},
       coalesce(any_value(names), '')
FROM marked LEFT JOIN leaders USING (day, currency)
WHERE layer = 'SILVER' GROUP BY partition_value, currency HAVING bool_or(erased)
"""

LAYER_RETENTION = f"""
WITH layers AS (
    SELECT 'SILVER' AS layer, * FROM silver_transactions
    UNION ALL BY NAME
    SELECT 'QUARANTINE' AS layer, * FROM quarantine_transactions
)
SELECT layer, CASE WHEN day < DATE '2024-02-16' THEN 'ARCHIVE' ELSE 'LIVE' END AS store,
       date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_ids, min(day) AS first_date,
       max(day) AS last_date, {total()} AS amount_checksum
FROM (SELECT *, coalesce(event_date, {to_utc("ingested_at")}::DATE) AS day FROM layers)
GROUP BY ALL
"""
