"""DuckDB reference queries for the exact values that the plans in ``estimates`` approximate."""

EXACT_DISTINCT_USERS = """
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start, currency, count(*) AS tx_count,
       count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH']) AS grain FROM silver_transactions)
GROUP BY ALL ORDER BY ALL
"""

SORTED_MONTHLY_AMOUNTS = """
SELECT date_trunc('month', event_date)::DATE AS month_start, currency,
       list(amount ORDER BY amount) AS amounts
FROM silver_transactions WHERE isfinite(amount) GROUP BY ALL
"""

WEEKLY_ROWS_PER_USER = """
SELECT date_trunc('week', event_date)::DATE AS week_start, user_id, count(*) AS tx_count,
       sum(count(*)) OVER (PARTITION BY week_start)::BIGINT AS week_rows
FROM silver_transactions GROUP BY week_start, user_id
"""

EXACT_SEEN_IDS = """
SELECT id AS transaction_id, count(*) AS copy_count,
       id IN (SELECT transaction_id FROM silver_transactions) AS seen
FROM (SELECT trim(transaction_id, ' ') AS id FROM bronze_transactions)
WHERE id <> '' GROUP BY id ORDER BY id
"""
