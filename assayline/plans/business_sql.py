"""DuckDB reference queries for the plans in ``business``."""

from assayline.plans.common_sql import MEAN_AMOUNT, SILVER, exact, total, to_utc

_RANKED_CTE = f"""
ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY event_date, currency ORDER BY amount_sum DESC
    )::INTEGER AS rank
    FROM (
        SELECT event_date, currency, user_id, {total()} AS amount_sum, count(*) AS tx_count
        FROM silver_transactions GROUP BY ALL
    )
)"""

_DATE_SPINE = """(
    SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)::DATE[]
    FROM silver_transactions
)"""

USER_DAILY_RANKS = f"""
WITH {_RANKED_CTE}
SELECT today.*, yesterday.rank AS previous_rank,
       today.amount_sum / nullif(sum({exact("today.amount_sum")}) OVER (
           PARTITION BY today.event_date, today.currency
       ), 0) AS volume_share
FROM ranked AS today LEFT JOIN ranked AS yesterday
  ON yesterday.event_date = today.event_date - 1
 AND yesterday.currency = today.currency AND yesterday.user_id = today.user_id
"""

TOP_USERS_TRAILING_WEEK = f"""
SELECT *, dense_rank() OVER (
    PARTITION BY event_date, currency ORDER BY amount_sum DESC
)::INTEGER AS rank
FROM (
    SELECT days.event_date, days.currency, user_id, {total()} AS amount_sum, count(*) AS tx_count
    FROM (SELECT DISTINCT event_date, currency FROM silver_transactions) AS days
    JOIN silver_transactions AS silver
      ON silver.currency = days.currency
     AND silver.event_date BETWEEN days.event_date - 6 AND days.event_date
    GROUP BY ALL
)
QUALIFY rank <= 10
"""

LEADERBOARD_STREAKS = f"""
WITH {_RANKED_CTE},
board AS (
    SELECT *, event_date - row_number() OVER (
        PARTITION BY currency, user_id ORDER BY event_date
    )::INTEGER AS run
    FROM ranked WHERE rank <= 10
)
SELECT currency, user_id, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*)::INTEGER AS streak_days, min(rank) AS best_rank, {total("amount_sum")} AS amount_sum
FROM board GROUP BY currency, user_id, run HAVING count(*) >= 2
"""

GOLD_PERIOD_ROLLUP = f"""
SELECT grain, date_trunc(grain, event_date)::DATE AS period_start,
       coalesce(currency, '*') AS currency,
       if(currency IS NULL, NULL, {total()}) AS total_amount, count(*) AS tx_count,
       if(currency IS NULL, NULL, {MEAN_AMOUNT}) AS avg_amount,
       count(DISTINCT user_id) AS distinct_users
FROM (SELECT *, unnest(['WEEK', 'MONTH', 'QUARTER']) AS grain FROM silver_transactions)
GROUP BY grain, period_start, ROLLUP (currency)
"""

GOLD_DAILY_TREND = f"""
WITH series AS (
    SELECT event_date, currency, count(transaction_id) AS tx_count, {total()} AS total_amount
    FROM (
        SELECT currency, unnest({_DATE_SPINE}) AS event_date
        FROM (SELECT DISTINCT currency FROM silver_transactions)
    )
    LEFT JOIN silver_transactions USING (event_date, currency) GROUP BY ALL
)
SELECT *, avg(total_amount) OVER (days ROWS 6 PRECEDING) AS avg_7d,
       total_amount / nullif(lag(total_amount, 7) OVER days, 0) - 1 AS week_change,
       sum({exact("total_amount")}) OVER (
           PARTITION BY currency, date_trunc('month', event_date) ORDER BY event_date
       )::DOUBLE AS month_to_date
FROM series WINDOW days AS (PARTITION BY currency ORDER BY event_date)
"""

GOLD_RESTATEMENTS = f"""
WITH {SILVER}
SELECT event_date, currency, count(*) FILTER (WHERE on_time) AS closed_tx_count,
       {total(where="on_time")} AS closed_amount, count(*) AS final_tx_count,
       {total()} AS final_amount,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (WHERE on_time) AS added_users,
       max(ingested_at) AS settled_at
FROM (SELECT *, ingested_at < event_date + INTERVAL 26 HOUR AS on_time FROM silver)
GROUP BY ALL HAVING NOT bool_and(on_time)
"""

DAILY_VOLUME_IN_USD = f"""
WITH {SILVER},
quotes AS (
    SELECT currency, {to_utc("quoted_at")} AS quoted_at, max(usd_rate) AS usd_rate
    FROM fx_rates WHERE isfinite(usd_rate) AND usd_rate > 0 GROUP BY 1, 2
),
priced AS (
    SELECT event_date, user_id, amount * if(silver.currency = 'USD', 1, usd_rate) AS usd
    FROM silver ASOF LEFT JOIN quotes
      ON quotes.currency = silver.currency AND quoted_at <= event_ts_utc
    WHERE isfinite(amount)
)
SELECT event_date, count(usd) AS priced_count, count(*) - count(usd) AS unpriced_count,
       coalesce(sum(usd), 0) AS total_usd, max(user_usd) AS top_user_usd
FROM (SELECT *, sum(usd) OVER (PARTITION BY event_date, user_id) AS user_usd FROM priced)
GROUP BY ALL
"""

CHARGEBACK_RATES_WEEKLY = f"""
SELECT date_trunc('week', event_date)::DATE AS week_start, currency, count(*) AS tx_count,
       count(*) FILTER (WHERE disputed) AS disputed_count,
       count(*) FILTER (WHERE disputed) / count(*) AS dispute_rate,
       {total(where="disputed")} AS disputed_amount, {total(where="NOT disputed")} AS net_amount
FROM (
    SELECT *, (transaction_id IN (SELECT transaction_id FROM chargebacks)) IS TRUE AS disputed
    FROM silver_transactions
)
GROUP BY ALL
"""

CHARGEBACK_MATURITY = f"""
WITH reports AS (SELECT transaction_id, {to_utc("reported_at")}::DATE AS reported FROM chargebacks),
checks AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, horizon_days, EXISTS (
        FROM reports
        WHERE reports.transaction_id = sales.transaction_id
          AND reported <= event_date + horizon_days
    ) AS disputed
    FROM (SELECT *, unnest([7, 14, 30, 45]) AS horizon_days FROM silver_transactions) AS sales
)
SELECT week_start, horizon_days, count(*) AS tx_count,
       count(*) FILTER (WHERE disputed) AS disputed_count,
       disputed_count / tx_count AS dispute_rate,
       (week_start + 6 + horizon_days < (SELECT max(reported) FROM reports)) IS TRUE AS complete
FROM checks GROUP BY week_start, horizon_days
"""

ACTIVE_USERS_ROLLING = f"""
WITH visits AS (
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first
    FROM silver_transactions
)
SELECT event_date, count(DISTINCT user_id) FILTER (WHERE first = event_date) AS new_users,
       count(DISTINCT user_id) FILTER (WHERE day = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (WHERE day > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM (SELECT unnest({_DATE_SPINE}) AS event_date)
LEFT JOIN visits ON day BETWEEN event_date - 29 AND event_date
GROUP BY ALL
"""

USER_COHORT_RETENTION = """
WITH visits AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week,
           max(week) OVER () AS last_week
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week
        FROM silver_transactions
    )
)
SELECT cohort_week, week_number::INTEGER AS week_number, count(DISTINCT user_id) AS cohort_users,
       count(*) FILTER (WHERE week - cohort_week = 7 * week_number) AS active_users,
       active_users / cohort_users AS retention
FROM (SELECT *, unnest(range((last_week - cohort_week) // 7 + 1)) AS week_number FROM visits)
GROUP BY 1, 2
"""

AMOUNT_PERCENTILES_DAILY = """
SELECT event_date, currency, count(*) AS tx_count, min(amount) AS min_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.95) AS p95,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM silver_transactions WHERE isfinite(amount) GROUP BY ALL
"""

AMOUNT_DRIFT_WEEKLY = """
WITH amounts AS (
    SELECT currency, date_trunc('week', event_date)::DATE AS week, amount,
           week = min(week) OVER (PARTITION BY currency) AS baseline
    FROM silver_transactions WHERE isfinite(amount)
),
paired AS (
    SELECT amounts.*, week_start
    FROM (SELECT DISTINCT currency, week AS week_start FROM amounts WHERE NOT baseline) AS weeks
    JOIN amounts ON amounts.currency = weeks.currency AND (baseline OR week = week_start)
),
shares AS (
    SELECT *, count_if(baseline) OVER up_to / count_if(baseline) OVER pair
            - count_if(NOT baseline) OVER up_to / count_if(NOT baseline) OVER pair AS gap
    FROM paired WINDOW pair AS (PARTITION BY currency, week_start), up_to AS (pair ORDER BY amount)
)
SELECT currency, week_start, count(*) FILTER (WHERE NOT baseline) AS tx_count,
       count(*) FILTER (WHERE baseline) AS baseline_count, max(abs(gap)) AS ks_distance
FROM shares GROUP BY ALL
"""

VOLUME_CONCENTRATION = f"""
WITH sums AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, currency, user_id,
           sum({exact("amount")}) AS x
    FROM silver_transactions GROUP BY ALL HAVING x > 0
),
ranked AS (
    SELECT *, row_number() OVER rising AS i, count(*) OVER month AS n, sum(x) OVER month AS volume,
           sum(x) OVER (rising ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS from_here
    FROM sums
    WINDOW month AS (PARTITION BY month_start, currency), rising AS (month ORDER BY x, user_id)
)
SELECT month_start, currency, n AS user_count, volume::DOUBLE AS total_amount,
       sum(x) FILTER (WHERE n - i < (n + 99) // 100)::DOUBLE / volume::DOUBLE AS top_percent_share,
       min(n - i + 1) FILTER (WHERE 2 * from_here >= volume) AS users_for_half,
       sum((2 * i - n - 1) * x)::DOUBLE / (n * volume::DOUBLE) AS gini
FROM ranked GROUP BY month_start, currency, n, volume
"""

_POSTING_ORDER = "posted_at, transaction_id, line_type"

USER_MONTHLY_STATEMENTS = f"""
WITH {SILVER},
lines AS (
    SELECT user_id, currency, transaction_id, 'PAYMENT' AS line_type, event_ts_utc AS posted_at,
           {exact("amount")} AS amount
    FROM silver
    UNION ALL
    SELECT user_id, currency, transaction_id, 'REVERSAL', greatest(event_ts_utc, reported),
           -{exact("amount")}
    FROM silver JOIN (
        SELECT transaction_id, min({to_utc("reported_at")}) AS reported FROM chargebacks GROUP BY ALL
    ) USING (transaction_id)
),
summed AS (
    SELECT *, row_number() OVER statement AS line_number,
           coalesce(sum(amount) OVER statement, 0) AS this_month,
           coalesce(sum(amount) OVER account, 0) AS ever
    FROM (SELECT *, date_trunc('month', posted_at)::DATE AS month_start FROM lines)
    WINDOW account AS (PARTITION BY user_id, currency ORDER BY {_POSTING_ORDER}),
           statement AS (PARTITION BY user_id, currency, month_start ORDER BY {_POSTING_ORDER})
)
SELECT user_id, currency, month_start, line_number, transaction_id, line_type, posted_at,
       amount::DOUBLE AS line_amount, (ever - this_month)::DOUBLE AS opening_balance,
       ever::DOUBLE AS balance
FROM summed
"""
