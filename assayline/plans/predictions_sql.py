"""DuckDB reference query for the feature engineering used by the plans in ``predictions``."""

from assayline.plans.common_sql import SILVER

SEGMENT_FEATURES = f"""
WITH {SILVER}
SELECT user_id, ln(count(*)) AS log_count, avg(level) AS spend_level,
       avg((hour(event_ts_utc) < 6)::INTEGER) AS night_share
FROM (
    SELECT *, ln(amount) - avg(ln(amount)) OVER (PARTITION BY currency) AS level
    FROM silver WHERE isfinite(amount) AND amount > 0
)
GROUP BY ALL
"""
