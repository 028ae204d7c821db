"""DuckDB reference queries for the plans in ``ingest``."""

from assayline.plans.common_sql import (
    TRANSACTION_COLUMNS,
    MEAN_AMOUNT,
    MESSAGES_CTE,
    STREAMING_CTES,
    parse_iso_time,
    validation_ctes,
    total,
)

_DECODED_CTES = f"""{MESSAGES_CTE},
fields AS (
    SELECT *, object ->> 'transaction_id' AS transaction_id, object ->> 'user_id' AS user_id,
           CASE WHEN json_type(object, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (object ->> 'amount') IN ('NaN', 'Infinity', '-Infinity')
                THEN (object ->> 'amount')::DOUBLE END AS amount,
           object ->> 'currency' AS currency, object ->> 'timestamp' AS timestamp
    FROM messages
),
decoded AS (
    SELECT *, {parse_iso_time("timestamp")} AS event_ts, event_ts::DATE AS event_date FROM fields
)"""

TOPIC_TO_BRONZE = f"WITH {_DECODED_CTES} SELECT {TRANSACTION_COLUMNS}, event_ts, event_date FROM decoded"

BRONZE_RESUME_FROM_OFFSETS = f"""
WITH {_DECODED_CTES},
starts AS (
    SELECT partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS start
    FROM offset_commits GROUP BY ALL
)
SELECT partition_id, msg_offset, {TRANSACTION_COLUMNS}, event_ts, event_date
FROM decoded LEFT JOIN starts USING (partition_id)
WHERE start IS NULL OR msg_offset >= start
"""

BRONZE_SCHEMA_EVOLUTION = f"""
WITH {_DECODED_CTES}
SELECT partition_id, msg_offset, {TRANSACTION_COLUMNS}, wide ->> 'channel' AS channel,
       CASE WHEN json_type(wide, 'merchant_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(wide ->> 'merchant_id' AS BIGINT) END AS merchant_id,
       wide ->> '$.device.os' AS device_os
FROM (SELECT *, CASE WHEN broker_ts >= DATE '2024-04-07' THEN object END AS wide FROM decoded)
"""

TOPIC_TO_GOLD = f"""
WITH {_DECODED_CTES},
bronze AS (
    SELECT *, broker_ts::DATE - DATE '1970-01-01' AS batch_id, broker_ts AS ingested_at,
           broker_ts::DATE AS ingestion_date
    FROM decoded
),
{validation_ctes("bronze")}, {STREAMING_CTES}
SELECT event_date, currency, {total()} AS total_amount, count(*) AS tx_count,
       {MEAN_AMOUNT} AS avg_amount, count(DISTINCT user_id) AS distinct_users
FROM accepted GROUP BY ALL
"""
