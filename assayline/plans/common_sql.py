"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries read an export's tables through views of the same name. They favour readability over
performance and provide the expected results in plan tests. Timestamps are returned as naive UTC.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection time zone."""
    return f"make_timestamp(epoch_us({column}))"


def exact(amount: str) -> str:
    """Return SQL that casts an amount to decimal, rounded half up to cents (null if not finite)."""
    return f"CASE WHEN isfinite({amount}) THEN TRY_CAST({amount}::VARCHAR AS DECIMAL(28, 2)) END"


def total(amount: str = "amount", where: str = "true") -> str:
    """Return SQL for the exact sum of finite amounts as a double, or 0 if there are none."""
    return f"coalesce(sum({exact(amount)}) FILTER (WHERE {where}), 0)::DOUBLE"


def parse_iso_time(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp (null if invalid)."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    normalized = rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}') THEN {text} || '-01-01T00:00:00Z'
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d') THEN {text} || '-01T00:00:00Z'
        WHEN regexp_full_match({text}, '{date_pattern}') THEN {text} || 'T00:00:00Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)') THEN {text}
    END"""
    return to_utc(f"TRY_CAST({normalized} AS TIMESTAMPTZ)")


def validation_ctes(
    source: str = "bronze_transactions",
    event_time: str = parse_iso_time("timestamp"),
    currencies: str = "'USD', 'ARS', 'EUR'",
) -> str:
    """Return the ``cleaned``, ``judged`` and ``valid`` CTEs for the transactions in ``source``."""
    return f"""
cleaned AS (
    SELECT trim(transaction_id, ' ') AS transaction_id, trim(user_id, ' ') AS user_id, amount,
           upper(trim(currency, ' ')) AS currency, timestamp, {event_time} AS event_ts_utc,
           batch_id, {to_utc("ingested_at")} AS ingested_at, ingestion_date
    FROM {source}
),
judged AS (
    SELECT *, event_ts_utc::DATE AS event_date, CASE
        WHEN coalesce(transaction_id, '') = '' THEN 'MISSING_TRANSACTION_ID'
        WHEN coalesce(user_id, '') = '' THEN 'MISSING_USER_ID'
        WHEN amount IS NULL THEN 'AMOUNT_NULL'
        WHEN amount <= 0 THEN 'AMOUNT_NON_POSITIVE'
        WHEN coalesce(currency, '') NOT IN ({currencies}) THEN 'CURRENCY_INVALID'
        WHEN event_ts_utc IS NULL THEN 'TIMESTAMP_INVALID'
    END AS validation_reason
    FROM cleaned
),
valid AS (SELECT * FROM judged WHERE validation_reason IS NULL)"""


TRANSACTION_COLUMNS = "transaction_id, user_id, amount, currency, timestamp"
VERSION_ORDER = "event_ts_utc, user_id, amount, currency, timestamp"
MEAN_AMOUNT = f"{total()} / nullif(count(*) FILTER (WHERE isfinite(amount)), 0)"

# Requires validation_ctes(). Adds each batch's watermark and selects the rows that reach Silver.
STREAMING_CTES = f"""
batches AS (SELECT batch_id, max(event_ts_utc) AS newest FROM valid GROUP BY ALL),
marks AS (
    SELECT own.batch_id, max(earlier.newest) AS newest_before
    FROM batches AS own LEFT JOIN batches AS earlier ON earlier.batch_id < own.batch_id
    GROUP BY ALL
),
timed AS (
    SELECT *, newest_before - INTERVAL 2 HOUR AS cutoff_ts,
           coalesce(event_ts_utc <= cutoff_ts, false) AS late
    FROM valid JOIN marks USING (batch_id)
),
accepted AS (
    SELECT * FROM timed WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, {VERSION_ORDER}) = 1
)"""

# Requires validation_ctes(). Deduplicates valid rows by transaction ID, without a watermark.
EARLIEST_CTE = f"""
earliest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {VERSION_ORDER}) = 1
)"""

# Requires validation_ctes(). Selects the deduplicated rows that are missing from Silver.
MISSING = f"""{EARLIEST_CTE},
missing AS (SELECT * FROM earliest ANTI JOIN silver_transactions USING (transaction_id))"""

SILVER = f"""
silver AS (
    SELECT * REPLACE ({to_utc("event_ts_utc")} AS event_ts_utc, {to_utc("ingested_at")} AS ingested_at)
    FROM silver_transactions
)"""

# Decodes each message body as `text` and, if it is a single JSON object, parses it as `object`.
MESSAGES_CTE = f"""
messages AS (
    SELECT partition_id, msg_offset, {to_utc("broker_ts")} AS broker_ts, try(decode(body)) AS text,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS object
    FROM topic_messages
)"""
