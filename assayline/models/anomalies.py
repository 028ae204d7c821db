"""Unsupervised per-user anomaly detection on transaction amount, time of day and velocity.

Profiles store additive statistics, so they can be updated incrementally. Each transaction is
scored against its user's profile from earlier batches only.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.functions.money import log_amount
from assayline.functions.times import slot_start, time_slot
from assayline.operators.skew import join_salted
from assayline.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, schema

ANOMALY_THRESHOLD = 3.5

# Velocity ("pace") is the log of a user's transaction count per batch and slot of this duration.
_SLOT_DURATION = timedelta(minutes=10)
_DAY_PARTS = tuple(f"rows_from_{hour:02d}h" for hour in range(0, 24, 4))

# The prior is this many pseudo-observations: uniform over the day, one per slot, and with the
# standard deviations below. This dampens the scores of users with little history.
_PRIOR_ROWS = 3
_PRIOR_SIZE_STDDEV = 1.0
_PRIOR_PACE_STDDEV = 0.5
_MIN_STDDEV = 0.25

# Score assigned when the amount is not a positive number.
_BAD_AMOUNT_SCORE = 10.0

# Amount statistics are per user and currency; time-of-day and velocity statistics are per user.
_CURRENCY_SUM_COLUMNS = ("sized_rows", "size_sum", "size_squares")
_USER_SUM_COLUMNS = ("rows", "pace_sum", "pace_squares", *_DAY_PARTS)
_SUM_COLUMNS = (*_CURRENCY_SUM_COLUMNS, *_USER_SUM_COLUMNS)

PROFILE_KEY = ("user_id", "currency")
PROFILES_SCHEMA = schema(
    user_id=STRING, currency=STRING, **dict.fromkeys(_SUM_COLUMNS, DOUBLE)
)

SCORES_SCHEMA = schema(
    transaction_id=STRING,
    user_id=STRING,
    batch_id=LONG,
    event_date=DATE,
    history_count=LONG,
    amount_score=DOUBLE,
    hour_score=DOUBLE,
    pace_score=DOUBLE,
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
)

_SLOT_KEY = (*PROFILE_KEY, "batch_id", "slot")


def aggregate_by_slot(transactions: DataFrame) -> DataFrame:
    """Compute profile increments per batch and slot, which bounds the rows of high-volume users."""
    log_amt = log_amount("amount")
    velocity = F.log(
        F.sum("rows").over(Window.partitionBy("user_id", "batch_id", "slot"))
    )
    row_count = F.col("rows")
    return (
        _with_slot(transactions)
        .groupBy(*_SLOT_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count(log_amt).alias("sized_rows"),
            sum_or_zero(log_amt).alias("size_sum"),
            sum_or_zero(log_amt * log_amt).alias("size_squares"),
        )
        .repartition("user_id")
        .withColumn("pace", velocity)
        .withColumns(
            {
                "pace_sum": row_count * F.col("pace"),
                "pace_squares": row_count * F.col("pace") ** 2,
            }
        )
        .withColumns(
            {
                name: row_count * (_day_part() == part).cast("int")
                for part, name in enumerate(_DAY_PARTS)
            }
        )
    )


def update_profiles(profiles: DataFrame, slot_stats: DataFrame) -> DataFrame:
    """Return the profiles with ``slot_stats`` added to their running sums."""
    return (
        profiles.unionByName(slot_stats.select(*PROFILES_SCHEMA.names))
        .groupBy(*PROFILE_KEY)
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )


def score(
    transactions: DataFrame, profiles: DataFrame, slot_stats: DataFrame
) -> DataFrame:
    """Score transactions using their ``slot_stats`` and the profiles from earlier batches.

    The three component scores are scaled in standard deviations, and ``anomaly_score`` is their
    Euclidean norm.
    """

    def sum_prior_batches(name: str, *keys: str) -> Column:
        batch_window = Window.partitionBy(*keys).orderBy("batch_id")
        preceding_window = batch_window.rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(preceding_window), F.lit(0.0)).alias(name)

    # Stored profiles have a null batch_id, so they sort before every batch.
    history = (
        slot_stats.unionByName(profiles, allowMissingColumns=True)
        .repartition("user_id")
        .select(
            *_SLOT_KEY,
            "pace",
            *[sum_prior_batches(name, "user_id") for name in _USER_SUM_COLUMNS],
            *[sum_prior_batches(name, *PROFILE_KEY) for name in _CURRENCY_SUM_COLUMNS],
        )
    )

    row_count = F.col("rows")
    amount_count = F.col("sized_rows")
    velocity_mean = F.col("pace_sum") / F.greatest(row_count, F.lit(1))
    velocity_stddev = _smoothed_stddev(
        row_count, "pace_sum", "pace_squares", _PRIOR_PACE_STDDEV
    )
    day_part_count = F.get(F.array(*_DAY_PARTS), _day_part())
    inverse_frequency = (row_count + _PRIOR_ROWS) / (
        day_part_count * len(_DAY_PARTS) + _PRIOR_ROWS
    )
    baselines = history.select(
        *_SLOT_KEY,
        row_count.cast("long").alias("history_count"),
        F.try_divide("size_sum", amount_count).alias("usual_size"),
        _smoothed_stddev(
            amount_count, "size_sum", "size_squares", _PRIOR_SIZE_STDDEV
        ).alias("size_spread"),
        F.sqrt(2 * F.greatest(F.log(inverse_frequency), F.lit(0.0))).alias(
            "hour_score"
        ),
        F.greatest((F.col("pace") - velocity_mean) / velocity_stddev, F.lit(0.0)).alias(
            "pace_score"
        ),
    )

    log_amt = log_amount("amount")
    abs_z_score = F.coalesce(
        F.abs(log_amt - F.col("usual_size")) / F.col("size_spread"), F.lit(0.0)
    )
    return (
        join_salted(_with_slot(transactions), baselines, _SLOT_KEY)
        .withColumn(
            "amount_score",
            F.when(log_amt.isNull(), _BAD_AMOUNT_SCORE).otherwise(abs_z_score),
        )
        .withColumn(
            "anomaly_score",
            F.hypot("amount_score", F.hypot("hour_score", "pace_score")),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
        .select(*SCORES_SCHEMA.names)
    )


def _with_slot(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("slot", time_slot("event_ts_utc", _SLOT_DURATION))


def _day_part() -> Column:
    return F.floor(
        F.hour(slot_start("slot", _SLOT_DURATION)) * len(_DAY_PARTS) / 24
    ).cast("int")


def _smoothed_stddev(
    count: Column, sum_column: str, sum_squares_column: str, prior_stddev: float
) -> Column:
    """Compute a standard deviation from sums, shrunk towards ``prior_stddev`` for small counts."""
    sum_squared_deviations = F.col(sum_squares_column) - F.col(
        sum_column
    ) ** 2 / F.greatest(count, F.lit(1))
    variance = (sum_squared_deviations + _PRIOR_ROWS * prior_stddev**2) / (
        count + _PRIOR_ROWS
    )
    return F.sqrt(F.greatest(variance, F.lit(_MIN_STDDEV**2)))
