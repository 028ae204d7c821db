"""Trailing 1-hour and 24-hour user activity metrics for each transaction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.money import CENTS_PARTS, cents, sum_cents, to_amount
from assayline.functions.times import to_micros, seconds_between, time_slot
from assayline.operators.skew import build_hot_key_predicate, join_materialized_lookup

_INSTANT_KEY = ("user_id", "currency", "event_ts_utc")
_SUM_COLUMNS = ("count_1h", "count_24h", *CENTS_PARTS)

_MINUTE = timedelta(minutes=1)
_HOUR_MINUTES = 60
_DAY_MINUTES = 24 * 60


def with_recent_activity(transactions: DataFrame) -> DataFrame:
    """Add ``seconds_since_previous``, ``count_1h``, ``count_24h`` and ``amount_24h``.

    The metrics cover only the user's strictly earlier rows. ``amount_24h`` is further restricted
    to the transaction's currency.
    """
    is_hot = build_hot_key_predicate(transactions, ["user_id"])
    unskewed = transactions.filter(~is_hot).withColumns(
        {"rows": F.lit(1), "cents": cents("amount")}
    )
    result = _with_trailing_metrics(unskewed, "user_id").drop("rows", "cents")

    skewed = transactions.filter(is_hot)
    if not skewed.isEmpty():
        result = result.unionByName(
            join_materialized_lookup(
                skewed, _compute_skewed_trailing_metrics(skewed), _INSTANT_KEY
            )
        )
    return result.select(
        *transactions.columns,
        seconds_between("previous", "event_ts_utc").alias("seconds_since_previous"),
        "count_1h",
        "count_24h",
        to_amount(F.struct(*CENTS_PARTS)).alias("amount_24h"),
    )


def _with_trailing_metrics(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the previous event time and the trailing sums within each window partition."""
    event_micros = F.unix_micros("event_ts_utc")
    user_window = Window.partitionBy(*partition_cols).orderBy(event_micros)
    currency_window = Window.partitionBy(*partition_cols, "currency").orderBy(
        event_micros
    )
    hour = to_micros(_HOUR_MINUTES * _MINUTE)
    day = to_micros(_DAY_MINUTES * _MINUTE)
    return df.repartition(*partition_cols).withColumns(
        {
            "previous": F.max("event_ts_utc").over(_preceding_frame(user_window)),
            "count_1h": _trailing_sum("rows", user_window, hour),
            "count_24h": _trailing_sum("rows", user_window, day),
            **{
                part: _trailing_sum(f"cents.{part}", currency_window, day)
                for part in CENTS_PARTS
            },
        }
    )


def _compute_skewed_trailing_metrics(transactions: DataFrame) -> DataFrame:
    """Compute trailing metrics per distinct timestamp for users with too many rows for one task.

    Rows are partitioned by user and minute. Each partition also gets replicas of the minutes one
    hour and one day earlier, where its trailing windows start. The full minutes in between come
    from per-minute totals.
    """
    minute = time_slot("event_ts_utc", _MINUTE).alias("minute")
    agg_exprs = [F.count("*").alias("rows"), sum_cents("amount").alias("cents")]
    replicated = (
        transactions.groupBy(*_INSTANT_KEY)
        .agg(*agg_exprs)
        .withColumn("shift", F.explode(F.lit([0, _HOUR_MINUTES, _DAY_MINUTES])))
        .withColumn("minute", minute + F.col("shift"))
    )
    minute_totals = transactions.groupBy("user_id", minute, "currency").agg(
        *agg_exprs, F.max("event_ts_utc").alias("last")
    )
    return (
        _with_trailing_metrics(replicated, "user_id", "minute")
        .filter(F.col("shift") == 0)
        .join(
            _aggregate_intervening_minutes(minute_totals),
            ["user_id", "minute", "currency"],
        )
        .select(
            *_INSTANT_KEY,
            F.greatest("previous", "between_previous").alias("previous"),
            *[
                (F.col(name) + F.col(f"between_{name}")).alias(name)
                for name in _SUM_COLUMNS
            ],
        )
    )


def _aggregate_intervening_minutes(minute_totals: DataFrame) -> DataFrame:
    """For each minute, aggregate the earlier minutes that are not replicated to its partition."""
    user_window = Window.partitionBy("user_id").orderBy("minute")
    currency_window = Window.partitionBy("user_id", "currency").orderBy("minute")

    def intervening_sum_1h(name: str, window: WindowSpec) -> Column:
        return _trailing_sum(name, window, _HOUR_MINUTES - 1)

    def intervening_sum_24h(name: str, window: WindowSpec) -> Column:
        boundary_sum = _trailing_sum(name, window, _HOUR_MINUTES) - intervening_sum_1h(
            name, window
        )
        return _trailing_sum(name, window, _DAY_MINUTES - 1) - boundary_sum

    return minute_totals.select(
        "user_id",
        "minute",
        "currency",
        F.max("last").over(_preceding_frame(user_window)).alias("between_previous"),
        intervening_sum_1h("rows", user_window).alias("between_count_1h"),
        intervening_sum_24h("rows", user_window).alias("between_count_24h"),
        *[
            intervening_sum_24h(f"cents.{part}", currency_window).alias(
                f"between_{part}"
            )
            for part in CENTS_PARTS
        ],
    )


def _preceding_frame(window: WindowSpec, offset: int = 0) -> WindowSpec:
    """Return the range frame of all rows more than ``offset`` before the current row."""
    return window.rangeBetween(Window.unboundedPreceding, -offset - 1)


def _trailing_sum(name: str, window: WindowSpec, span: int) -> Column:
    """Sum a column over the strictly earlier rows within ``span``.

    Spark recomputes a sliding frame for every row, which is quadratic during a burst. Subtracting
    two cumulative sums is linear.
    """
    running_sum, expired_sum = (
        F.sum(name).over(_preceding_frame(window, offset)) for offset in (0, span)
    )
    return F.coalesce(running_sum, F.lit(0)) - F.coalesce(expired_sum, F.lit(0))
