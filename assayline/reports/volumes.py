"""Volume reports: period rollups, daily trends, restatements, USD volume and disputes."""

from collections.abc import Sequence
from datetime import timedelta
from operator import sub

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import sum_or_zero
from assayline.functions.money import (
    add_cents,
    apply_per_part,
    is_finite,
    mean_amount,
    sum_cents,
    to_amount,
)
from assayline.functions.times import period_start
from assayline.operators import gold
from assayline.operators.calendar import get_date_bounds, explode_periods
from assayline.operators.exchange import with_usd_rate
from assayline.session import materialize

ROLLUP_GRAINS = ("WEEK", "MONTH", "QUARTER")
ALL_CURRENCIES = "*"
MATURITY_DAYS = (7, 14, 30, 45)

# Time between the end of a day and its accounting close.
CLOSING_DELAY = timedelta(hours=2)


def compute_period_rollup(silver: DataFrame) -> DataFrame:
    """Compute weekly, monthly and quarterly aggregates per currency and across all currencies.

    Distinct user counts are exact at every level. All-currency rows have null amounts, since
    amounts in different currencies cannot be summed.
    """
    # Days that share a week and a month fall in the same period at every grain, so they can be
    # pre-aggregated.
    segment_start = F.greatest(
        *[period_start("event_date", grain) for grain in ROLLUP_GRAINS]
    )
    totals = gold.user_totals(silver, [segment_start.alias("event_date"), "currency"])

    group_keys = ("grain", "period_start", "currency")
    # Repartition by user so the six exploded rows per total are aggregated without another shuffle.
    per_user = (
        explode_periods(totals.repartition("user_id"), ROLLUP_GRAINS)
        .withColumn("currency", F.explode(F.array("currency", F.lit(ALL_CURRENCIES))))
        .groupBy(*group_keys, "user_id")
        .agg(*gold.sum_columns("cents", "tx_count", "finite_count"))
    )
    is_single_currency = F.col("currency") != ALL_CURRENCIES
    return gold.aggregate_user_totals(per_user, group_keys).select(
        *group_keys,
        F.when(is_single_currency, F.col("total_amount")).alias("total_amount"),
        "tx_count",
        F.when(is_single_currency, F.col("avg_amount")).alias("avg_amount"),
        "distinct_users",
    )


def compute_daily_trend(silver: DataFrame) -> DataFrame:
    """Build a zero-filled daily volume series per currency.

    Includes the 7-day moving average, week-over-week change and month-to-date total.
    """
    daily_totals = silver.groupBy(*gold.DAILY_KEYS).agg(
        F.count("*").alias("tx_count"), sum_cents("amount").alias("cents")
    )
    daily_totals = materialize(daily_totals, "daily-volume")
    date_spine = F.explode(F.sequence(*get_date_bounds(daily_totals)))
    series = (
        daily_totals.select("currency")
        .distinct()
        .withColumn("event_date", date_spine)
        .join(daily_totals, list(gold.DAILY_KEYS), "left")
        .fillna(0, "tx_count")
        .withColumn("cents", apply_per_part(F.zeroifnull, "cents"))
    )

    currency_window = Window.partitionBy("currency").orderBy("event_date")
    rolling_window = currency_window.rowsBetween(-6, 0)
    month_window = Window.partitionBy("currency", period_start("event_date", "MONTH"))
    week_ago_cents = F.lag("cents", 7).over(currency_window)
    week_change = F.try_divide(
        to_amount(apply_per_part(sub, "cents", week_ago_cents)),
        to_amount(week_ago_cents),
    )
    return series.select(
        *gold.DAILY_KEYS,
        "tx_count",
        to_amount("cents").alias("total_amount"),
        mean_amount(
            add_cents("cents", rolling_window), F.count("*").over(rolling_window)
        ).alias("avg_7d"),
        week_change.alias("week_change"),
        to_amount(add_cents("cents", month_window.orderBy("event_date"))).alias(
            "month_to_date"
        ),
    )


def find_restatements(
    silver: DataFrame, closing_delay: timedelta = CLOSING_DELAY
) -> DataFrame:
    """Compare closing and final totals for each date and currency with post-close arrivals."""
    close_ts = F.date_add("event_date", 1).cast("timestamp") + closing_delay
    is_on_time = F.col("ingested_at") < close_ts
    return (
        silver.groupBy(*gold.DAILY_KEYS, "user_id")
        .agg(
            F.count_if(is_on_time).alias("closed_rows"),
            sum_cents("amount", where=is_on_time).alias("closed_cents"),
            F.count("*").alias("final_rows"),
            sum_cents("amount").alias("final_cents"),
            F.max("ingested_at").alias("settled_at"),
        )
        .groupBy(*gold.DAILY_KEYS)
        .agg(
            F.sum("closed_rows").alias("closed_tx_count"),
            to_amount(add_cents("closed_cents")).alias("closed_amount"),
            F.sum("final_rows").alias("final_tx_count"),
            to_amount(add_cents("final_cents")).alias("final_amount"),
            F.count_if(F.col("closed_rows") == 0).alias("added_users"),
            F.max("settled_at").alias("settled_at"),
        )
        .filter(F.col("final_tx_count") > F.col("closed_tx_count"))
    )


def compute_usd_volume(silver: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute daily total and top-user volume in USD, using FX rates as of event time."""
    transactions = silver.select(*gold.DAILY_KEYS, "user_id", "amount", "event_ts_utc")
    return (
        with_usd_rate(transactions.filter(is_finite("amount")), fx_rates)
        .groupBy("event_date", "user_id")
        .agg(
            F.count("usd_rate").alias("priced"),
            F.count_if(F.isnull("usd_rate")).alias("unpriced"),
            F.sum(F.col("amount") * F.col("usd_rate")).alias("usd"),
        )
        .groupBy("event_date")
        .agg(
            F.sum("priced").alias("priced_count"),
            F.sum("unpriced").alias("unpriced_count"),
            sum_or_zero("usd").alias("total_usd"),
            F.max("usd").alias("top_user_usd"),
        )
    )


def with_disputed(transactions: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add a ``disputed`` flag that is true if the transaction has at least one chargeback."""
    disputed_ids = (
        chargebacks.select("transaction_id")
        .distinct()
        .withColumn("disputed", F.lit(True))
    )
    return transactions.join(disputed_ids, "transaction_id", "left").fillna(
        False, "disputed"
    )


def compute_weekly_dispute_rates(
    silver: DataFrame, chargebacks: DataFrame
) -> DataFrame:
    """Compute the dispute rate and the volume net of disputes per week and currency."""
    is_disputed = F.col("disputed")
    return (
        with_disputed(silver, chargebacks)
        .groupBy(period_start("event_date", "WEEK").alias("week_start"), "currency")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(is_disputed).alias("disputed_count"),
            (F.count_if(is_disputed) / F.count("*")).alias("dispute_rate"),
            to_amount(sum_cents("amount", where=is_disputed)).alias("disputed_amount"),
            to_amount(sum_cents("amount", where=~is_disputed)).alias("net_amount"),
        )
    )


def compute_dispute_maturity(
    silver: DataFrame, chargebacks: DataFrame, horizons: Sequence[int] = MATURITY_DAYS
) -> DataFrame:
    """Compute each week's dispute rate at each horizon, in calendar days from the event date.

    Disputes take weeks to arrive, so recent weeks have understated rates. Comparing weeks at the
    same horizon removes this bias. A horizon is ``complete`` once the chargeback feed has passed
    it for all seven days of the week.
    """
    reports = chargebacks.select(
        "transaction_id", F.to_date("reported_at").alias("reported")
    )
    _, last_report_date = get_date_bounds(reports, "reported")
    first_reports = reports.groupBy("transaction_id").agg(
        F.min("reported").alias("reported")
    )
    counts_by_delay = (
        silver.join(first_reports, "transaction_id", "left")
        .groupBy(
            period_start("event_date", "WEEK").alias("week_start"),
            F.datediff("reported", "event_date").alias("delay"),
        )
        .count()
    )

    horizon = F.col("horizon_days")
    disputed_count = sum_or_zero(F.when(F.col("delay") <= horizon, F.col("count")))
    is_complete = F.date_add("week_start", horizon + 6) < last_report_date
    return (
        counts_by_delay.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy("week_start", "horizon_days")
        .agg(F.sum("count").alias("tx_count"), disputed_count.alias("disputed_count"))
        .withColumn("dispute_rate", F.col("disputed_count") / F.col("tx_count"))
        .withColumn("complete", is_complete.eqNullSafe(True))
    )
