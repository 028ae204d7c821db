"""Timeliness reports: ingestion lag, watermark and dedup TTL tuning, clock offsets and outages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.columns import ceil_div, floor_div, sum_or_zero
from assayline.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    time_slot,
)
from assayline.operators.dedup import collect_arrival_histories, deduplicate_history
from assayline.operators.lateness import (
    compute_watermarks,
    compute_high_water_marks,
    is_late,
)
from assayline.operators.ordering import select_order_statistics
from assayline.operators.skew import join_materialized_lookup, join_lookup
from assayline.operators.validation import get_valid_rows
from assayline.session import materialize
from assayline.settings import DEFAULT_LATENESS, ValidationRules

CANDIDATE_DELAY_MINUTES = (10, 30, 60, 120, 360, 1440)
CANDIDATE_TTL_HOURS = (1, 2, 6, 24, 72)
LAG_PERCENTILES = (50, 95, 99)
MAX_ARRIVAL_GAP = timedelta(minutes=30)


def compute_hourly_lag(
    silver: DataFrame, delay_threshold: timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag, in seconds, per arrival hour."""
    lags = silver.select(
        F.date_trunc("hour", "ingested_at").alias("arrival_hour"),
        micros_between("event_ts_utc", "ingested_at").alias("lag"),
    )
    positions = {
        f"p{pct}": ceil_div(F.col("row_count") * pct, 100) for pct in LAG_PERCENTILES
    }
    tail_stats = lags.groupBy("arrival_hour").agg(
        F.max("lag").alias("max"),
        F.count_if(F.col("lag") >= to_micros(delay_threshold)).alias("delayed_rows"),
        F.count_if(F.col("lag") < 0).alias("early_rows"),
    )
    return (
        select_order_statistics(lags, ["arrival_hour"], "lag", positions)
        .join(tail_stats, "arrival_hour")
        .select(
            "arrival_hour",
            F.col("row_count").alias("tx_count"),
            *[
                (F.col(name) / 1e6).alias(f"{name}_seconds")
                for name in (*positions, "max")
            ],
            "delayed_rows",
            "early_rows",
        )
    )


def evaluate_watermark_delays(
    bronze: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    rules: ValidationRules = ValidationRules(),
) -> DataFrame:
    """Count the rows and whole transactions that each watermark delay, in minutes, would drop."""
    valid_rows = get_valid_rows(bronze, rules).select(
        "transaction_id", "batch_id", "event_ts_utc"
    )
    lags = join_materialized_lookup(
        valid_rows, compute_high_water_marks(valid_rows), ["batch_id"]
    ).select(
        "transaction_id",
        micros_between("event_ts_utc", "newest_before").alias("behind"),
    )
    per_transaction = lags.groupBy("transaction_id").agg(
        F.count("*").alias("copies"),
        *[
            F.count_if(F.col("behind") >= to_micros(timedelta(minutes=delay))).alias(
                f"late_{delay}"
            )
            for delay in delays
        ],
    )

    def build_delay_metrics(delay: int) -> Column:
        late_count = F.col(f"late_{delay}")
        return F.struct(
            F.lit(delay).alias("delay_minutes"),
            sum_or_zero(late_count).alias("late_rows"),
            F.try_divide(F.sum(late_count), F.sum("copies")).alias("late_share"),
            F.count_if(late_count == F.col("copies")).alias("lost_transactions"),
        )

    return per_transaction.agg(
        F.array(*map(build_delay_metrics, delays)).alias("all")
    ).select(F.inline("all"))


def evaluate_dedup_ttls(
    bronze: DataFrame,
    horizons: Sequence[int] = CANDIDATE_TTL_HOURS,
    rules: ValidationRules = ValidationRules(),
    lateness: timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Count the ids whose duplicates would be missed under each deduplication TTL, in hours.

    Uses the same deduplication logic as the Silver job. ``repeated_ids`` counts the ids at risk:
    those that arrive on time in more than one batch.
    """
    valid_rows = get_valid_rows(bronze, rules)
    watermarked = join_materialized_lookup(
        valid_rows,
        compute_watermarks(compute_high_water_marks(valid_rows), lateness),
        ["batch_id"],
    )
    duplicate_histories = collect_arrival_histories(
        watermarked.filter(~is_late())
    ).filter(F.size("history") > 1)

    def build_ttl_metrics(ttl_hours: int) -> Column:
        missed_count = F.count_if(
            F.size(deduplicate_history(timedelta(hours=ttl_hours))) > 1
        )
        return F.struct(
            F.lit(ttl_hours).alias("horizon_hours"),
            F.count("*").alias("repeated_ids"),
            missed_count.alias("missed_ids"),
            F.try_divide(missed_count, F.count("*")).alias("missed_share"),
        )

    return duplicate_histories.agg(
        F.array(*map(build_ttl_metrics, horizons)).alias("all")
    ).select(F.inline("all"))


def estimate_clock_offsets(
    bronze: DataFrame, rules: ValidationRules = ValidationRules()
) -> DataFrame:
    """Find the most common lag, rounded to whole hours, per currency and timestamp format.

    Rows usually arrive within seconds. If LOCAL timestamps, which have no time zone, mostly lag by
    three hours, their producers' clocks are at UTC-3 and the rows are wrongly dropped as late.
    """
    raw_timestamp = F.col("timestamp")
    timestamp_format = (
        F.when(raw_timestamp.endswith("Z"), "UTC")
        .when(raw_timestamp.rlike(r"[+-]\d\d:\d\d$"), "OFFSET")
        .when(raw_timestamp.contains(":"), "LOCAL")
        .otherwise("NO_CLOCK")
    )
    hour_micros = to_micros(timedelta(hours=1))
    lag_hours = floor_div(
        micros_between("event_ts_utc", "ingested_at") + hour_micros // 2, hour_micros
    )
    most_common_lag = F.min_by("lag_hours", F.struct(-F.col("count"), "lag_hours"))
    return (
        get_valid_rows(bronze, rules)
        .groupBy(
            "currency",
            timestamp_format.alias("time_style"),
            lag_hours.alias("lag_hours"),
        )
        .count()
        .groupBy("currency", "time_style")
        .agg(
            F.sum("count").alias("row_count"),
            most_common_lag.alias("usual_lag_hours"),
            (F.max("count") / F.sum("count")).alias("usual_share"),
        )
    )


def outages(
    silver: DataFrame, quarantine: DataFrame, max_gap: timedelta = MAX_ARRIVAL_GAP
) -> DataFrame:
    """Find ingestion gaps longer than ``max_gap`` and count the rows that each one delayed."""
    arrivals = silver.select("ingested_at").union(quarantine.select("ingested_at"))
    # An outage cannot fit inside a slot of length max_gap, so only each slot's first and last
    # arrival matter. The window is unpartitioned because it processes only one row per slot.
    gaps = (
        arrivals.groupBy(time_slot("ingested_at", max_gap).alias("slot"))
        .agg(
            F.min("ingested_at").alias("silent_until"),
            F.max("ingested_at").alias("last"),
        )
        .select(
            F.lag("last").over(Window.orderBy("slot")).alias("silent_from"),
            "silent_until",
        )
        .filter(F.col("silent_until") > F.col("silent_from") + max_gap)
    )
    gaps = materialize(gaps, "outages")

    gap_dates = F.sequence(F.to_date("silent_from"), F.to_date("silent_until"))
    event_ts = F.col("event_ts_utc")
    ingested_at = F.col("ingested_at")
    events = silver.select(F.to_date(event_ts).alias("day"), event_ts, ingested_at)
    delayed_counts = (
        join_lookup(events, gaps.withColumn("day", F.explode(gap_dates)), ["day"])
        .filter((event_ts > F.col("silent_from")) & (event_ts < F.col("silent_until")))
        .filter(ingested_at >= F.col("silent_until"))
        .groupBy("silent_from")
        .count()
    )
    return gaps.join(delayed_counts, "silent_from", "left").select(
        "silent_from",
        "silent_until",
        seconds_between("silent_from", "silent_until").alias("silent_seconds"),
        F.coalesce("count", F.lit(0)).alias("held_up_rows"),
    )
