"""Exact statistics on the distribution of amounts. NaN and infinite amounts are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.columns import ceil_div, floor_div
from assayline.functions.money import (
    add_cents,
    apply_per_part,
    is_finite,
    sum_cents,
    to_amount,
)
from assayline.functions.times import period_start
from assayline.operators.gold import DAILY_KEYS
from assayline.operators.ordering import (
    magnitude_bucket,
    with_running_sums,
    select_order_statistics,
)
from assayline.operators.skew import (
    build_hot_key_predicate,
    join_materialized_lookup,
    join_lookup,
)
from assayline.session import materialize

DAILY_PERCENTILES = (25, 50, 75, 95, 99)
CLIP_SIGMAS = 3

# Limits are inclusive; this tolerance stops floating-point error from clipping boundary values.
_LIMIT_TOLERANCE = 1e-12


def compute_daily_percentiles(silver_df: DataFrame) -> DataFrame:
    """Compute the min, max and linearly interpolated percentiles per date and currency."""
    row_count = F.col("row_count")
    positions = {"min_amount": F.lit(1), "max_amount": row_count}
    for pct in DAILY_PERCENTILES:
        positions[f"below_{pct}"] = floor_div((row_count - 1) * pct, 100) + 1
        positions[f"above_{pct}"] = ceil_div((row_count - 1) * pct, 100) + 1

    def interpolate_percentile(pct: int) -> Column:
        lower = F.col(f"below_{pct}")
        upper = F.col(f"above_{pct}")
        return (lower + (upper - lower) * ((row_count - 1) * pct % 100 / 100)).alias(
            f"p{pct}"
        )

    return select_order_statistics(
        silver_df.filter(is_finite("amount")), DAILY_KEYS, "amount", positions
    ).select(
        *DAILY_KEYS,
        row_count.alias("tx_count"),
        "min_amount",
        *map(interpolate_percentile, DAILY_PERCENTILES),
        "max_amount",
    )


def compute_weekly_drift(silver_df: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance of weekly amounts from each currency's first week."""
    group_keys = ["currency", "week_start"]
    counts_df = (
        silver_df.filter(is_finite("amount"))
        .groupBy("currency", period_start("event_date", "WEEK").alias("week"), "amount")
        .count()
    )
    counts_df = materialize(counts_df, "weekly-amounts")
    weeks_df = counts_df.groupBy("currency").agg(F.collect_set("week").alias("weeks"))

    # Replicate the baseline's distinct amounts to every later week for comparison.
    is_baseline = F.col("week") == F.array_min("weeks")
    comparison_weeks = F.when(is_baseline, F.array_remove("weeks", F.col("week")))
    paired_df = join_materialized_lookup(counts_df, weeks_df, ["currency"]).select(
        "currency",
        F.explode(comparison_weeks.otherwise(F.array("week"))).alias("week_start"),
        "amount",
        F.when(is_baseline, 0).otherwise(F.col("count")).alias("own"),
        F.when(is_baseline, F.col("count")).otherwise(0).alias("base"),
    )
    frequencies_df = paired_df.groupBy(*group_keys, "amount").agg(
        F.sum("own").alias("own"), F.sum("base").alias("base")
    )

    skew_bucket = F.when(
        build_hot_key_predicate(paired_df, group_keys), magnitude_bucket("amount")
    )
    cdf_diff = F.col("running_own") / F.col("group_own") - F.col(
        "running_base"
    ) / F.col("group_base")
    return (
        with_running_sums(
            frequencies_df, group_keys, ["amount"], skew_bucket, ["own", "base"]
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("own").alias("tx_count"),
            F.sum("base").alias("baseline_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
    )


def compute_monthly_concentration(silver_df: DataFrame) -> DataFrame:
    """Compute the concentration of volume among users for each month and currency.

    Returns the share of the top 1% of users, the fewest users who account for half the volume,
    and the Gini coefficient. Users with equal totals are aggregated into a single tier.
    """
    group_keys = ["month_start", "currency"]
    tiers_df = (
        silver_df.groupBy(
            period_start("event_date", "MONTH").alias(group_keys[0]),
            "currency",
            "user_id",
        )
        .agg(sum_cents("amount").alias("cents"))
        .filter(to_amount("cents") > 0)
        .groupBy(*group_keys, "cents")
        .agg(F.count("*").alias("users"), add_cents("cents").alias("volume"))
    )
    tiers_df = materialize(tiers_df, "volume-levels")
    skew_bucket = F.when(
        build_hot_key_predicate(tiers_df, group_keys),
        -magnitude_bucket(to_amount("cents")),
    )
    ranked_df = with_running_sums(
        tiers_df, group_keys, [F.desc("cents")], skew_bucket, ["users", "volume"]
    )

    cents = F.col("cents")
    user_count = F.col("users")
    volume = F.col("volume")
    users_above = F.col("running_users") - user_count
    users_below = F.col("group_users") - F.col("running_users")
    twice_gap_to_half = apply_per_part(
        lambda group_total, running_total, tier_total: group_total
        - 2 * (running_total - tier_total),
        "group_volume",
        "running_volume",
        volume,
    )

    def clamp_to_tier_size(users_needed: Column) -> Column:
        return F.least(F.greatest(users_needed, F.lit(0)), user_count)

    top_percent_users = clamp_to_tier_size(ceil_div("group_users", 100) - users_above)
    users_for_half = F.when(
        F.col("group_volume.oversized") == 0,
        clamp_to_tier_size(ceil_div(twice_gap_to_half["exact"], 2 * cents["exact"])),
    ).otherwise(
        F.ceil(clamp_to_tier_size(to_amount(twice_gap_to_half) / 2 / to_amount(cents)))
    )
    users_for_half = F.when(to_amount(twice_gap_to_half) > 0, users_for_half).otherwise(
        0
    )

    def weighted_sum(values: Column, weight: Column) -> Column:
        return to_amount(apply_per_part(lambda part: F.sum(part * weight), values))

    total_amount = to_amount(add_cents(volume))
    gini_numerator = weighted_sum(volume, users_below - users_above)
    return ranked_df.groupBy(*group_keys).agg(
        F.sum(user_count).alias("user_count"),
        total_amount.alias("total_amount"),
        (weighted_sum(cents, top_percent_users) / total_amount).alias(
            "top_percent_share"
        ),
        F.sum(users_for_half).alias("users_for_half"),
        (gini_numerator / (F.sum(user_count) * total_amount)).alias("gini"),
    )


def compute_sigma_clipped_limits(
    silver_df: DataFrame, sigmas: float = CLIP_SIGMAS
) -> DataFrame:
    """Estimate the expected range of amounts per currency by sigma clipping on a log scale.

    Values more than ``sigmas`` standard deviations from the mean are removed until convergence.
    The retained values always form an interval, so each iteration filters the distinct amounts
    by a lower and an upper bound and writes one row per currency.
    """
    log_amounts_df = (
        silver_df.filter(is_finite("amount") & (F.col("amount") > 0))
        .groupBy("currency", "amount")
        .count()
        .select("currency", F.log("amount").alias("value"), "count")
    )
    log_amounts_df = materialize(log_amounts_df, "log-amounts")

    value, mean = F.col("value"), F.col("mean")
    max_deviation = sigmas * F.col("deviation")
    threshold = max_deviation * (1 + _LIMIT_TOLERANCE) + _LIMIT_TOLERANCE
    has_outliers = (F.col("lowest") < mean - threshold) | (
        F.col("highest") > mean + threshold
    )

    bounds_df = log_amounts_df.groupBy("currency").agg(
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        F.avg(value).alias("mean"),
        F.sum("count").alias("all_count"),
        F.lit(0).alias("rounds"),
    )
    stats_df = _compute_stats_within_bounds(log_amounts_df, bounds_df)
    while not stats_df.filter(has_outliers).isEmpty():
        next_bounds = {
            "lowest": F.greatest("lowest", mean - threshold),
            "highest": F.least("highest", mean + threshold),
            "rounds": F.col("rounds") + has_outliers.cast("int"),
        }
        stats_df = _compute_stats_within_bounds(
            log_amounts_df, stats_df.withColumns(next_bounds)
        )

    return stats_df.select(
        "currency",
        F.exp(mean).alias("typical_amount"),
        F.exp(mean - max_deviation).alias("lower_limit"),
        F.exp(mean + max_deviation).alias("upper_limit"),
        "kept_count",
        (F.col("all_count") - F.col("kept_count")).alias("removed_count"),
        "rounds",
    )


def _compute_stats_within_bounds(
    values_df: DataFrame, bounds_df: DataFrame
) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each currency's in-bounds values."""
    value, count = F.col("value"), F.col("count")
    # Center on the previous mean to avoid catastrophic cancellation in the variance.
    centered = value - F.col("origin")
    mean_shift = F.sum(count * centered) / F.sum(count)
    variance = (
        F.sum(count * centered * centered) / F.sum(count) - mean_shift * mean_shift
    )
    stddev = F.when(
        F.min(value) < F.max(value), F.sqrt(F.greatest(variance, F.lit(0.0)))
    )
    stats_df = (
        join_lookup(
            values_df, bounds_df.withColumnRenamed("mean", "origin"), ["currency"]
        )
        .filter(value.between(F.col("lowest"), F.col("highest")))
        .groupBy("currency", "origin", "all_count", "rounds")
        .agg(
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            (F.col("origin") + mean_shift).alias("mean"),
            stddev.otherwise(0.0).alias("deviation"),
            F.sum(count).alias("kept_count"),
        )
    )
    return materialize(stats_df.drop("origin"), "clipping")
