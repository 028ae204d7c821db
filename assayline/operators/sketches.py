"""Bounded-size sketches for approximate distinct user counts, quantiles and id membership."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import is_finite
from assayline.functions.times import period_start
from assayline.operators.calendar import explode_periods
from assayline.operators.gold import DAILY_KEYS
from assayline.schemas import BINARY, DATE, LONG, STRING, schema

USER_GRAINS = ("DAY", "WEEK", "MONTH")
QUANTILE_PERCENTS = (1, 25, 50, 75, 95, 99)

# 2**15 registers take 32 KiB at most and give a standard error of 0.6%.
_HLL_BITS = 15

# The relative rank error of a reported quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# An id sets one bit in each word of one block. 16 bits per id gives about 0.1% false positives.
_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
_IDS_PER_BLOCK = 32

USER_SKETCHES_SCHEMA = schema(
    event_date=DATE, currency=STRING, tx_count=LONG, users=BINARY
)

BLOOM_FILTER_SCHEMA = schema(
    block_count=LONG, block=LONG, **dict.fromkeys(_WORD_COLUMNS, LONG)
)


def build_daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of user ids for each date and currency."""
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS)
    return silver.groupBy(*DAILY_KEYS).agg(
        F.count("*").alias("tx_count"), sketch.alias("users")
    )


def estimate_distinct_users(
    sketches: DataFrame, grains: Sequence[str] = USER_GRAINS
) -> DataFrame:
    """Merge daily sketches to estimate the distinct users per period and currency."""
    return (
        explode_periods(sketches, grains)
        .groupBy("grain", "period_start", "currency")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_monthly_quantiles(
    silver: DataFrame, percents: Sequence[int] = QUANTILE_PERCENTS
) -> DataFrame:
    """Estimate percentiles of the finite amounts per month and currency in a single pass."""
    quantiles = F.percentile_approx(
        "amount", [pct / 100 for pct in percents], _QUANTILE_ACCURACY
    )
    quantile_map = F.map_from_arrays(F.lit(list(percents)), "amounts")
    return (
        silver.filter(is_finite("amount"))
        .groupBy(period_start("event_date", "MONTH").alias("month_start"), "currency")
        .agg(F.count("*").alias("tx_count"), quantiles.alias("amounts"))
        .select("*", F.explode(quantile_map).alias("pct", "approx_amount"))
        .select("month_start", "currency", "pct", "tx_count", "approx_amount")
    )


def build_bloom_filter(transactions: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of transaction ids, as a table with one row per block.

    The filter is built by an aggregation and probed by a join, so it never has to fit in the
    memory of one machine. It takes 2.5 bytes per id before compression.
    """
    block_count = transactions.count() // _IDS_PER_BLOCK + 1
    return (
        transactions.groupBy(_block_index(block_count).alias("block"))
        .agg(*[F.bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS])
        .withColumn("block_count", F.lit(block_count))
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` to rows with distinct ids. There are no false negatives."""
    first_block = bloom_filter.select("block_count").first()
    if first_block is None:
        return df.withColumn("maybe_seen", F.lit(False))
    all_bits_set = reduce(
        and_, [F.col(word).bitwiseAND(_bit_mask(word)) != 0 for word in _WORD_COLUMNS]
    )
    return (
        df.withColumn("block", _block_index(first_block.block_count))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, all_bits_set.eqNullSafe(True).alias("maybe_seen"))
    )


def _block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(block_count))


def _bit_mask(word: str) -> Column:
    """Return an id's bit mask for ``word``. A second hash supplies a 6-bit position per word."""
    position = F.shiftright(
        F.xxhash64("transaction_id", F.lit(1)), 6 * _WORD_COLUMNS.index(word)
    )
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )
