"""As-of join of transactions to the exchange rate in effect at their event time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.money import is_finite
from assayline.functions.times import time_slot
from assayline.operators.skew import join_materialized_lookup

_RATE_BUCKET_INTERVAL = timedelta(hours=1)


def with_usd_rate(transactions: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add ``usd_rate``: the latest valid quote at or before the event time, or null if none exists.

    This as-of join never sorts the transactions. Quotes are exploded into the hourly buckets in
    which they are in effect, and each transaction picks from the one or two in its bucket.
    """
    quotes = (
        fx_rates.filter(is_finite("usd_rate") & (F.col("usd_rate") > 0))
        .groupBy("currency", "quoted_at")
        .agg(F.max("usd_rate").alias("usd_rate"))
    )
    # Transactions after the latest quote use that quote's bucket.
    last_hour = F.lit(
        quotes.agg(F.max(time_slot("quoted_at", _RATE_BUCKET_INTERVAL))).first()[0]
    ).cast("long")
    next_quoted_at = F.lead("quoted_at").over(
        Window.partitionBy("currency").orderBy("quoted_at")
    )
    hourly_quotes = (
        quotes.withColumn(
            "until",
            F.coalesce(time_slot(next_quoted_at, _RATE_BUCKET_INTERVAL), last_hour),
        )
        .withColumn(
            "_hour",
            F.explode(
                F.sequence(time_slot("quoted_at", _RATE_BUCKET_INTERVAL), "until")
            ),
        )
        .groupBy("currency", "_hour")
        .agg(F.collect_list(F.struct("quoted_at", "usd_rate")).alias("_quotes"))
    )

    bucketed = transactions.withColumn(
        "_hour", F.least(time_slot("event_ts_utc", _RATE_BUCKET_INTERVAL), last_hour)
    )
    prior_quotes = F.filter(
        "_quotes", lambda quote: quote["quoted_at"] <= F.col("event_ts_utc")
    )
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(
        F.array_max(prior_quotes)["usd_rate"]
    )
    joined = join_materialized_lookup(
        bucketed, hourly_quotes, ["currency", "_hour"], "left"
    )
    return joined.select(*transactions.columns, rate.alias("usd_rate"))
