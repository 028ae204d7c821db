"""User segmentation by transaction frequency, amount and time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.money import log_amount
from assayline.session import cached, materialize

NUM_SEGMENTS = 4
FEATURES = ("log_count", "spend_level", "night_share")
NIGHT_END_HOUR = 6

# k-means converges to a local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 4

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def user_features(silver: DataFrame) -> DataFrame:
    """Compute per-user features from transactions with a finite, positive amount.

    ``spend_level`` is the mean log amount relative to the mean of each row's currency, which makes
    users comparable across currencies.
    """
    totals = (
        silver.withColumn("size", log_amount("amount"))
        .filter(F.isnotnull("size"))
        .groupBy("user_id", "currency")
        .agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.count_if(F.hour("event_ts_utc") < NIGHT_END_HOUR).alias("at_night"),
        )
    )
    totals = materialize(totals, "user-habits")
    currency_means = totals.groupBy("currency").agg(
        (F.sum("size") / F.sum("rows")).alias("usual")
    )
    tx_count = F.sum("rows")
    # Silver contains only the allowed currencies, which bounds the broadcast size.
    return (
        totals.join(F.broadcast(currency_means), "currency")
        .groupBy("user_id")
        .agg(
            F.log(tx_count).alias("log_count"),
            (F.sum(F.col("size") - F.col("rows") * F.col("usual")) / tx_count).alias(
                "spend_level"
            ),
            (F.sum("at_night") / tx_count).alias("night_share"),
        )
    )


def segment_users(silver: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster users with k-means on standardised features. Segment 0 is the least active."""
    users = materialize(user_features(silver), "user-features")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    scaled = _standardise_features(users)
    with cached(
        users.select(array_to_vector(F.array(*scaled)).alias("features"))
    ) as vectors:
        k_means = KMeans(k=num_segments, maxIter=50, tol=5e-3)
        models = [
            k_means.setSeed(seed).fit(vectors) for seed in range(_NUM_INITIALISATIONS)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    distances = F.array(
        *[sum((x - c) ** 2 for x, c in zip(scaled, centre)) for centre in centres]
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))


def _standardise_features(users: DataFrame) -> list[Column]:
    stats = users.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
