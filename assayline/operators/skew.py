"""Hot key detection and skew-aware joins.

Two session settings tune performance without affecting results:

* ``spark.assayline.hotKeyRows``: a key with more rows than this is split across tasks.
* ``spark.assayline.broadcastBytes``: the maximum size of a broadcast lookup table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from assayline.functions.columns import sum_or_zero
from assayline.session import materialize

HOT_KEY_ROWS_CONF = "spark.assayline.hotKeyRows"
BROADCAST_BYTES_CONF = "spark.assayline.broadcastBytes"

_DEFAULT_HOT_KEY_ROWS = 250_000
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_WORD = 48
_MIN_WORDS = 1024

# Hot key hashes are truncated to this many bits, which caps their table at 32 MiB.
_HOT_HASH_BITS = 22


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Eagerly count the rows per key and return a predicate that matches hot keys.

    The predicate runs as a broadcast join and matches every hot key, however many there are. Hash
    collisions cause rare false positives, but splitting those keys does not affect results.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    truncate = partial(F.shiftrightunsigned, numBits=64 - _HOT_HASH_BITS)
    counts = df.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = counts.filter(F.col("count") > threshold).select(
        truncate("key_hash").alias("_hot_hash")
    )
    hot_hashes = hot_keys.distinct().toArrow()
    if not len(hot_hashes):
        return F.lit(False)
    return truncate(key_hash).isin(F.broadcast(spark.createDataFrame(hot_hashes)))


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salts per hot key, sized to spread it across all shuffle partitions."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Eagerly estimate the size of ``df`` and return whether it fits the broadcast threshold."""
    row_bytes = sum((_estimate_field_bytes(field) for field in df.schema), F.lit(16))
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= _get_broadcast_threshold(df)


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> DataFrame:
    """Return the rows of ``stored`` whose keys are in ``incoming``, plus some false positives.

    A Bloom filter is applied while the stored table is scanned, so a batch never shuffles the full
    history. Only the filter's non-zero words are broadcast, and its size is capped by the
    broadcast threshold. At the default threshold, the false positive rate is 1 in 2,000 for a
    batch of a million keys, and 1 in 40 for ten million.
    """
    word_count = max(_get_broadcast_threshold(stored) // _BYTES_PER_WORD, _MIN_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, word_count)
    # shiftleft uses only the lowest six bits of the shift amount.
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, F.hash(key_hash, F.lit(n))) for n in range(3)
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_filter = incoming.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return stored.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, with a ``lookup`` that has few rows per key.

    Uses a broadcast join if the lookup is small enough, and a salted join otherwise. The lookup is
    read twice, so pass a stored or materialized DataFrame. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.
    """
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by salting the hot keys and replicating their lookup rows once per salt."""
    salt_count = F.when(
        build_hot_key_predicate(df, keys), get_salt_count(df)
    ).otherwise(1)
    # Hashing the input partition id spreads identical rows across salts and, unlike a random
    # salt, is deterministic across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), salt_count)
    replicated = lookup.withColumn("_salt", F.sequence(F.lit(0), salt_count - 1))
    replicated = replicated.withColumn("_salt", F.explode("_salt"))
    return (
        df.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize an expensive lookup before :func:`join_lookup` to avoid computing it twice."""
    return join_lookup(df, materialize(lookup, "lookup"), keys, how)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) + 16
    return F.lit(16)
