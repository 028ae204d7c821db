"""Running sums and exact order statistics for groups that are too large to sort in one task.

Each group is split into buckets covering consecutive ranges of its sort order. Buckets are sorted
independently, and a small table of bucket totals provides each bucket's starting offset.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.functions.columns import ColumnOrName, as_column
from assayline.operators.skew import join_materialized_lookup
from assayline.session import materialize

_BUCKETS_PER_LOG_UNIT = 256


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Map finite values monotonically to log-scale bucket ids. Each bucket is about 0.4% wide."""
    value = as_column(value).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def with_range_bucket(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order_by`` and add the bucket id as ``band``.

    Buckets are evenly sized regardless of the value distribution. Spark resamples the boundaries
    on each evaluation, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn("band", F.spark_partition_id())


def with_previous_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_hot: Column
) -> DataFrame:
    """Add ``previous_<c>``, the lagged value within the group, for each ``c`` in ``order_by``.

    Groups matching ``is_hot`` are range-partitioned. Each bucket's last row is copied into the
    next bucket so that the lag works across bucket boundaries.
    """
    combined = df.filter(~is_hot).withColumns(
        {"band": F.lit(-1), "_lent": F.lit(False)}
    )
    skewed = df.filter(is_hot)
    sort_cols = [*keys, *order_by]
    if not skewed.isEmpty():
        bucketed = materialize(with_range_bucket(skewed, sort_cols), "ranges")
        last_rows = bucketed.groupBy("band").agg(
            F.max_by(F.struct(*df.columns), F.struct(*sort_cols)).alias("last")
        )
        boundary_rows = last_rows.select("last.*", F.col("band") + 1, F.lit(True))
        combined = combined.union(bucketed.withColumn("_lent", F.lit(False))).union(
            boundary_rows
        )

    window = Window.partitionBy(*keys, "band").orderBy(*order_by)
    lag_cols = {f"previous_{name}": F.lag(name).over(window) for name in order_by}
    return combined.withColumns(lag_cols).filter(~F.col("_lent")).drop("band", "_lent")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<m>`` and ``group_<m>`` for each measure ``m``, which must not be null.

    ``running_<m>`` is the group's cumulative sum along ``order_by``, including the current row.
    ``group_<m>`` is the group total. ``bucket`` must be non-decreasing along ``order_by``. It is
    null for groups small enough to sort in one task, which are excluded from the bucket totals.
    Struct measures are summed field by field.
    """
    dtypes = {name: df.schema[name].dataType for name in measures}
    structs = {
        name: dtype.names
        for name, dtype in dtypes.items()
        if isinstance(dtype, StructType)
    }
    fields = {
        f"{name}_{part}": F.col(name)[part]
        for name in structs
        for part in structs[name]
    }
    flat_measures = [name for name in measures if name not in structs] + list(fields)
    result = _with_running_sums(
        df.withColumns(fields), keys, order_by, bucket, flat_measures
    ).drop(*fields)
    for prefix, (name, parts) in product(("running", "group"), structs.items()):
        sum_cols = {part: f"{prefix}_{name}_{part}" for part in parts}
        struct = F.struct(
            *[F.col(column).alias(part) for part, column in sum_cols.items()]
        )
        result = result.withColumn(f"{prefix}_{name}", struct).drop(*sum_cols.values())
    return result


def _with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    bucket: Column,
    measures: Sequence[str],
) -> DataFrame:
    df = df.withColumn("_band", bucket)

    group_window = Window.partitionBy(*keys)
    preceding_frame = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.filter(F.col("_band").isNotNull())
        .groupBy(*keys, "_band")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *keys,
            "_band",
            *[
                F.sum(name).over(preceding_frame).alias(f"_before_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"_all_{name}")
                for name in measures
            ],
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(*order_by)
    running_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_sums, combined_sums = {}, {}
    for name in measures:
        running_col = f"running_{name}"
        total_col = f"group_{name}"
        bucket_sums[running_col] = F.sum(name).over(running_frame)
        bucket_sums[total_col] = F.sum(name).over(full_frame)
        combined_sums[running_col] = F.col(running_col) + F.coalesce(
            f"_before_{name}", F.lit(0)
        )
        combined_sums[total_col] = F.coalesce(f"_all_{name}", total_col)
    return (
        df.withColumns(bucket_sums)
        .join(offsets, [*keys, "_band"], "left")
        .withColumns(combined_sums)
        .drop(*offsets.columns[len(keys) :])
    )


def select_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Select exact order statistics without sorting or shuffling the input rows.

    ``positions`` maps each output column to a 1-based position in the group's ascending values,
    expressed in terms of the ``row_count`` column. The first pass counts the rows per bucket.
    The second pass processes only the buckets that contain a requested position.

    Returns one row per group, with the keys, ``row_count`` and a column per position.
    """
    df = df.select(*keys, value_col, magnitude_bucket(value_col).alias("_band"))
    count, offset = F.col("count"), F.col("_below")

    def in_range(position: Column) -> Column:
        return (offset < position) & (position <= offset + count)

    window = Window.partitionBy(*keys).orderBy("_band")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_buckets = (
        df.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "row_count": F.sum(count).over(full_frame),
                "_below": F.sum(count).over(window) - count,
            }
        )
        .filter(F.exists(F.array(*positions.values()), in_range))
        .drop("count")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    agg_exprs = [
        F.max(F.when(in_range(pos), F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return (
        join_materialized_lookup(df, target_buckets, [*keys, "_band"])
        .groupBy(*target_buckets.columns, value_col)
        .count()
        .withColumn("_below", offset + F.sum(count).over(bucket_window) - count)
        .groupBy(*keys, "row_count")
        .agg(*agg_exprs)
    )
