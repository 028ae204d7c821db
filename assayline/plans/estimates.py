"""Plans that compute approximate results from sketches, within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators import sketches
from assayline.operators.validation import clean, is_blank
from assayline.plans.workspace import open_lake
from assayline.sources.export import BRONZE, SILVER, read_table
from assayline.streaming.heavy_users import heavy_users_table, start_heavy_users
from assayline.streaming.queries import run_jobs


def approx_distinct_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a sketch per date and currency, then estimate distinct users by day, week and month."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    sketch_table = lake.gold_table(
        "user_sketches", sketches.USER_SKETCHES_SCHEMA, partition_by=None
    )
    sketch_table.overwrite(sketches.build_daily_user_sketches(lake.silver.read()))
    return sketches.estimate_distinct_users(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount percentiles per currency, with a rank error of at most 0.05%."""
    return sketches.estimate_monthly_quantiles(read_table(spark, data_dir, SILVER))


def approx_heavy_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream Silver and return heavy hitters: users with about 1% or more of a week's rows."""
    lake = open_lake(spark, data_dir, work_dir, SILVER)
    run_jobs(lake, start_heavy_users)
    return heavy_users_table(lake).read()


def approx_seen_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of Silver IDs and test each Bronze ID for possible membership."""
    lake = open_lake(spark, data_dir, work_dir, BRONZE, SILVER)
    bloom_table = lake.table(
        "silver/id_filter", sketches.BLOOM_FILTER_SCHEMA, partition_by=None
    )
    bloom_table.overwrite(sketches.build_bloom_filter(lake.silver.read()))
    bronze_ids_df = (
        clean(lake.bronze.read())
        .filter(~is_blank("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.count("*").alias("copy_count"))
    )
    return sketches.probe_bloom_filter(bronze_ids_df, bloom_table.read())
