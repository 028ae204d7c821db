"""Plans that detect suspicious transactions and accounts."""

from pyspark.sql import DataFrame, SparkSession

from assayline.reports import risk, users
from assayline.sources.export import BRONZE, SILVER, read_table


def transaction_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's activity over the preceding 1 and 24 hours."""
    return risk.compute_velocity_features(read_table(spark, data_dir, SILVER))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that repeat the same user, amount and currency within a minute."""
    return risk.find_double_charges(read_table(spark, data_dir, SILVER))


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that exceed ten times the user's median amount in that currency."""
    return risk.find_amount_outliers(read_table(spark, data_dir, SILVER))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of users linked by shared transaction IDs in Bronze."""
    return users.find_linked_groups(read_table(spark, data_dir, BRONZE))
