"""Plans that train a model on Silver and generate predictions.

The default dates hold out the end of the first quarter of 2024. Pass your own for other periods.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from assayline.models.chargebacks import score_chargeback_risk
from assayline.models.churn import score_churn_risk
from assayline.models.forecast import forecast_week
from assayline.models.segments import segment_users
from assayline.sources.export import CHARGEBACKS, SILVER, read_table

RISK_SPLIT = datetime(2024, 3, 4, tzinfo=UTC)
CHURN_SPLIT = datetime(2024, 3, 18, tzinfo=UTC)
FORECAST_START = datetime(2024, 3, 25, tzinfo=UTC)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by transaction frequency, amount and time of day."""
    return segment_users(read_table(spark, data_dir, SILVER))


def chargeback_risk_scores(
    spark: SparkSession, data_dir: str, split: datetime = RISK_SPLIT
) -> DataFrame:
    """Score chargeback risk for transactions from ``split`` onward, training on earlier ones."""
    silver_df = read_table(spark, data_dir, SILVER)
    return score_chargeback_risk(
        silver_df, read_table(spark, data_dir, CHARGEBACKS), split
    )


def user_churn_scores(
    spark: SparkSession, data_dir: str, split: datetime = CHURN_SPLIT
) -> DataFrame:
    """Predict each known user's probability of not transacting in the 14 days from ``split``."""
    return score_churn_risk(read_table(spark, data_dir, SILVER), split)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual transaction counts per currency for 168 hours from ``start``."""
    return forecast_week(read_table(spark, data_dir, SILVER), start)
