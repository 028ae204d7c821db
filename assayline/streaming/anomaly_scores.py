"""Score each new Silver transaction for anomalies, then update the user's profile with it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayline.models import anomalies
from assayline.session import cached
from assayline.sources.lake import Lake
from assayline.sources.tables import Table
from assayline.sources.user_tables import UserTable
from assayline.streaming.epochs import Epoch, EpochJob


def get_anomaly_scores_table(lake: Lake) -> Table:
    return lake.gold_table("anomaly_scores", anomalies.SCORES_SCHEMA)


def get_user_profiles_table(lake: Lake) -> UserTable:
    return UserTable(
        lake, "user_profiles", anomalies.PROFILES_SCHEMA, anomalies.PROFILE_KEY
    )


def start_anomaly_scores(lake: Lake) -> list[StreamingQuery]:
    """Append a score for every Silver row. Scores and profiles are committed together."""
    job = EpochJob(lake, "anomaly_scores")
    transactions = job.follow(lake.silver).drop("timestamp", "ingested_at")
    return [job.start(transactions, partial(_stage_batch, lake), cache=True)]


def _stage_batch(lake: Lake, batch: DataFrame, epoch: Epoch) -> None:
    profiles_table = get_user_profiles_table(lake)
    with cached(anomalies.aggregate_by_slot(batch)) as slot_stats:
        profiles = profiles_table.read_users(slot_stats.select("user_id").distinct())
        epoch.append(
            get_anomaly_scores_table(lake), anomalies.score(batch, profiles, slot_stats)
        )
        profiles_table.upsert(
            epoch, anomalies.update_profiles(profiles, slot_stats), epoch.number
        )
