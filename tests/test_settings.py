from datetime import timedelta
from types import SimpleNamespace

import pytest

from assayline.session import new_scratch_path
from assayline.settings import ValidationRules, Settings
from assayline.sources.lake import Lake
from assayline.sources.tables import Table


def get_storage_paths(lake):
    table_paths = [
        value.path for value in vars(lake).values() if isinstance(value, Table)
    ]
    return [*table_paths, *map(lake.checkpoint, ("bronze", "silver", "gold"))]


def test_currency_lists_are_normalised():
    assert ValidationRules(" ars, usd,,BRL ").currencies == ("ARS", "USD", "BRL")


@pytest.mark.parametrize(
    "environ",
    [
        {"ALLOWED_CURRENCIES": " , "},
        {"GOLD_MODE": "hourly"},
        {"STRICT_VALIDATION": "maybe"},
        {"LEADERBOARD_DEPTH": "0"},
        {"LATENESS_MINUTES": "-1"},
        {"BRONZE_PARTITION_COL": "colour"},
        {"HOURLY_VOLUME": "true", "DEDUP_STORE": "state"},
        {"TOPIC_FORMAT": "text", "STARTING_OFFSETS": "latest"},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(environ):
    with pytest.raises(ValueError):
        Settings.from_env(environ)


def test_environment_variables_are_parsed():
    settings = Settings.from_env(
        {
            "LATENESS_MINUTES": "30",
            "STRICT_VALIDATION": "True",
            "SOURCE_TIMEZONE": "Europe/Madrid",
        }
    )
    assert settings.lateness == timedelta(minutes=30)
    assert settings.rules == ValidationRules(
        source_timezone="Europe/Madrid", strict=True
    )


def test_storage_paths_and_topic_are_derived_from_environment_name(spark):
    lake = Lake(spark, Settings.from_env({"ENV": "prod"}))
    assert all(path.startswith("data/prod/") for path in get_storage_paths(lake))
    assert len(set(get_storage_paths(lake))) == len(get_storage_paths(lake))
    assert lake.settings.topic != Settings.from_env({}).topic


def test_individual_paths_can_be_overridden(spark):
    overrides = {"GOLD_OUTPUT_PATH": "/marts", "GOLD_CHECKPOINT_PATH": "/state"}
    lake = Lake(spark, Settings.from_env({"DATA_ROOT": "/lake/"} | overrides))
    assert lake.silver.path == "/lake/silver/transactions"
    assert lake.top_users_daily.path == "/marts/top_users_daily"
    assert lake.checkpoint("gold") == "/state"


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "x").startswith("hdfs:///shared/assayline/app/x-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "x")
