import math
from pathlib import Path

import pytest

from assayline.maintenance import inspection, silver
from assayline.maintenance.compaction import compact, control_totals
from assayline.maintenance.gold import (
    rebuild_gold,
    refresh_dates,
    refresh_for_additions,
)
from assayline.schemas import SILVER, TRANSACTION
from assayline.settings import ValidationRules
from assayline.sources import changes
from assayline.sources.files import OwnedFolder
from assayline.sources.tables import Table
from tests.helpers import (
    SimulatedCrash,
    at,
    data_files,
    append_rows,
    failing,
    create_df,
    collect_rows,
    transaction,
    collect_values,
)

NEXT_DAY = "2024-01-02"
LARGE_FILE_BYTES = 2**27


def test_backfill_keeps_late_rows_and_overwrites_existing_data(lake):
    append_rows(lake.silver, transaction("stale", "2023-01-01"))
    append_rows(
        lake.bronze,
        transaction("a", "20:00", batch_id=1),
        transaction("a", "08:00", batch_id=2),
        transaction("bad", amount=0.0),
    )
    silver.backfill_silver(lake)
    silver.backfill_silver(lake)
    assert collect_rows(lake.silver.read(), "transaction_id", "batch_id") == [("a", 2)]
    assert collect_values(lake.quarantine.read()) == ["bad"]


def test_misconfigured_path_raises_without_data_loss(make_lake, tmp_path):
    lake = make_lake(quarantine_path=str(tmp_path))
    append_rows(lake.silver, transaction("a"))
    with pytest.raises(FileNotFoundError):
        silver.backfill_silver(lake)
    with pytest.raises(ValueError, match="doesn't look like this table"):
        lake.quarantine.overwrite(lake.silver.read())
    assert collect_values(lake.silver.read()) == ["a"]


def test_interrupted_merge_can_be_retried(lake):
    append_rows(lake.silver, transaction("held", amount=1.0))
    append_rows(
        lake.bronze, transaction("held"), transaction("b"), transaction("c", NEXT_DAY)
    )
    with failing(changes, "_move_data", 1), pytest.raises(SimulatedCrash):
        silver.merge_backlog(lake, lake.bronze.read())

    assert silver.merge_backlog(lake, lake.bronze.read()).isEmpty()
    merged = collect_rows(lake.silver.read(), "transaction_id", "amount")
    assert merged == [("b", 10.0), ("c", 10.0), ("held", 1.0)]


def test_upsert_moves_last_row_out_of_old_partition(lake):
    unchanged_row = transaction("same", "2024-03-01", amount=math.nan)
    append_rows(lake.silver, transaction("moved"), unchanged_row)
    unchanged_files = {name for name in data_files(lake.silver) if "2024-03-01" in name}
    corrections = [transaction("moved", NEXT_DAY), transaction("new", NEXT_DAY)]
    append_rows(lake.bronze, *corrections, unchanged_row | {"timestamp": "2024-03"})

    change_feed_df = silver.upsert_corrections(lake, lake.bronze.read())

    assert collect_rows(
        change_feed_df, "transaction_id", "change_type", "old_event_date"
    ) == [
        ("moved", "UPDATE", at("10:00").date()),
        ("new", "INSERT", None),
    ]
    assert collect_values(lake.silver.read()) == ["moved", "new", "same"]
    assert collect_values(lake.silver.read_partitions([NEXT_DAY])) == ["moved", "new"]
    assert unchanged_files <= data_files(lake.silver)
    assert silver.upsert_corrections(lake, lake.bronze.read()).isEmpty()


def test_partition_repair_moves_only_misplaced_rows(lake):
    day1, day2, day3 = (at(f"2024-01-0{day}").date() for day in (1, 2, 3))
    append_rows(
        lake.silver,
        transaction("a", NEXT_DAY, event_date=day1),
        transaction("b", NEXT_DAY),
        transaction("c", "2024-01-03", event_date=day2),
    )
    assert collect_values(silver.repair_partitions(lake)) == ["a", "c"]
    assert collect_values(silver.repair_partitions(lake)) == []
    repaired = collect_rows(lake.silver.read(), "transaction_id", "event_date")
    assert repaired == [("a", day2), ("b", day2), ("c", day3)]


def test_reprocessing_promotes_valid_rows_once_and_updates_rejection_reasons(make_lake):
    lake = make_lake(rules=ValidationRules("USD,GBP", legacy_times=True))
    null_event_time = {"event_ts_utc": None, "event_date": None}
    append_rows(lake.silver, transaction("held"))
    append_rows(
        lake.quarantine,
        transaction("held", currency="GBP"),
        transaction("pounds", currency="GBP"),
        transaction("epoch", timestamp="1704103200", **null_event_time),
        transaction(
            "stuck",
            timestamp="?",
            validation_reason="CURRENCY_INVALID",
            **null_event_time,
        ),
    )

    assert collect_values(silver.reprocess_quarantine(lake)) == ["epoch", "pounds"]
    assert collect_values(silver.reprocess_quarantine(lake)) == []
    assert collect_values(lake.silver.read()) == ["epoch", "held", "pounds"]
    remaining = collect_rows(
        lake.quarantine.read(), "transaction_id", "validation_reason"
    )
    assert remaining == [("stuck", "TIMESTAMP_INVALID")]


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    spark, lake
):
    def collect_gold_tables():
        return collect_rows(lake.aggregates_daily.read()), collect_rows(
            lake.top_users_daily.read()
        )

    append_rows(lake.silver, transaction("a"), transaction("b", NEXT_DAY))
    rebuild_gold(lake, lake.silver.read())
    files_before = data_files(lake.aggregates_daily)
    new_rows = [transaction("c", user_id="2"), transaction("d", currency="EUR")]
    additions_df = create_df(spark, SILVER, new_rows)

    refresh_for_additions(lake, additions_df)
    report_df = refresh_for_additions(lake, additions_df)

    assert collect_rows(report_df.drop("event_date")) == [
        ("EUR", 0, 0.0, 1, 10.0, 1),
        ("USD", 1, 10.0, 2, 20.0, 2),
    ]
    (unchanged_file,) = files_before & data_files(lake.aggregates_daily)
    assert NEXT_DAY in unchanged_file
    refreshed = collect_gold_tables()
    rebuild_gold(lake, lake.silver.read().union(additions_df))
    assert refreshed == collect_gold_tables()


def test_refresh_drops_gold_partitions_without_source_rows(spark, lake):
    rebuild_gold(lake, create_df(spark, SILVER, [transaction("a")]))
    append_rows(lake.silver, transaction("a", NEXT_DAY))
    refresh_dates(lake, ["2024-01-01", NEXT_DAY])
    for table in (lake.aggregates_daily, lake.top_users_daily):
        assert collect_values(table.read(), "event_date") == [at(NEXT_DAY).date()]


@pytest.fixture
def fragmented(lake):
    """Return a Silver table with four files in its first partition and one in its second."""
    for file_index in range(4):
        append_rows(lake.silver, *[transaction(f"{file_index}-{n}") for n in range(20)])
    append_rows(lake.silver, transaction("alone", NEXT_DAY))
    return lake.silver


def test_compaction_preserves_rows_and_skips_compact_partitions(fragmented):
    rows_before = collect_rows(fragmented.read())
    files_before = data_files(fragmented)
    report_df = compact(fragmented, LARGE_FILE_BYTES)

    assert collect_rows(report_df, "files_before", "files_after") == [(1, 1), (4, 1)]
    assert collect_rows(fragmented.read()) == rows_before
    (unchanged_file,) = files_before & data_files(fragmented)
    assert NEXT_DAY in unchanged_file


def test_compaction_respects_target_file_size(fragmented):
    sizes = collect_values(inspection.list_data_files(fragmented), "file_bytes")
    report_df = compact(fragmented, target_file_bytes=2 * max(sizes))
    assert collect_rows(report_df, "files_before", "files_after") == [(1, 1), (4, 2)]


def test_compaction_recovers_partition_lost_during_overwrite(fragmented):
    totals_before = collect_rows(control_totals(fragmented.read()))
    with failing(Table, "overwrite_partitions"), pytest.raises(SimulatedCrash):
        compact(fragmented, LARGE_FILE_BYTES)
    for path in Path(fragmented.path).glob("event_date=2024-01-01/*.parquet"):
        path.unlink()

    compact(fragmented, LARGE_FILE_BYTES)

    assert collect_rows(control_totals(fragmented.read())) == totals_before
    assert len(data_files(fragmented)) == 2


def test_rejects_changes_to_table_with_file_sink_log(spark, lake):
    Path(lake.silver.path, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="file sink"), changes.begin_change(
        lake.silver
    ) as change:
        change.append(lake.silver, create_df(spark, SILVER, [transaction("a")]))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_file_inventory_counts_only_data_files(lake, fragmented):
    Path(fragmented.path, "_SUCCESS").touch()
    sizes = [
        path.stat().st_size for path in Path(fragmented.path).glob("*-01-01/*.parquet")
    ]

    summary_df = inspection.save_file_inventory(lake, "silver", fragmented)

    assert collect_rows(summary_df)[0][1:] == (80, 4, sum(sizes), min(sizes))
    inventory_df = lake.spark.read.parquet(
        f"{lake.settings.data_root}/monitoring/files/silver"
    )
    assert collect_values(inventory_df, "row_count") == [1, 20, 20, 20, 20]


def test_describe_layer_shows_ten_untruncated_rows_and_missing_partition_column(spark):
    long_id = "x" * 2000
    description = inspection.describe_layer(
        "raw", create_df(spark, TRANSACTION, [transaction(long_id)] * 12)
    )
    assert "amount: double" in description
    assert description.count(long_id) == 10
    assert "no partition column" in description
