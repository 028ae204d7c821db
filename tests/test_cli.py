import pytest

from assayline.cli import JOBS, main
from assayline.schemas import OFFSET_COMMITS
from assayline.settings import Settings
from assayline.sources.lake import Lake
from tests.helpers import (
    add_parquet_file,
    at,
    append_rows,
    make_json_body,
    make_message,
    collect_rows,
    transaction,
    collect_values,
)


@pytest.fixture
def environ(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return {
        "DATA_ROOT": str(tmp_path / "lake"),
        "TOPIC_FORMAT": "text",
        "KAFKA_TOPIC": str(tmp_path / "inbox"),
    }


def write_json_lines(path, *rows):
    path.write_bytes(b"\n".join(make_json_body(row) for row in rows))


def test_ingestion_repair_and_inspection_commands_end_to_end(
    spark, environ, tmp_path, capsys
):
    def run_cli(command, **env_overrides):
        main(command.split(), environ | env_overrides)
        return capsys.readouterr().out

    def get_daily_totals():
        return collect_rows(lake.aggregates_daily.read(), "currency", "total_amount")

    lake = Lake(spark, Settings.from_env(environ))
    first_batch = [
        transaction("a", "20:00"),
        transaction("pounds", "20:00", currency="GBP"),
    ]
    write_json_lines(tmp_path / "inbox" / "1.json", *first_batch)
    run_cli("stream gold silver bronze --once --monitor")
    second_batch = [
        transaction("late", "08:00"),
        transaction("a", "20:00", amount=15.0),
    ]
    write_json_lines(tmp_path / "inbox" / "2.json", *second_batch)
    run_cli("stream bronze silver --once")
    assert get_daily_totals() == [("USD", 10.0)]
    assert "DUPLICATE" in run_cli("reconcile")
    assert "gold" in run_cli("progress")

    assert "late" in run_cli("merge late_rows")
    assert "pounds" in run_cli("reprocess", ALLOWED_CURRENCIES="usd,gbp")
    assert "UPDATE" in run_cli("correct")
    assert "old_event_date" in run_cli("repair")
    assert get_daily_totals() == [("GBP", 10.0), ("USD", 25.0)]

    assert "Partition column: event_date" in run_cli("inspect bronze")
    assert "smallest_file_bytes" in run_cli("files bronze")
    assert "files_after" in run_cli("compact silver")
    assert "OBJECT" in run_cli("peek")

    run_cli(f"replay {tmp_path / 'outbox'}")
    assert collect_values(spark.read.json(str(tmp_path / "outbox"))) == [
        "a",
        "late",
        "pounds",
    ]
    run_cli("backfill")
    assert get_daily_totals() == [("USD", 20.0)]


def test_all_jobs_handle_min_and_max_timestamps(spark, environ, tmp_path):
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    write_json_lines(
        tmp_path / "inbox" / "1.json",
        *[transaction(ts, timestamp=ts) for ts in timestamps],
    )
    main(["stream", *JOBS, "--once"], environ | {"HOURLY_VOLUME": "true"})

    aggregates = Lake(spark, Settings.from_env(environ)).aggregates_daily
    assert aggregates.partitions() == ["0001-01-01", "9999-12-31"]


def test_resume_command_prints_updated_offsets(lake, environ, tmp_path, capsys):
    append_rows(
        lake.topic.table,
        make_message(7, None),
        make_message(4321, None),
        make_message(0, None, partition=1),
    )
    commit = {"partition_id": 0, "next_offset": 8, "committed_at": at("09:00")}
    add_parquet_file(tmp_path / "commits", OFFSET_COMMITS, [commit])

    archive_env = {"TOPIC_FORMAT": "parquet", "KAFKA_TOPIC": lake.settings.topic}
    main(
        ["resume", str(tmp_path / "commits"), "--partitions", "2"],
        environ | archive_env,
    )

    assert collect_values(lake.bronze.read(), "msg_offset") == [0, 4321]
    assert "|4322 " in capsys.readouterr().out


def test_plan_command_writes_result_to_output_path(
    spark, environ, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    main(
        ["--output", output_path, "plan", "watermark_delay_tuning", awkward_dir],
        environ,
    )
    assert spark.read.parquet(output_path).count() == 6


def test_invalid_settings_fail_fast(environ, capsys):
    with pytest.raises(SystemExit):
        main(["backfill"], environ | {"ALLOWED_CURRENCIES": ""})
    assert "allowed currencies is empty" in capsys.readouterr().err
