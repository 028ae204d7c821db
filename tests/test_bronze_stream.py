import pytest

from assayline.operators.messages import get_committed_offsets
from assayline.schemas import BINARY, INT, LONG, OFFSET_COMMITS, TIMESTAMP, schema
from assayline.sources.topic import (
    EARLIEST,
    LATEST,
    kafka_records_to_messages,
    format_starting_offsets,
)
from assayline.streaming.bronze import resume_from_commits, start_bronze
from assayline.streaming.queries import run_jobs
from tests.helpers import (
    at,
    data_files,
    append_rows,
    create_df,
    make_json_body,
    make_message,
    parse_naive_utc,
    collect_rows,
    transaction,
    collect_values,
)

BODY = make_json_body(transaction("t"), channel="web")


def addresses(lake):
    return collect_rows(lake.bronze.read(), "partition_id", "msg_offset")


def test_ingests_each_message_exactly_once_even_without_event_date(lake):
    append_rows(lake.topic.table, make_message(0, BODY), make_message(1, None))
    run_jobs(lake, start_bronze)
    append_rows(lake.topic.table, make_message(2, BODY))
    run_jobs(lake, start_bronze)
    run_jobs(lake, start_bronze)

    (_, msg0_batch_id), (_, msg1_batch_id), (_, msg2_batch_id) = collect_rows(
        lake.bronze.read(), "msg_offset", "batch_id"
    )
    assert msg0_batch_id == msg1_batch_id < msg2_batch_id
    assert {name.split("/")[0] for name in data_files(lake.bronze)} == {
        "event_date=2024-01-01",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_partition_column_is_configurable(make_lake):
    lake = make_lake(bronze_partition_column="currency")
    append_rows(lake.topic.table, make_message(0, BODY))
    run_jobs(lake, start_bronze)
    assert {name.split("/")[0] for name in data_files(lake.bronze)} == {"currency=USD"}


def test_latest_starting_offsets_are_resolved_on_first_start(make_lake):
    lake = make_lake(starting_offsets="latest")
    append_rows(lake.topic.table, make_message(0, BODY))
    run_jobs(lake, start_bronze)
    append_rows(
        lake.topic.table, make_message(1, BODY), make_message(0, BODY, partition=1)
    )
    run_jobs(lake, start_bronze)
    assert addresses(lake) == [(0, 1), (1, 0)]


def test_starting_offsets_apply_per_partition(make_lake):
    lake = make_lake(
        starting_offsets=format_starting_offsets(
            "topic", {0: 6, 1: EARLIEST, 2: LATEST}
        )
    )
    append_rows(
        lake.topic.table,
        *[
            make_message(offset, BODY, partition)
            for partition in range(3)
            for offset in (5, 6)
        ]
    )
    run_jobs(lake, start_bronze)
    assert addresses(lake) == [(0, 6), (1, 5), (1, 6)]


def test_resume_commits_updated_offsets(spark, lake):
    append_rows(
        lake.topic.table,
        *[
            make_message(offset, BODY, partition)
            for partition in range(3)
            for offset in (5, 6)
        ]
    )
    commit_rows = [(0, 7, "01:00"), (0, 6, "02:00"), (1, 2, "01:00"), (2, 7, "01:00")]
    commits_df = create_df(
        spark,
        OFFSET_COMMITS,
        [
            dict(partition_id=partition, next_offset=offset, committed_at=at(time))
            for partition, offset, time in commit_rows
        ],
    )

    resume_from_commits(lake, commits_df)
    resume_from_commits(lake, lake.positions.read())

    assert addresses(lake) == [(0, 6), (1, 5), (1, 6)]
    assert collect_rows(get_committed_offsets(lake.positions.read())) == [
        (0, 7),
        (1, 7),
        (2, 7),
    ]


def test_schema_evolution_does_not_rewrite_existing_files(make_lake):
    lake_v1 = make_lake()
    lake_v2 = make_lake(message_version=2)
    append_rows(lake_v1.topic.table, make_message(0, BODY))
    run_jobs(lake_v1, start_bronze)
    old_files = data_files(lake_v1.bronze)
    append_rows(lake_v2.topic.table, make_message(1, BODY))
    run_jobs(lake_v2, start_bronze)

    assert old_files < data_files(lake_v2.bronze)
    assert collect_rows(lake_v2.bronze.read(), "msg_offset", "channel") == [
        (0, None),
        (1, "web"),
    ]


def test_ingests_json_lines_directory_as_topic(spark, make_lake):
    lake = make_lake(topic_format="text")
    lake.topic.publish(
        create_df(spark, schema(body=BINARY), [{"body": BODY}, {"body": b"{"}])
    )
    run_jobs(lake, start_bronze)
    assert collect_values(lake.bronze.read()) == [None, "t"]


def test_archive_topic_rejects_messages_without_offsets(spark, lake):
    with pytest.raises(ValueError, match="msg_offset"):
        lake.topic.publish(create_df(spark, schema(body=BINARY), [{"body": BODY}]))


def test_kafka_options_disable_fail_on_data_loss(make_lake):
    lake = make_lake(topic="payments", topic_format="kafka", max_per_trigger=500)
    assert lake.topic.stream_options() == {
        "kafka.bootstrap.servers": "localhost:9094",
        "kafka.security.protocol": "PLAINTEXT",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_converts_kafka_records_to_messages(spark):
    record = {
        "key": b"k",
        "value": BODY,
        "partition": 2,
        "offset": 9,
        "timestamp": at("10:00"),
    }
    kafka_schema = schema(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    assert collect_rows(
        kafka_records_to_messages(create_df(spark, kafka_schema, [record]))
    ) == [(2, 9, parse_naive_utc("10:00"), BODY)]
