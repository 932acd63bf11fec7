"""Tests for scheduled topic loads. Malformed messages and failures are simulated."""

import pytest
from pyspark.errors import PySparkException

from loadbay.jobs.topic_load import (
    MessageLoader,
    ScheduledConsumer,
    load_repaired,
    replay_time_range,
)
from loadbay.operators.conform import ColumnError
from loadbay.sinks.database import DatabaseTarget
from loadbay.sinks.jdbc import Database
from loadbay.sources.staging import StagingArea
from loadbay.sources.topics import FolderTopic
from tests.builders import (
    CONTACT_SCHEMA,
    REPAIRABLE_RECORD,
    at,
    deliver,
    make_df,
    message,
    outage,
    progress,
    make_record,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(folder / "broker", "transactions")


@pytest.fixture
def loader(namespace) -> MessageLoader:
    return MessageLoader(namespace.target("contacts"), namespace.table("quarantine"))


def read_offsets(table) -> list[int]:
    return [offset for (offset,) in collect_sorted_rows(table.read(), "msg_offset")]


def read_committed_offsets(consumer) -> dict[int, int]:
    return dict(
        collect_sorted_rows(consumer.progress.read(), "partition_id", "last_offset")
    )


def test_each_run_consumes_up_to_twenty_new_messages_until_caught_up(
    topic, loader, folder
):
    deliver(topic, map(message, [*range(45), 3, 12, 12]))
    consumer = ScheduledConsumer(topic, loader, folder / "state")
    consumer.start_from(progress((0, 9), (0, 4), (1, 99)))
    assert [consumer.run(), consumer.run()] == [20, 15]
    consumer.start_from(progress((0, 0)))
    file_count = folder.file_count()
    assert consumer.run() == 0
    assert folder.file_count() == file_count
    assert read_offsets(loader.target) == list(range(10, 45))
    assert read_committed_offsets(consumer) == {0: 44, 1: 99}


@pytest.mark.parametrize("step", ["append", "clear", "save"])
def test_next_run_recovers_from_failed_run(topic, loader, folder, monkeypatch, step):
    deliver(topic, [message(0), message(1, value=b"a;b\n;c;d"), message(2), message(3)])
    staging = StagingArea(folder / "staging")
    failing_consumer = ScheduledConsumer(
        topic, loader, folder / "state", staging=staging
    )
    failure_points = {
        "append": (loader.target, "load"),
        "clear": (staging, "clear"),
        "save": (failing_consumer.progress, "replace"),
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*failure_points[step], outage)
        failing_consumer.run(cap=3)
    assert staging.is_empty() == (step == "save")

    ScheduledConsumer(topic, loader, folder / "state", staging=staging).run(cap=None)
    assert read_offsets(loader.target) == [0, 2, 3]
    assert collect_sorted_rows(loader.quarantine.read(), "msg_offset", "reason") == [
        (1, "line_break")
    ]
    assert staging.is_empty()


@pytest.mark.usefixtures("frequent_consolidation")
def test_runs_continue_after_batch_compaction(topic, loader, folder):
    deliver(topic, map(message, [0, 1, 2]))
    consumer = ScheduledConsumer(topic, loader, folder / "state")
    assert [consumer.run(cap=1) for _ in range(4)] == [1, 1, 1, 0]
    assert read_offsets(loader.target) == [0, 1, 2]


def test_rewound_consumer_loads_only_missing_messages(topic, loader, folder):
    deliver(
        topic,
        [*map(message, [0, 1, 2]), message(3, value=None), message(0, partition=1)],
    )
    consumer = ScheduledConsumer(topic, loader, folder / "state")
    consumer.seek(1)
    assert (consumer.run(), read_committed_offsets(consumer)) == (1, {0: 3, 1: 1})
    consumer.seek({0: 0})
    assert read_committed_offsets(consumer) == {0: 0, 1: 1}
    assert (consumer.run(), read_committed_offsets(consumer)) == (1, {0: 3, 1: 1})
    assert (read_offsets(loader.target), read_offsets(loader.quarantine)) == (
        [1, 2],
        [3],
    )
    assert consumer.progress.root.count_matches("v*") == 2


def test_uncapped_run_scans_topic_twice_even_after_rewind(
    topic, loader, folder, scans_of
):
    deliver(
        topic, [message(0), message(1, value=b""), message(2), message(3, value=None)]
    )
    consumer = ScheduledConsumer(topic, loader, folder / "state")
    for committed_offset in (1, -1):
        consumer.seek({0: committed_offset})
        assert (consumer.run(cap=None), scans_of(topic.folder)) == (1, 2)
    assert (read_offsets(loader.target), read_offsets(loader.quarantine)) == (
        [0, 2],
        [1, 3],
    )


@pytest.mark.parametrize("dies", [False, True])
def test_uncapped_run_loads_or_quarantines_all_edge_cases(
    topic, loader, folder, monkeypatch, dies
):
    payloads = [
        (0, None),
        (1, b";;;"),
        (1, make_record(1)),
        (1, b""),
        (5, b"\xff"),
        (5, b";;;;"),
    ]
    deliver(topic, 2 * [message(offset, value=value) for offset, value in payloads])
    deliver(
        topic,
        [message(7, 1, value=b""), message(8, None), message(9, None, value=None)],
    )
    consumer = ScheduledConsumer(topic, loader, folder / "state")
    if dies:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(loader.quarantine, "append", outage)
            consumer.run(cap=None)
    assert consumer.run(cap=None) == 3
    assert (read_offsets(loader.target), read_committed_offsets(consumer)) == (
        [1, 1, 8],
        {0: 5, 1: 7, None: 9},
    )
    assert collect_sorted_rows(
        loader.quarantine.read(), "msg_offset", "reason", "field_count"
    ) == [
        (0, "null_value", None),
        (1, "too_few_fields", 1),
        (5, "invalid_utf8", None),
        (5, "too_many_fields", 5),
        (7, "too_few_fields", 1),
        (9, "null_value", None),
    ]


def test_malformed_message_blocks_only_its_partition(topic, loader, folder):
    deliver(
        topic,
        [message(0), message(1, value=b"\xff"), message(2), message(7, partition=1)],
    )
    consumer = ScheduledConsumer(topic, loader, folder / "state", on_error="stop")
    assert [consumer.run(), consumer.run()] == [2, 0]
    assert read_committed_offsets(consumer) == {0: 0, 1: 7}
    assert collect_sorted_rows(consumer.blocked.read().drop("topic")) == [
        (0, 1, "invalid_utf8")
    ]


def test_malformed_message_raises_in_fail_mode(topic, loader, folder):
    deliver(topic, [message(0), message(1, value=None)])
    consumer = ScheduledConsumer(topic, loader, folder / "state", on_error="fail")
    with pytest.raises(PySparkException, match="null_value at transactions 0 1"):
        consumer.run()
    assert (read_offsets(loader.target), read_committed_offsets(consumer)) == ([], {})


def test_appends_to_existing_database_table_without_lineage_columns(
    topic, folder, namespace
):
    target = DatabaseTarget(
        Database.embedded(folder / "database"), "mdm", "contact_records"
    )
    target.load(make_df(CONTACT_SCHEMA, [("Earlier", "", "", "")]))
    loader = MessageLoader(target, namespace.table("quarantine"))
    deliver(topic, [message(0), message(0), message(1, value=make_record(0))])
    assert ScheduledConsumer(topic, loader, folder / "state").run() == 2
    assert collect_sorted_rows(target.read(), "id", "name") == [
        (1, "Earlier"),
        (2, "Name 0"),
        (3, "Name 0"),
    ]
    with pytest.raises(ColumnError, match="which messages it has"):
        replay_time_range(topic, loader, at(0), at(9))


def test_overlapping_replays_create_no_duplicates(topic, loader):
    late = message(3, seconds=0)
    malformed = message(4, value=b"")
    deliver(topic, [late, malformed, *map(message, [0, 1, 2, 5, 6, 7])])
    assert replay_time_range(topic, loader, at(2), at(6)) == 3
    assert replay_time_range(topic, loader, at(1), at(7)) == 2
    assert replay_time_range(topic, loader, at(100), at(200)) == 0
    assert (read_offsets(loader.target), read_offsets(loader.quarantine)) == (
        [1, 2, 3, 5, 6],
        [4],
    )


def test_repaired_messages_are_loaded_once(topic, loader):
    deliver(
        topic, [message(0), message(1, value=REPAIRABLE_RECORD), message(2, value=b"a")]
    )
    loader(topic.read())
    assert [load_repaired(loader), load_repaired(loader)] == [1, 0]
    assert (read_offsets(loader.target), read_offsets(loader.quarantine)) == (
        [0, 1],
        [1, 2],
    )
