"""Streams with late and repeated messages, restarts and made-up failures."""

from datetime import timedelta
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from loadbay.jobs.publish import Publisher
from loadbay.jobs.topic_load import MessageLoader, ScheduledConsumer
from loadbay.sources.synthetic import stream_contacts
from loadbay.sources.topics import FolderTopic
from loadbay.streaming import contacts, monitors
from loadbay.streaming.runner import StreamRunner
from tests.builders import at, deliver, message, make_messages_df, outage, make_record
from tests.compare import collect_sorted_rows


@pytest.fixture
def topic(folder) -> FolderTopic:
    return FolderTopic(folder / "broker", "transactions", batch_limit=1)


@pytest.fixture
def runner(folder) -> StreamRunner:
    return StreamRunner(folder / "state", interval=None)


class CrashBeforeCommitRunner(StreamRunner):
    """Runner that fails after writing its first micro-batch, before Spark commits it."""

    def start(self, stream, handler):
        def handle_then_fail(batch_df, load_key):
            handler(batch_df, load_key)
            outage()

        return super().start(stream, handle_then_fail)


def crash_and_resume(start_query, runner: StreamRunner) -> None:
    with pytest.raises(StreamingQueryException, match="outage"):
        start_query(
            CrashBeforeCommitRunner(runner.state, runner.interval)
        ).awaitTermination()
    start_query(runner).awaitTermination()


def test_deduplication_state_includes_replayed_batch(topic, runner, namespace):
    target = namespace.target("contacts")
    deliver(topic, [message(0), message(1)])
    deliver(topic, [message(2, value=make_record(0)), message(3)])
    crash_and_resume(
        lambda r: contacts.load_distinct_contacts(topic.stream(), target, r), runner
    )
    assert collect_sorted_rows(target.read(), "name") == [
        ("Name 0",),
        ("Name 1",),
        ("Name 3",),
    ]


def test_replayed_batch_is_not_double_counted(topic, runner, namespace):
    table = namespace.table("metrics")
    deliver(topic, [message(0), message(300, value=None)])
    deliver(topic, [message(0), message(299)])
    crash_and_resume(lambda r: monitors.track_metrics(topic.stream(), table, r), runner)
    metrics_df = namespace.read("metrics")
    assert collect_sorted_rows(metrics_df, "valid_count", "invalid_count") == [
        (0, 1),
        (2, 0),
    ]


def test_late_message_merges_two_sessions(topic, runner, namespace):
    table = namespace.table("sessions")
    deliver(topic, [message(0), message(600), message(901)])
    deliver(topic, [message(1000, seconds=300)])
    monitors.track_sessions(topic.stream(), table, runner).awaitTermination()
    sessions = namespace.read("sessions").orderBy("first_ts").toArrow().to_pylist()
    windows = [
        (row["first_ts"], row["last_ts"], row["event_count"]) for row in sessions
    ]
    assert windows == [(at(0), at(600), 3), (at(901), at(901), 1)]


def test_synthetic_contacts_are_published_at_fixed_rate(
    spark, topic, folder, namespace
):
    publish = Publisher(topic, namespace.table("rejects"), order_by="row_no")
    batch_published = Event()

    def publish_and_notify(batch_df, load_key):
        publish(batch_df, load_key)
        if not batch_df.isEmpty():
            batch_published.set()

    runner = StreamRunner(folder / "state", timedelta(seconds=1))
    query = runner.start(stream_contacts(spark, per_second=10), publish_and_notify)
    try:
        assert batch_published.wait(timeout=120)
    finally:
        query.stop()
    assert collect_sorted_rows(topic.read(), "msg_offset")[:10] == list(zip(range(10)))
