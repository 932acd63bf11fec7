"""Tests for publishing, archiving and the options passed to the Kafka connector."""

import json
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loadbay.jobs.archive import archive_messages, read_archive, restore_messages
from loadbay.jobs.publish import Publisher
from loadbay.operators.offsets import MAX_OFFSET
from loadbay.operators.records import RecordFormat, cast_messages_to_text
from loadbay.plans.contacts import contact_table_synthesize
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sources.datasets import read_table
from loadbay.sources.synthetic import generate_contacts, stream_contacts
from loadbay.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.builders import make_df, message, make_messages_df, progress
from tests.compare import collect_sorted_rows


def test_per_key_order_is_preserved_across_publishes(folder):
    topic = FolderTopic(folder / "broker", "t", partitions=4)
    rejects = FolderTable(folder / "bad")
    publish = Publisher(topic, rejects, "n", RecordFormat(("n", "text")), key="key")
    schema = "n int, key int, text string"
    publish(
        make_df(
            schema,
            [(2, -1, "b"), (1, 3, None), (3, 0, "c"), (4, None, "d"), (5, 0, ";")],
        )
    )
    publish(make_df(schema, [(6, 3, "e")]))
    for _ in range(2):
        publish(make_df(schema, [(0, 0, "f")]), IdempotencyKey("job", "1"))
    assert collect_sorted_rows(cast_messages_to_text(topic.read()).drop("topic")) == [
        (0, 0, "0", "3;c"),
        (0, 1, "0", "0;f"),
        (3, 0, "3", "1;"),
        (3, 1, "-1", "2;b"),
        (3, 2, "3", "6;e"),
    ]
    assert collect_sorted_rows(rejects.read(), "n", "reason") == [
        (4, "null_key"),
        (5, "delimiter_in_field"),
    ]


def test_archive_is_lossless_and_deduplicates_messages(folder):
    first_batch = [
        message(0, key=None, value=b"\xff\x00"),
        message(1, key=b"", value=None),
    ]
    second_batch = [message(2, seconds=-1), message(3, seconds=86_400)]
    for batch in (2 * first_batch, first_batch + second_batch, []):
        archive_messages(make_messages_df(batch), folder / "archive")
    assert folder.count_matches("archive/msg_date=*") == 3
    restored_df = restore_messages(read_archive(folder / "archive"))
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        make_messages_df(first_batch + second_batch)
    )


def test_synthetic_contacts_are_publishable_and_determined_by_seed_and_row_number(
    spark, data_dir
):
    contacts = collect_sorted_rows(contact_table_synthesize(spark, data_dir))
    count = read_table(spark, data_dir, "outbound_contacts").count()
    assert [contact[0] for contact in contacts] == list(range(count))
    assert len({contact[1:] for contact in contacts}) >= 0.9 * count
    pattern = r"\w+ \w+;[\w ]+\n[\w, ]+;(-?\d){10};[\w.]+@example\.(com|org|net)"
    assert all(re.fullmatch(pattern, ";".join(contact[1:])) for contact in contacts)
    assert collect_sorted_rows(generate_contacts(spark, 50)) == contacts[:50]
    assert not set(collect_sorted_rows(generate_contacts(spark, 50, seed=1))) & set(
        contacts
    )
    assert stream_contacts(spark, 1).dtypes == generate_contacts(spark, 1).dtypes


class TestKafka:
    """Tests that mock the Kafka connector, since no broker is available."""

    @pytest.fixture
    def asked(self, monkeypatch) -> dict:
        captured = {}
        messages_df = make_messages_df(map(message, range(5)))
        kafka_df = messages_df.toDF(
            "topic", "partition", "offset", "timestamp", "key", "value"
        )
        for io_class in (DataFrameReader, DataStreamReader, DataFrameWriter):
            monkeypatch.setattr(
                io_class,
                "options",
                lambda obj, **options: captured.update(options) or obj,
            )
        for io_class in (DataFrameReader, DataStreamReader):
            monkeypatch.setattr(io_class, "load", lambda reader: kafka_df)
        retained_offsets = {
            0: range(50),
            1: range(50),
            2: range(0),
            3: range(9),
            4: range(30, 50),
        }
        monkeypatch.setattr(
            KafkaTopic, "retained_offsets", lambda topic: retained_offsets
        )
        monkeypatch.setattr(
            DataFrameWriter, "save", lambda writer: captured.update(sent=writer._df)
        )
        return captured

    @pytest.fixture
    def topic(self, spark):
        options = {"kafka.group.id": "loaders"}
        return open_topic(
            spark, "kafka://a:1,b:2", "transactions", 3, 20, options=options
        )

    @pytest.mark.parametrize("start", [KafkaTopic.read, KafkaTopic.stream])
    def test_resumes_after_committed_offsets_clamped_to_retained_range(
        self, topic, asked, start
    ):
        messages_df = start(
            topic, progress((0, 7), (0, 2), (1, -1), (3, 99), (4, 5), (5, 1))
        )
        assert messages_df.schema == make_messages_df([]).schema
        assert (asked["kafka.bootstrap.servers"], asked["subscribe"]) == (
            "a:1,b:2",
            "transactions",
        )
        assert asked["kafka.group.id"] == "loaders"
        expected_offsets = {"0": 8, "1": -2, "2": -2, "3": 9, "4": -2}
        assert json.loads(asked["startingOffsets"]) == {
            "transactions": expected_offsets
        }

    def test_end_offsets_are_fetched_from_cluster(self, topic, asked):
        end_offsets = dict(
            collect_sorted_rows(topic.ends(), "partition_id", "last_offset")
        )
        assert end_offsets == {0: 49, 1: 49, 2: -1, 3: 8, 4: 49}

    def test_batch_fetches_only_requested_offset_ranges(self, topic, asked):
        schema = (
            "topic string, partition_id bigint, first_offset bigint, last_offset bigint"
        )
        ranges_df = make_df(
            schema, [("transactions", 0, 1, 2), ("transactions", 2, 9, MAX_OFFSET)]
        )
        assert collect_sorted_rows(topic.read_ranges(ranges_df), "msg_offset") == [
            (1,),
            (2,),
        ]
        assert json.loads(asked["assign"]) == {"transactions": [0, 2]}
        assert json.loads(asked["startingOffsets"]) == {
            "transactions": {"0": 1, "2": 9}
        }
        assert json.loads(asked["endingOffsets"]) == {"transactions": {"0": 3, "2": -1}}

    def test_stream_is_rate_limited_and_can_start_from_latest(
        self, topic, asked, folder
    ):
        topic.stream_from_end(folder)
        assert (asked["startingOffsets"], asked["maxOffsetsPerTrigger"]) == (
            "latest",
            20,
        )

    def test_messages_are_sent_in_order(self, topic, asked, folder):
        publish = Publisher(topic, FolderTable(folder), "n", RecordFormat(("n",)))
        publish(make_df("n int", zip([3, 1, 2])))
        assert asked["sent"].columns == ["partition", "key", "value"]
        assert asked["sent"].collect() == [
            (0, b"raw", value) for value in (b"1", b"2", b"3")
        ]

    def test_unordered_publish_preserves_parallelism(self, spark, topic, asked, folder):
        unordered_topic = replace(topic, any_order=True)
        publish = Publisher(
            unordered_topic, FolderTable(folder), "id", RecordFormat(("id",))
        )
        publish(spark.range(100, numPartitions=5))
        assert asked["sent"].select(F.spark_partition_id()).distinct().count() == 5
