"""Topics backed by Kafka or by a folder of Parquet files. Both are read as ``MESSAGE_SCHEMA`` rows.

Publishing requires the columns ``partition_id``, ``msg_key``, ``msg_value`` and a unique integer
``sequence`` that defines the message order.
"""

import json
import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from loadbay.operators.joins import broadcast_if_small, collect_if_small, skew_safe_join
from loadbay.operators.offsets import (
    MAX_OFFSET,
    NO_OFFSET,
    get_end_offsets,
    progress_from_offsets,
    get_committed_offsets,
    unseen,
    filter_by_offset_ranges,
)
from loadbay.operators.ordering import (
    count_before,
    quantile_ordering,
    with_running_aggregates,
)
from loadbay.schemas import MESSAGE_SCHEMA
from loadbay.session import create_empty_df
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sources.text_files import file_stream_options
from loadbay.storage import SharedPath

KAFKA_PREFIX = "kafka://"

_KAFKA_EARLIEST = -2
_KAFKA_LATEST = -1
_KAFKA_READ_COLUMNS = (
    "topic",
    "bigint(partition) AS partition_id",
    "offset AS msg_offset",
    "timestamp AS msg_ts",
    "key AS msg_key",
    "value AS msg_value",
)
_KAFKA_WRITE_COLUMNS = (
    "int(partition_id) AS partition",
    "msg_key AS key",
    "msg_value AS value",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FolderTopic:
    """A topic whose messages are stored in the Parquet files under ``folder``.

    Streams read at most ``batch_limit`` files per micro-batch.
    """

    folder: SharedPath
    name: str
    partitions: int = 1
    batch_limit: int | None = None

    def read(self, progress_df: DataFrame | None = None) -> DataFrame:
        """Read all messages, or only those after the offsets in ``progress_df``."""
        reader = self.folder.spark.read.schema(MESSAGE_SCHEMA)
        messages_df = self._own(
            reader.parquet(str(self.folder), recursiveFileLookup=True)
        )
        return messages_df if progress_df is None else unseen(messages_df, progress_df)

    def read_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Read messages from ``first_offset`` to ``last_offset`` for each listed partition."""
        return filter_by_offset_ranges(self.read(), ranges_df)

    def ends(self) -> DataFrame:
        """Return the current ``last_offset`` of each partition."""
        self.folder.make_folder()
        return get_end_offsets(self.read())

    def stream(self, progress_df: DataFrame | None = None) -> DataFrame:
        """Stream all messages, or only those after ``progress_df``, as their files arrive."""
        self.folder.make_folder()
        reader = self.folder.spark.readStream.options(
            **file_stream_options(self.batch_limit)
        )
        messages_df = self._own(reader.schema(MESSAGE_SCHEMA).parquet(str(self.folder)))
        return messages_df if progress_df is None else unseen(messages_df, progress_df)

    def stream_from_end(self, state_dir: SharedPath) -> DataFrame:
        """Stream only the messages that arrive after the first call with this ``state_dir``."""
        start_offsets_table = FolderTable(state_dir / "start_position")
        if start_offsets_table.schema is None:
            start_offsets_table.replace(self.ends())
        return self.stream(start_offsets_table.read())

    def publish(
        self, messages_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append messages atomically, assigning contiguous offsets within each partition."""
        table = FolderTable(self.folder / self.name)
        ordering = quantile_ordering(messages_df, ["partition_id"], "sequence")
        numbered_df = with_running_aggregates(
            messages_df, ordering, ahead=count_before()
        )
        offset_expr = "ahead"
        if self.folder.exists():
            numbered_df = skew_safe_join(
                numbered_df, self._ends(table), ["partition_id"], "left"
            )
            offset_expr = f"coalesce(last_offset, {NO_OFFSET}) + 1 + ahead"
        output_df = numbered_df.select(
            F.lit(self.name).alias("topic"),
            F.expr("bigint(partition_id) AS partition_id"),
            F.expr(offset_expr).alias("msg_offset"),
            F.current_timestamp().alias("msg_ts"),
            "msg_key",
            "msg_value",
        )
        table.append(output_df, idempotency_key)

    def _ends(self, table: FolderTable) -> DataFrame:
        """Return the last offsets, reading only the latest publish if it covers all partitions."""
        if table.schema is not None:
            end_offsets_df, rows = collect_if_small(
                get_end_offsets(table.read_newest_load()).drop("topic")
            )
            covered_partitions = (
                set() if rows is None else set(rows["partition_id"].to_pylist())
            )
            if covered_partitions.issuperset(range(self.partitions)):
                return end_offsets_df
        return broadcast_if_small(get_end_offsets(self.read()).drop("topic"))

    def _own(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.filter(F.col("topic") == self.name)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Streams read at most ``batch_limit`` messages per micro-batch. Kafka only guarantees ordering
    per producer, so each partition is written by a single task unless ``any_order`` is set.
    ``partitions`` is only needed for publishing. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    batch_limit: int | None = None
    any_order: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, progress_df: DataFrame | None = None) -> DataFrame:
        """Read all retained messages, or only those after the offsets in ``progress_df``."""
        return self._load_after(self.spark.read, progress_df)

    def read_ranges(self, ranges_df: DataFrame) -> DataFrame:
        """Read messages from ``first_offset`` to ``last_offset`` for each listed partition."""
        start_offsets = self._by_partition(ranges_df, "first_offset")
        if not start_offsets:
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        end_offsets = {
            partition_id: (
                _KAFKA_LATEST if last_offset == MAX_OFFSET else last_offset + 1
            )
            for partition_id, last_offset in self._by_partition(
                ranges_df, "last_offset"
            ).items()
        }
        subscription_options = {
            "assign": json.dumps({self.name: sorted(start_offsets)}),
            "endingOffsets": json.dumps({self.name: end_offsets}),
        }
        messages_df = self._load(
            self.spark.read,
            json.dumps({self.name: start_offsets}),
            subscription_options,
        )
        return filter_by_offset_ranges(messages_df, ranges_df)

    def ends(self) -> DataFrame:
        """Return the current ``last_offset`` of each partition."""
        last_offsets = {
            partition_id: retained.stop - 1
            for partition_id, retained in self.retained_offsets().items()
        }
        return progress_from_offsets(self.spark, self.name, last_offsets)

    def stream(self, progress_df: DataFrame | None = None) -> DataFrame:
        """Stream from the earliest retained offsets, or resume after those in ``progress_df``."""
        return self._load_after(self._stream_reader(), progress_df)

    def stream_from_end(self, state_dir: SharedPath) -> DataFrame:
        """Stream only new messages. The checkpoint stores the start, so ``state_dir`` is unused."""
        return self._load(self._stream_reader(), "latest")

    def publish(
        self, messages_df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Publish with at-least-once delivery: Spark's Kafka sink cannot detect a replayed load."""
        if not self.any_order:
            partition_id = F.col("partition_id").cast("int")
            messages_df = messages_df.repartitionById(self.partitions, partition_id)
            messages_df = messages_df.sortWithinPartitions("sequence")
        (
            messages_df.selectExpr(*_KAFKA_WRITE_COLUMNS)
            .write.format("kafka")
            .options(topic=self.name, **self._connection)
            .mode("append")
            .save()
        )

    def retained_offsets(self) -> dict[int, range]:
        """Fetch each partition's retained offset range from the cluster."""
        with closing(self._client()) as consumer:
            topic_partition_cls = getattr(
                self.spark._jvm, "org.apache.kafka.common.TopicPartition"
            )
            partitions = [
                topic_partition_cls(self.name, info.partition())
                for info in consumer.partitionsFor(self.name)
            ]
            start_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            return {
                tp.partition(): range(start_offsets.get(tp), end_offsets.get(tp))
                for tp in partitions
            }

    def starting_offsets(self, progress_df: DataFrame) -> str:
        """Build the connector's ``startingOffsets``, clamped to each partition's retained range."""
        committed_offsets = self._by_partition(
            get_committed_offsets(progress_df), "last_offset"
        )
        start_offsets = {}
        for partition_id, retained in self.retained_offsets().items():
            next_offset = committed_offsets.get(partition_id, NO_OFFSET) + 1
            if 0 < next_offset < retained.start:
                log_args = next_offset, retained.start - 1, self.name, partition_id
                log.warning(
                    "offsets %d to %d of %s:%d expired before they were loaded",
                    *log_args,
                )
            start_offsets[partition_id] = (
                min(next_offset, retained.stop)
                if next_offset > retained.start
                else _KAFKA_EARLIEST
            )
        return json.dumps({self.name: start_offsets})

    @property
    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}

    def _client(self):
        """Create a JVM ``KafkaConsumer`` using the client library bundled with the connector."""
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        config = {"key.deserializer": deserializer, "value.deserializer": deserializer}
        for name, value in self._connection.items():
            if name.startswith("kafka."):
                config[name.removeprefix("kafka.")] = value
        return getattr(
            self.spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )(config)

    def _load_after(
        self, reader: DataFrameReader | DataStreamReader, progress_df: DataFrame | None
    ) -> DataFrame:
        if progress_df is None:
            return self._load(reader, "earliest")
        return unseen(
            self._load(reader, self.starting_offsets(progress_df)), progress_df
        )

    def _by_partition(self, offsets_df: DataFrame, column: str) -> dict[int, int]:
        """Collect one offset per partition of this topic to the driver, as the connector does."""
        topic_offsets_df = offsets_df.filter(F.col("topic") == self.name)
        return dict(topic_offsets_df.select("partition_id", column).collect())

    def _stream_reader(self) -> DataStreamReader:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": self.batch_limit} if self.batch_limit else {}
        )
        return self.spark.readStream.options(**rate_limit_options)

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        start_offsets: str,
        subscription_options: dict[str, str] | None = None,
    ) -> DataFrame:
        source_options = self._connection | (
            subscription_options or {"subscribe": self.name}
        )
        records_df = (
            reader.format("kafka")
            .options(startingOffsets=start_offsets, **source_options)
            .load()
        )
        return records_df.selectExpr(*_KAFKA_READ_COLUMNS)


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    address: str,
    name: str,
    partitions: int = 1,
    batch_limit: int | None = None,
    *,
    any_order: bool = False,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]``, else a ``FolderTopic``."""
    if address.startswith(KAFKA_PREFIX):
        servers = address.removeprefix(KAFKA_PREFIX)
        return KafkaTopic(
            spark, servers, name, partitions, batch_limit, any_order, options or {}
        )
    return FolderTopic(SharedPath(spark, address), name, partitions, batch_limit)
