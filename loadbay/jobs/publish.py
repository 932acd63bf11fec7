"""Publish the rows of a table to a topic."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadbay.operators.records import (
    CONTACT_FORMAT,
    RecordFormat,
    filter_valid,
    encode_records,
    rejected,
)
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sources.topics import Topic

# Message key used when the publisher has no key column.
CONSTANT_KEY = "raw"


@dataclass(frozen=True)
class Publisher:
    """Publishes rows as UTF-8 records, ordered by the unique integer column ``order_by``.

    Without a ``key`` column, all messages use the constant key and go to partition 0. Otherwise,
    messages are partitioned by key. Rows that cannot be published are written to ``rejects`` with
    a reason, and a failed write fails the job.
    """

    topic: Topic
    rejects: FolderTable
    order_by: str
    record_format: RecordFormat = CONTACT_FORMAT
    key: str | None = None

    def __call__(self, rows: DataFrame, load_key: IdempotencyKey | None = None) -> None:
        encoded = encode_records(rows, self.record_format)
        message_key = F.lit(CONSTANT_KEY)
        if self.key is not None:
            message_key = F.col(self.key).cast("string")
            encoded = encoded.withColumn(
                "reason", F.nvl2(message_key, "reason", F.lit("null_key"))
            )
        self.rejects.append(rejected(encoded).drop("line_text"), load_key)
        messages = filter_valid(encoded).select(
            self._partition(rows).alias("partition_id"),
            F.col(self.order_by).alias("sequence"),
            message_key.cast("binary").alias("msg_key"),
            F.col("line_text").cast("binary").alias("msg_value"),
        )
        self.topic.publish(messages, load_key)

    def _partition(self, rows: DataFrame) -> Column:
        if self.key is None:
            return F.lit(0)
        is_integer = isinstance(rows.schema[self.key].dataType, IntegralType)
        return F.pmod(
            self.key if is_integer else F.xxhash64(self.key), self.topic.partitions
        )
