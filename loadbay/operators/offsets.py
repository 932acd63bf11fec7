"""Select messages by offset: unconsumed messages, the next batch, or a time range.

Messages may be delivered more than once, offsets may have gaps, and partitions may be heavily
skewed. Progress is tracked per topic and partition, and only the highest committed offset counts.
"""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import broadcast_if_small, collect_if_small, skew_safe_join
from loadbay.operators.ordering import (
    count_before,
    sequential_ordering,
    with_running_aggregates,
)
from loadbay.operators.records import rejected
from loadbay.schemas import PARTITION_KEY_COLUMNS, POSITION_COLUMNS, PROGRESS_SCHEMA

# Messages consumed per partition in each scheduled run, and the interval between runs.
DEFAULT_BATCH_SIZE = 20
DEFAULT_INTERVAL = timedelta(minutes=5)

# Sentinels for a partition with no committed offset and for the end of an unbounded range.
NO_OFFSET = -1
MAX_OFFSET = 2**63 - 1

# Up to this rank, Spark by default also applies a row_number() filter before the shuffle.
_MAX_PUSHDOWN_RANK = 1000


def progress_from_offsets(
    spark: SparkSession, topic: str, last_offsets: Mapping[int, int]
) -> DataFrame:
    """Build a progress DataFrame from a mapping of partition ID to last consumed offset."""
    rows = [
        dict(topic=topic, partition_id=pid, last_offset=offset)
        for pid, offset in last_offsets.items()
    ]
    rows_array = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{PROGRESS_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def get_committed_offsets(progress: DataFrame) -> DataFrame:
    """Return the highest committed offset per partition, ignoring later commits of lower ones."""
    return progress.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.max("last_offset").alias("last_offset")
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest message offset per partition as a progress DataFrame."""
    return messages.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.max("msg_offset").alias("last_offset")
    )


def unseen(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each partition's messages above its committed offset, or all if it has no commit."""
    committed, committed_table = collect_if_small(get_committed_offsets(progress))
    if committed_table is not None:
        if committed_table.num_rows == 0:
            return messages
        messages = messages.filter(_offset_pushdown_filter(committed_table))
    joined = skew_safe_join(messages, committed, PARTITION_KEY_COLUMNS, "left")
    return joined.filter(f"msg_offset > coalesce(last_offset, {NO_OFFSET})").drop(
        "last_offset"
    )


def _offset_pushdown_filter(committed: pa.Table) -> Column:
    """Build a coarse pre-filter for ``unseen`` from literals, so the scan can skip old files.

    It excludes offsets up to the lowest committed offset of the topic with the most partitions,
    provided that every partition between that topic's first and last has a commit.
    """
    topic, partition_count = Counter(committed["topic"].to_pylist()).most_common(1)[0]
    topic_offsets = committed.filter(pc.field("topic") == topic)
    min_partition, max_partition = (
        pc.min_max(topic_offsets["partition_id"]).as_py().values()
    )
    if partition_count != max_partition - min_partition + 1:
        return F.lit(True)
    has_commit = (F.col("topic") == topic) & F.col("partition_id").between(
        min_partition, max_partition
    )
    return ~has_commit | (
        F.col("msg_offset") > pc.min(topic_offsets["last_offset"]).as_py()
    )


def filter_consumed(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the messages at or below their partition's committed offset."""
    return filter_by_offset_ranges(
        messages, get_committed_offsets(progress).withColumn("first_offset", F.lit(0))
    )


def filter_by_offset_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each partition's messages from ``first_offset`` to ``last_offset``, inclusive."""
    ranges, ranges_table = collect_if_small(
        ranges.select(*PARTITION_KEY_COLUMNS, "first_offset", "last_offset")
    )
    if ranges_table is not None:
        min_offset = pc.min(ranges_table["first_offset"])
        max_offset = pc.max(ranges_table["last_offset"])
        messages = messages.filter(
            F.col("msg_offset").between(min_offset.as_py(), max_offset.as_py())
        )
    return (
        skew_safe_join(messages, ranges, PARTITION_KEY_COLUMNS)
        .filter("msg_offset BETWEEN first_offset AND last_offset")
        .drop("first_offset", "last_offset")
    )


def get_first_offsets(messages: DataFrame, cap: int) -> DataFrame:
    """Return the ``cap`` lowest distinct offsets of each partition.

    For a small batch, offsets are packed into a bitmap of 64-bit words to avoid shuffling one row
    per backlog message. The batch always falls within the first ``cap`` words.
    """
    if cap < 1:
        raise ValueError("a batch must be allowed at least one message")
    if cap > _MAX_PUSHDOWN_RANK:
        positions = messages.select(*POSITION_COLUMNS)
        ordering = sequential_ordering(PARTITION_KEY_COLUMNS, "msg_offset")
        ranked = with_running_aggregates(
            positions.distinct(), ordering, ahead=count_before()
        )
        return ranked.filter(F.col("ahead") < cap).drop("ahead")
    words = with_offset_bits(messages).groupBy(*PARTITION_KEY_COLUMNS, "word")
    positions = (
        _take_lowest(words.agg(F.bit_or("bit").alias("bits")), "word", cap)
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(bits, place) = 1")
        .selectExpr(*PARTITION_KEY_COLUMNS, "word * 64 + place AS msg_offset")
    )
    return _take_lowest(positions, "msg_offset", cap)


def with_offset_bits(messages: DataFrame) -> DataFrame:
    """Add each offset's bitmap position: its 64-bit ``word`` index and its ``bit`` mask."""
    return messages.selectExpr(
        "*", "msg_offset >> 6 AS word", "shiftleft(1L, int(msg_offset & 63)) AS bit"
    )


def _take_lowest(df: DataFrame, column: str, limit: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*PARTITION_KEY_COLUMNS).orderBy(column)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit).drop("rank")


def get_batch_ranges(messages: DataFrame, cap: int | None) -> DataFrame:
    """Return the offset range of each partition's first ``cap`` messages, or of all if None."""
    batch = messages if cap is None else get_first_offsets(messages, cap)
    return batch.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def get_rejects_and_bounds(decoded: DataFrame) -> DataFrame:
    """Return deduplicated malformed messages and each partition's first and last valid offsets.

    The result has the same ``quarantine_rows`` and spans the same offset ranges as ``decoded``.
    """
    source_columns = {
        "rejected_at": "msg_offset",
        "msg_value": "msg_value",
        "field_count": "field_count",
    }
    reject_columns = {
        name: F.when(F.isnotnull("reason"), F.col(source))
        for name, source in source_columns.items()
    }
    grouped = decoded.withColumns(reject_columns).groupBy(
        *PARTITION_KEY_COLUMNS, "reason", *source_columns
    )
    bounds = F.array_distinct(F.array(F.min("msg_offset"), F.max("msg_offset")))
    return grouped.agg(F.explode(bounds).alias("msg_offset")).drop("rejected_at")


def advance_progress(
    messages: DataFrame, progress: DataFrame, cap: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return each partition's committed offset before and after the next batch, and batch size."""
    batch = get_first_offsets(unseen(messages, progress), cap)
    commits = progress.select(*PARTITION_KEY_COLUMNS, "last_offset")
    old_offset = F.coalesce(F.max("last_offset"), F.lit(NO_OFFSET))
    return (
        batch.unionByName(commits, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(
            old_offset.alias("old_offset"),
            F.count("msg_offset").alias("record_count"),
            F.coalesce(F.max("msg_offset"), old_offset).alias("new_offset"),
        )
    )


def plan_batches(
    backlog: DataFrame,
    first_run: datetime,
    size: int = DEFAULT_BATCH_SIZE,
    interval: timedelta = DEFAULT_INTERVAL,
) -> DataFrame:
    """Split each partition into consecutive batches of ``size`` messages, one per scheduled run."""
    sizes = backlog.selectExpr(
        *POSITION_COLUMNS, "coalesce(length(msg_value), 0) AS bytes"
    ).distinct()
    ranked = with_running_aggregates(
        sizes,
        sequential_ordering(PARTITION_KEY_COLUMNS, "msg_offset"),
        ahead=count_before(),
    )
    batches = ranked.groupBy(
        *PARTITION_KEY_COLUMNS, F.expr(f"ahead DIV {size:d} + 1").alias("batch_no")
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("message_count"),
        F.sum("bytes").alias("value_bytes"),
    )
    delay_micros = (F.col("batch_no") - 1) * (interval // timedelta(microseconds=1))
    return batches.withColumn(
        "run_at", F.timestamp_micros(F.unix_micros(F.lit(first_run)) + delay_micros)
    )


def get_offset_ranges_by_time(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each partition's offset range from ``start`` (inclusive) to ``end`` (exclusive).

    A time resolves to the lowest offset with a timestamp at or after it. Because the ranges are
    offset-based, adjacent ones have no overlaps or gaps even when timestamps are out of order.
    """
    first_offset = F.min("msg_offset")
    exclusive_end = F.min(F.when(F.col("msg_ts") >= end, F.col("msg_offset")))
    last_offset = F.coalesce(exclusive_end - 1, F.lit(MAX_OFFSET))
    return (
        messages.filter(F.col("msg_ts") >= start)
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(first_offset.alias("first_offset"), last_offset.alias("last_offset"))
    )


def mark_arrivals(messages: DataFrame, instant: datetime) -> DataFrame:
    """Add ``is_arrival``, true from each partition's first offset at or after ``instant`` on."""
    recent = messages.filter(F.col("msg_ts") >= instant)
    start_offsets = broadcast_if_small(
        get_batch_ranges(recent, cap=None).drop("last_offset")
    )
    joined = skew_safe_join(messages, start_offsets, PARTITION_KEY_COLUMNS, "left")
    is_arrival = F.expr("coalesce(msg_offset >= first_offset, false)")
    return joined.withColumn("is_arrival", is_arrival).drop("first_offset")


def find_first_rejects(decoded: DataFrame) -> DataFrame:
    """Return the ``blocked_offset`` and ``reason`` of each partition's first malformed message."""
    first_reject = F.min(
        F.struct(F.col("msg_offset").alias("blocked_offset"), "reason")
    )
    blocked = (
        rejected(decoded)
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(first_reject.alias("first"))
    )
    return blocked.select(*PARTITION_KEY_COLUMNS, "first.*")


def filter_before_first_reject(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the messages before their partition's entry in ``find_first_rejects``, if any."""
    blocked = broadcast_if_small(
        rejects.select(*PARTITION_KEY_COLUMNS, "blocked_offset")
    )
    joined = skew_safe_join(messages, blocked, PARTITION_KEY_COLUMNS, "left")
    return joined.filter("coalesce(msg_offset < blocked_offset, true)").drop(
        "blocked_offset"
    )
