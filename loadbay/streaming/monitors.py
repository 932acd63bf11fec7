"""Streaming jobs that maintain monitoring tables for a topic.

None of them uses a watermark, so messages are counted no matter how late they arrive. State is
therefore kept in the tables themselves, since a state store could never evict anything.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.functions.dates import DAY, MICROS_PER_SECOND, MINUTE, time_bucket
from loadbay.functions.text import digest
from loadbay.operators.intervals import (
    activity_spans,
    count_following_events,
    merge_spans,
)
from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.operators.records import CONTACT_FORMAT, RecordFormat, decode_messages
from loadbay.schemas import POSITION_COLUMNS
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.merging import MergingTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sinks.versions import Partitioning
from loadbay.storage import cached
from loadbay.streaming.redeliveries import once_per_message
from loadbay.streaming.runner import StreamRunner

FIVE_MINUTES = 5 * MINUTE

_DAY_MICROS = DAY * MICROS_PER_SECOND
_BY_DAY = Partitioning("day", "long", f"micros DIV {_DAY_MICROS}")
_METRICS = ("message_count", "valid_count", "invalid_count", "value_bytes")
_DELIVERIES_SCHEMA = "contact_id bigint, match_count bigint, first_msg_ts timestamp"


def metrics_table(table: FolderTable) -> MergingTable:
    """Return a table that sums message counts and bytes per ``window_start``."""
    sums = [F.sum(name).alias(name) for name in _METRICS]
    day_expr = f"unix_seconds(window_start) DIV {DAY}"
    return MergingTable(
        table, lambda df: df.groupBy("window_start").agg(*sums), day_expr
    )


def track_metrics(
    messages: DataFrame,
    table: FolderTable,
    runner: StreamRunner,
    window_seconds: int = FIVE_MINUTES,
    record_format: RecordFormat = CONTACT_FORMAT,
) -> StreamingQuery:
    """Aggregate valid and malformed messages per tumbling window into ``metrics_table``."""
    window_start = F.timestamp_seconds(
        time_bucket("msg_ts", window_seconds) * window_seconds
    )
    decoded_df = decode_messages(messages, record_format).withColumn(
        "window_start", window_start
    )
    metrics_df = decoded_df.selectExpr(
        *POSITION_COLUMNS,
        "msg_ts",
        "window_start",
        "1L AS message_count",
        "bigint(reason IS NULL) AS valid_count",
        "bigint(reason IS NOT NULL) AS invalid_count",
        "bigint(nvl(length(msg_value), 0)) AS value_bytes",
    )
    table.provision(metrics_df.select("window_start", *_METRICS).schema)
    sink = metrics_table(table)

    def merge_batch(batch_df: DataFrame, load_key: IdempotencyKey) -> None:
        sink.merge(batch_df.select("window_start", *_METRICS), load_key)

    return runner.start(metrics_df, once_per_message(merge_batch, runner.state))


def sessions_table(table: FolderTable, gap_seconds: int = FIVE_MINUTES) -> MergingTable:
    """Return a table of sessions per ``msg_key``, split at gaps longer than ``gap_seconds``."""
    merge_sessions = partial(merge_spans, key="msg_key", gap_seconds=gap_seconds)
    return MergingTable(table, merge_sessions, "msg_key")


def track_sessions(
    messages: DataFrame,
    table: FolderTable,
    runner: StreamRunner,
    gap_seconds: int = FIVE_MINUTES,
) -> StreamingQuery:
    """Sessionize messages into ``sessions_table``. A late message may merge two stored sessions."""
    sink = sessions_table(table, gap_seconds)
    sessionize = partial(
        activity_spans, key="msg_key", instant="msg_ts", gap_seconds=gap_seconds
    )

    def merge_batch(batch_df: DataFrame, load_key: IdempotencyKey) -> None:
        sink.merge(sessionize(batch_df), load_key)

    keyed_df = messages.dropna(subset="msg_key").drop("msg_value")
    table.provision(sessionize(keyed_df).schema)
    return runner.start(keyed_df, once_per_message(merge_batch, runner.state))


def deliveries_table(table: FolderTable) -> MergingTable:
    """Return a table of matches per ``contact_id``. Counts are recomputed and never decrease."""
    aggs = F.max("match_count").alias("match_count"), F.min("first_msg_ts").alias(
        "first_msg_ts"
    )
    # Bucket by ID range, since contacts that are queued together are delivered together.
    range_expr = "contact_id >> 14"
    return MergingTable(
        table, lambda df: df.groupBy("contact_id").agg(*aggs), range_expr
    )


def check_deliveries(
    contacts: DataFrame,
    messages: DataFrame,
    table: FolderTable,
    runner: StreamRunner,
    within_seconds: int = FIVE_MINUTES,
) -> StreamingQuery:
    """Record in ``deliveries_table`` which queued contacts reached the topic on time.

    Both streams are appended to an event log keyed by record digest and partitioned by day. Each
    batch recomputes counts for the affected queued records, reading only the partitions in range.
    """
    queued_df = contacts.select(
        digest(CONTACT_FORMAT.line()).alias("digest"),
        F.unix_micros("created_at").alias("micros"),
        "contact_id",
    )
    sent_df = messages.dropna(subset="msg_value").select(
        digest("msg_value").alias("digest"),
        F.unix_micros("msg_ts").alias("micros"),
        *POSITION_COLUMNS,
    )
    table.provision(StructType.fromDDL(_DELIVERIES_SCHEMA))
    event_log = FolderTable(runner.state / "events")
    sink = deliveries_table(table)
    events = queued_df.unionByName(sent_df, allowMissingColumns=True)
    event_log.provision(events.schema, _BY_DAY)

    def update_deliveries(batch_df: DataFrame, load_key: IdempotencyKey) -> None:
        days = None
        if not event_log.has_load(load_key):
            event_log.consolidate(_rebalance_by_day)
            observation = Observation()
            rebalanced_df = _rebalance_by_day(batch_df).observe(
                observation, _collect_nearby_days(within_seconds)
            )
            if event_log.append(rebalanced_df, load_key) == 0:
                return
            days = observation.get["days"]
        nearby_df = read_nearby_events(
            event_log, event_log.read_newest_load(), within_seconds, days
        )
        affected_df = materialize_with_join_hint(
            _affected_digests(event_log, nearby_df)
        )
        with cached(
            skew_safe_join(nearby_df, affected_df, ["digest"], "left_semi").distinct()
        ) as matched_df:
            sink.merge(_count_deliveries(matched_df, within_seconds), load_key)

    return runner.start(events, update_deliveries)


def read_nearby_events(
    event_log: FolderTable,
    events: DataFrame,
    within_seconds: int,
    days: Sequence[int] | None = None,
) -> DataFrame:
    """Read the log's day partitions that come within ``within_seconds`` of any of ``events``.

    ``events`` is scanned to find those partitions, unless ``days`` was collected at write time.
    """
    if days is None:
        days = events.agg(_collect_nearby_days(within_seconds)).first()["days"]
    partition_names = {f"day={day}" for day in days}
    folders = event_log.versions.partition_folders(event_log.state())
    return event_log.read(
        [folder for folder in folders if folder.name in partition_names]
    )


def _collect_nearby_days(within_seconds: int) -> Column:
    margin = within_seconds * MICROS_PER_SECOND
    days_expr = f"sequence((micros - {margin}) DIV {_DAY_MICROS}, (micros + {margin}) DIV {_DAY_MICROS})"
    return F.array_distinct(F.flatten(F.collect_set(F.expr(days_expr)))).alias("days")


def _affected_digests(event_log: FolderTable, nearby_df: DataFrame) -> DataFrame:
    """Return queued contacts' digests found in the latest load, which ``nearby_df`` must include."""
    latest_load = event_log.versions.name_of(
        event_log.versions.load_folder(event_log.state())
    )
    is_new = F.col("_metadata.file_path").contains(f"/{latest_load}/")
    return (
        nearby_df.withColumns(
            {"is_new": is_new, "is_queued": F.isnotnull("contact_id")}
        )
        .filter("is_new OR is_queued")
        .groupBy("digest")
        .agg((F.some("is_new") & F.some("is_queued")).alias("is_affected"))
        .filter("is_affected")
        .select("digest")
    )


def _rebalance_by_day(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("day", F.expr(_BY_DAY.expression))
        .hint("rebalance", "day")
        .drop("day")
    )


def _count_deliveries(events: DataFrame, within_seconds: int) -> DataFrame:
    queued_df = events.dropna(subset="contact_id").select(
        "contact_id", "digest", "micros"
    )
    counts_df = count_following_events(
        queued_df, events.filter("contact_id IS NULL"), "digest", within_seconds
    )
    return counts_df.selectExpr(
        "contact_id", "match_count", "timestamp_micros(first_micros) AS first_msg_ts"
    )
