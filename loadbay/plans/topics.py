"""Batch queries that decode, load and audit the recorded topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.contacts import email_key
from loadbay.functions.text import utf8_length
from loadbay.jobs.archive import archive_messages, read_archive
from loadbay.jobs.topic_load import (
    ORIGIN_COLUMNS,
    ScheduledConsumer,
    load_repaired,
    replay_time_range,
)
from loadbay.models.volume import compute_hourly_volumes, detect_volume_anomalies
from loadbay.operators import offsets, topic_audit, topic_content
from loadbay.operators.joins import union_by_name
from loadbay.operators.offsets import DEFAULT_BATCH_SIZE, NO_OFFSET
from loadbay.operators.records import filter_valid, decode_messages, quarantine_rows
from loadbay.plans.inputs import contact_topic
from loadbay.plans.workspace import LOAD_TIME, Workspace
from loadbay.schemas import CONTACT_FIELDS, GENERATED_COLUMNS, PARTITION_KEY_COLUMNS
from loadbay.sinks.merging import MergingTable
from loadbay.sources.datasets import read_table
from loadbay.sources.staging import StagingArea

REPLAY_START = datetime(2024, 3, 11, tzinfo=UTC)
REPLAY_END = datetime(2024, 3, 25, tzinfo=UTC)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _read_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_progress")


def _create_consumer(
    workspace: Workspace, data_dir: str, **settings
) -> ScheduledConsumer:
    """Create a contact topic consumer in the workspace, starting from the recorded offsets."""
    consumer = workspace.consumer(
        contact_topic(workspace.folder.spark, data_dir), **settings
    )
    consumer.start_from(_read_progress(workspace.folder.spark, data_dir))
    return consumer


def _by_partition(*tables: DataFrame) -> GroupedData:
    return union_by_name(*tables).groupBy("partition_id")


def contact_scheduled_run(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Stage and load the next ``cap`` messages of each partition in one scheduled run."""
    workspace = Workspace.new(spark, "scheduled-run")
    consumer = _create_consumer(
        workspace, data_dir, staging=StagingArea(workspace.folder / "staging")
    )
    consumer.run(cap)
    return consumer.loader.target.read().drop(*GENERATED_COLUMNS)


def contact_load_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the offset commit, rerun, and return the totals per partition."""
    workspace = Workspace.new(spark, "crash-recovery")
    crashed_consumer = _create_consumer(workspace, data_dir)
    crashed_consumer.open_batch(DEFAULT_BATCH_SIZE)
    crashed_consumer.store_batch()

    restarted_consumer = _create_consumer(workspace, data_dir)
    restarted_consumer.run(cap=None)
    loader = restarted_consumer.loader
    return (
        _by_partition(
            loader.target.read().select(
                "partition_id", utf8_length(CONTACT_FIELDS).alias("bytes")
            ),
            loader.quarantine.read().select("partition_id", "reason"),
            restarted_consumer.progress.read(),
        )
        .agg(
            F.count("bytes").alias("loaded_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.zeroifnull(F.sum("bytes")).alias("loaded_bytes"),
            F.max("last_offset").alias("last_offset"),
        )
        .filter("loaded_rows + quarantined_rows > 0")
    )


def contact_consumer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two consumer groups twice, rewinding one in between, and return the rows each loaded."""
    workspace = Workspace.new(spark, "consumer-groups")
    consumers = {
        "kafka_connection": _create_consumer(
            workspace, data_dir, group="kafka_connection"
        ),
        "audit": workspace.consumer(contact_topic(spark, data_dir), "audit"),
    }
    consumers["audit"].seek(19)
    for consumer in consumers.values():
        consumer.run(cap=None)
    last_ids = {
        name: consumer.loader.target.state().last_id
        for name, consumer in consumers.items()
    }
    commits_by_partition = _read_progress(spark, data_dir).groupBy(
        *PARTITION_KEY_COLUMNS
    )
    consumers["kafka_connection"].seek(
        commits_by_partition.agg(F.min("last_offset").alias("last_offset"))
    )
    group_dfs = []
    for name, consumer in consumers.items():
        consumer.run(cap=None)
        run_no = F.when(F.col("id") <= last_ids[name], 1).otherwise(2).alias("run_no")
        loaded_df = consumer.loader.target.read()
        group_name = F.lit(name).alias("group_name")
        group_dfs.append(
            loaded_df.select(group_name, *ORIGIN_COLUMNS, run_no, *CONTACT_FIELDS)
        )
    return union_by_name(*group_dfs)


def topic_load_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a fail-fast load's progress per partition and any malformed message blocking it."""
    consumer = _create_consumer(
        Workspace.new(spark, "fail-fast"), data_dir, on_error="stop"
    )
    consumer.run(cap=None)
    loaded_df = consumer.loader.target.read().select(*ORIGIN_COLUMNS)
    return (
        _by_partition(loaded_df, consumer.progress.read(), consumer.blocked.read())
        .agg(
            F.count("msg_offset").alias("loaded_rows"),
            F.coalesce(F.max("last_offset"), F.lit(NO_OFFSET)).alias("last_offset"),
            F.max("blocked_offset").alias("blocked_offset"),
            F.max("reason").alias("reason"),
        )
        .filter("loaded_rows > 0 OR blocked_offset IS NOT NULL")
    )


def topic_replay_time_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    end: datetime = REPLAY_END,
) -> DataFrame:
    """Backfill the valid contact messages between the offsets for ``start`` and ``end``."""
    loader = Workspace.new(spark, "replay").contact_loader(
        "contact_backfill", ("msg_ts",)
    )
    replay_time_range(contact_topic(spark, data_dir), loader, start, end)
    return loader.target.read().drop(*GENERATED_COLUMNS)


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all contact messages that fail strict decoding."""
    quarantine = Workspace.new(spark, "quarantine").namespace.table("quarantine")
    decoded_df = decode_messages(contact_topic(spark, data_dir).read())
    quarantine.append(quarantine_rows(decoded_df).distinct())
    return quarantine.read().selectExpr(
        *ORIGIN_COLUMNS, "hex(msg_value) AS value_hex", "reason", "field_count"
    )


def topic_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts recovered from quarantine, with the repair applied to each."""
    loader = Workspace.new(spark, "repair").contact_loader(
        "repaired_contacts", ("repair",)
    )
    decoded_df = decode_messages(contact_topic(spark, data_dir).read())
    loader.quarantine.append(quarantine_rows(decoded_df).distinct())
    load_repaired(loader)
    return loader.target.read().drop(*GENERATED_COLUMNS)


def topic_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse contact messages with at least four fields, putting any extras in ``dropped_text``."""
    messages_df = (
        contact_topic(spark, data_dir)
        .read()
        .select(*ORIGIN_COLUMNS, "msg_value")
        .distinct()
    )
    decoded_df = decode_messages(messages_df, strict=False)
    return filter_valid(decoded_df).select(
        *ORIGIN_COLUMNS, *CONTACT_FIELDS, "dropped_text"
    )


def topic_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw messages of all topics, partitioned by date, and read them back."""
    archive_dir = Workspace.new(spark, "raw-archive").folder / "archive"
    archive_messages(_read_messages(spark, data_dir), archive_dir)
    return read_archive(archive_dir)


def topic_microbatch_plan(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Split the contact topic's backlog into micro-batches scheduled five minutes apart."""
    backlog_df = contact_topic(spark, data_dir).read(_read_progress(spark, data_dir))
    return offsets.plan_batches(backlog_df, LOAD_TIME, size).drop("topic")


def topic_progress_advance(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return the saved offsets for each topic partition after advancing by one batch."""
    progress_table = Workspace.new(spark, "progress").namespace.table(
        "consumer_progress"
    )
    progress_table.replace(
        offsets.advance_progress(
            _read_messages(spark, data_dir), _read_progress(spark, data_dir), cap
        )
    )
    return progress_table.read()


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition, flagging saved offsets that are missing or too high."""
    return topic_audit.compute_consumer_lag(
        _read_messages(spark, data_dir), _read_progress(spark, data_dir)
    )


def topic_progress_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound an offset (e.g. from overlapping runs) and by how much."""
    return topic_audit.find_offset_rewinds(_read_progress(spark, data_dir))


def topic_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from message timestamp to load, per topic and day."""
    return topic_audit.compute_load_latency(
        _read_messages(spark, data_dir), _read_progress(spark, data_dir)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing or were redelivered."""
    return topic_audit.find_offset_anomalies(_read_messages(spark, data_dir))


def topic_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message lateness per partition to show the watermark delay required."""
    return topic_audit.summarize_lateness(_read_messages(spark, data_dir))


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts whose counts differ between the consumed messages and the contact table."""
    consumed_df = offsets.filter_consumed(
        contact_topic(spark, data_dir).read(), _read_progress(spark, data_dir)
    )
    source_df = filter_valid(
        decode_messages(consumed_df.select(*ORIGIN_COLUMNS, "msg_value").distinct())
    )
    target_df = read_table(spark, data_dir, "contact_records")
    return topic_audit.reconcile(source_df, target_df, CONTACT_FIELDS)


def topic_key_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest contact per key, excluding keys deleted by a tombstone (null value)."""
    snapshot_table = Workspace.new(spark, "key-snapshot").namespace.table(
        "contact_snapshot"
    )
    snapshot_table.replace(
        topic_content.build_key_snapshot(contact_topic(spark, data_dir).read())
    )
    return snapshot_table.read().drop("topic")


def topic_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1 in 500 of their topic's keyed deliveries."""
    return topic_content.find_hot_keys(_read_messages(spark, data_dir))


def topic_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message size percentiles for each partition."""
    return topic_content.compute_size_quantiles(_read_messages(spark, data_dir))


def topic_distinct_contacts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct email counts from stored sketches."""
    table = Workspace.new(spark, "distinct-contacts").namespace.table(
        "contact_sketches"
    )
    sketch_table = MergingTable(table, topic_content.combine_sketches, "msg_date")
    valid_df = filter_valid(decode_messages(contact_topic(spark, data_dir).read()))
    contacts_df = valid_df.withColumn("contact", email_key("email"))
    sketch_table.merge(topic_content.build_daily_sketches(contacts_df, "contact"))
    estimates_df = topic_content.estimate_distinct_counts(table.read()).drop("topic")
    return estimates_df.withColumnsRenamed(
        {"day_items": "day_contacts", "items_to_date": "contacts_to_date"}
    )


def topic_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic's hourly volume as outage, surge or normal against its expected value."""
    return detect_volume_anomalies(
        compute_hourly_volumes(_read_messages(spark, data_dir))
    )
