"""Queries that replay recorded datasets through the streaming jobs and return the output tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.text import utf8_length
from loadbay.jobs.publish import Publisher
from loadbay.operators.joins import union_by_name
from loadbay.operators.offsets import mark_arrivals
from loadbay.plans.inputs import (
    PACKED_COLUMNS,
    STANDARD_HEADER,
    contact_topic,
    read_fetched_files,
    replayed_topic,
    topic_from_playback,
)
from loadbay.plans.workspace import Workspace
from loadbay.schemas import CONTACT_FIELDS, CONTACT_TOPIC, GENERATED_COLUMNS
from loadbay.sources.datasets import read_table
from loadbay.sources.landing import compact_downloads
from loadbay.sources.playback import DEFAULT_LOTS, Playback
from loadbay.sources.topics import FolderTopic
from loadbay.storage import materialize
from loadbay.streaming import contacts, loads, monitors

CONSUMER_START = datetime(2024, 3, 18, tzinfo=UTC)
HANDOVER_TIMES = (datetime(2024, 3, 18, tzinfo=UTC), datetime(2024, 3, 25, tzinfo=UTC))


def contact_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages into the contact table from the saved offsets, across a restart."""
    workspace = Workspace.new(spark, "topic-load")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    workspace.consumer(topic).start_from(
        read_table(spark, data_dir, "consumer_progress")
    )
    for _ in playback.in_two_deliveries():
        consumer = workspace.consumer(topic)
        loads.follow_topic(consumer, interval=None).awaitTermination()
    return consumer.loader.target.read().select(
        "partition_id", "msg_offset", "id", *CONTACT_FIELDS
    )


def contact_growing_topic_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals for batch, stream and batch phases as a topic gains messages and partitions."""
    workspace = Workspace.new(spark, "handover")
    messages_df = (
        contact_topic(spark, data_dir)
        .read()
        .withColumn("lot", F.col("partition_id") % 3)
    )
    for chunk_id, start in enumerate(HANDOVER_TIMES, start=1):
        chunk_col = F.greatest("lot", F.when(F.col("is_arrival"), chunk_id))
        messages_df = (
            mark_arrivals(messages_df, start)
            .withColumn("lot", chunk_col)
            .drop("is_arrival")
        )
    playback = Playback.of_lots(messages_df, workspace.folder / "messages")
    consumer = workspace.consumer(topic_from_playback(playback))
    phase_dfs = []
    consumer.start_from(read_table(spark, data_dir, "consumer_progress"))
    size_bytes = utf8_length(CONTACT_FIELDS).alias("bytes")
    for phase in (1, 2, 3):
        playback.deliver(below=phase)
        if phase != 2:
            consumer.run(cap=None)
        if phase != 1:
            loads.follow_topic(consumer, interval=None).awaitTermination()
        # These reads are pinned to the current loads. Materialize progress before it is replaced.
        snapshot_df = union_by_name(
            consumer.loader.target.read().select("partition_id", size_bytes),
            consumer.loader.quarantine.read().select("partition_id", "reason"),
            materialize(consumer.progress.read().select("partition_id", "last_offset")),
        )
        phase_dfs.append(snapshot_df.withColumn("phase_no", F.lit(phase)))
    totals = {
        "loaded_rows": F.count("bytes"),
        "quarantined_rows": F.count("reason"),
        "loaded_bytes": F.zeroifnull(F.sum("bytes")),
    }
    phase_window = Window.partitionBy("partition_id").orderBy("phase_no")
    deltas = (
        (total - F.lag(total, 1, 0).over(phase_window)).alias(name)
        for name, total in totals.items()
    )
    by_phase = union_by_name(*phase_dfs).groupBy("phase_no", "partition_id")
    report_df = by_phase.agg(*deltas, F.max("last_offset").alias("last_offset"))
    return report_df.filter("loaded_rows + quarantined_rows > 0")


def stream_start_latest(
    spark: SparkSession, data_dir: str, start: datetime = CONSUMER_START
) -> DataFrame:
    """Return the rows loaded by a consumer that starts at the latest offsets, stops and resumes."""
    workspace = Workspace.new(spark, "start-latest")
    flagged_df = mark_arrivals(contact_topic(spark, data_dir).read(), start)
    chunk_col = F.when(
        F.col("is_arrival"), 1 + F.monotonically_increasing_id() % 2
    ).otherwise(0)
    chunked_df = flagged_df.withColumn("lot", chunk_col).drop("is_arrival")
    playback = Playback.of_lots(chunked_df, workspace.folder / "messages")
    topic = topic_from_playback(playback)
    runner = workspace.runner()
    loader = workspace.contact_loader()
    for _ in playback.in_two_deliveries(first_lots=1):
        loads.load_messages(
            topic.stream_from_end(runner.state), loader, runner
        ).awaitTermination()
    return loader.target.read().drop(*GENERATED_COLUMNS)


def contact_publish_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded copies of each contact when the producer and consumer each restart once."""
    workspace = Workspace.new(spark, "contact-route")
    outbound_df = read_table(spark, data_dir, "outbound_contacts")
    playback = Playback.of_rows(outbound_df, workspace.folder / "queue")
    topic = FolderTopic(workspace.folder / "broker", CONTACT_TOPIC)
    publisher = Publisher(
        topic, workspace.namespace.table("rejected_contacts"), order_by="contact_id"
    )
    loader = workspace.contact_loader()
    for _ in playback.in_two_deliveries():
        outbound_stream = playback.stream(outbound_df.schema)
        loads.publish_rows(
            outbound_stream, publisher, workspace.runner("producer")
        ).awaitTermination()
        loads.load_messages(
            topic.stream(), loader, workspace.runner("consumer")
        ).awaitTermination()
    return (
        loader.target.read().groupBy(*CONTACT_FIELDS).agg(F.count("*").alias("copies"))
    )


def stream_contact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of contact records across a restart."""
    workspace = Workspace.new(spark, "stream-dedup")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    target = workspace.namespace.target("distinct_contacts")
    for _ in playback.in_two_deliveries():
        contacts.load_distinct_contacts(
            topic.stream(), target, workspace.runner()
        ).awaitTermination()
    return target.read().drop(*GENERATED_COLUMNS)


def stream_contact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest contact details for each email from the stream, across a restart."""
    workspace = Workspace.new(spark, "stream-upsert")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    table = workspace.namespace.table("latest_contacts")
    for _ in playback.in_two_deliveries():
        contacts.upsert_contacts(
            topic.stream(), table, workspace.runner()
        ).awaitTermination()
    return table.read().drop("partition_id", "msg_offset")


def stream_contact_employee_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid contact message to current employees by email."""
    workspace = Workspace.new(spark, "employee-match")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    playback.deliver()
    employees_df = read_table(spark, data_dir, "emp_records")
    table = workspace.namespace.table("matches")
    contacts.match_employees(
        topic.stream(), employees_df, table, workspace.runner()
    ).awaitTermination()
    return table.read().drop("topic", "msg_ts")


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed messages in five-minute windows, across a restart."""
    workspace = Workspace.new(spark, "ingest-metrics")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    table = workspace.namespace.table("ingest_metrics")
    for _ in playback.in_two_deliveries():
        monitors.track_metrics(
            topic.stream(), table, workspace.runner()
        ).awaitTermination()
    return table.read()


def stream_producer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each producer's messages. A gap of more than five minutes ends a session."""
    workspace = Workspace.new(spark, "producer-sessions")
    playback, topic = replayed_topic(data_dir, workspace.folder)
    playback.deliver()
    table = workspace.namespace.table("producer_sessions")
    monitors.track_sessions(
        topic.stream(), table, workspace.runner()
    ).awaitTermination()
    return table.read().selectExpr(
        "hex(msg_key) AS key_hex", "first_ts", "last_ts", "event_count AS message_count"
    )


def stream_publish_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each outbound contact to the messages that delivered it within five minutes."""
    workspace = Workspace.new(spark, "delivery-check")
    outbound_df = read_table(spark, data_dir, "outbound_contacts")
    outbound_playback = Playback.of_rows(outbound_df, workspace.folder / "queue")
    topic_playback, topic = replayed_topic(data_dir, workspace.folder)
    outbound_playback.deliver()
    topic_playback.deliver()
    table = workspace.namespace.table("deliveries")
    streams = outbound_playback.stream(outbound_df.schema), topic.stream()
    monitors.check_deliveries(*streams, table, workspace.runner()).awaitTermination()
    return table.read()


def stream_csv_autoload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream standard-header CSVs from a folder across a restart and summarize each download."""
    workspace = Workspace.new(spark, "csv-autoload")
    downloads_dir = workspace.folder / "downloads"
    compact_downloads(
        read_fetched_files(spark, data_dir),
        STANDARD_HEADER,
        downloads_dir,
        DEFAULT_LOTS,
    )
    playback = Playback(downloads_dir)
    target = workspace.namespace.target("emp_records")
    for _ in playback.in_two_deliveries():
        loads.autoload_csv(
            playback.folder,
            PACKED_COLUMNS,
            target,
            workspace.runner(),
            playback.files_per_batch,
        ).awaitTermination()
    return (
        target.read()
        .groupBy("download_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("employee_count"),
            F.max("salary").alias("max_salary"),
            F.max("updated_at").alias("max_updated_at"),
        )
    )
