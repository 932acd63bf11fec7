"""CLI command handlers. Each builds its sources and sinks from the options and runs a job.

Rejected and removed records are stored in warehouse tables named after the target or topic.
"""

import logging
import os
from argparse import Namespace as Options

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.text import quoted
from loadbay.jobs import (
    archive,
    backfill,
    csv_load,
    erasure,
    maintenance,
    staged_load,
    topic_load,
)
from loadbay.jobs.progress import ProgressTable
from loadbay.jobs.publish import Publisher
from loadbay.operators import profiling, topic_audit
from loadbay.operators.csv_headers import unless_exactly
from loadbay.operators.offsets import filter_consumed, get_committed_offsets
from loadbay.operators.records import CONTACT_FORMAT, RecordFormat
from loadbay.plans.registry import discover_queries
from loadbay.schemas import GENERATED_COLUMNS
from loadbay.sinks.catalog import CatalogTable, CatalogTarget, Namespace
from loadbay.sinks.database import DatabaseTarget
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.jdbc import Database
from loadbay.sinks.target import Target
from loadbay.sources.csv_files import read_csv, read_csv_files
from loadbay.sources.staging import StagingArea
from loadbay.sources.synthetic import generate_contacts, stream_contacts
from loadbay.sources.topics import Topic, open_topic
from loadbay.sources.urls import resolve_source_paths
from loadbay.storage import SharedPath
from loadbay.streaming import loads, monitors
from loadbay.streaming.contacts import upsert_contacts
from loadbay.streaming.runner import StreamRunner

# A password passed on the command line would be visible in the process list.
PASSWORD_ENV_VAR = "LOADBAY_DB_PASSWORD"

TRACKERS = {
    "metrics": monitors.track_metrics,
    "sessions": monitors.track_sessions,
    "contacts": upsert_contacts,
}

log = logging.getLogger(__name__)


def load_csv(spark: SparkSession, options: Options) -> None:
    """Load CSV files with an inferred or explicit schema, creating the table if needed."""
    paths = resolve_source_paths(spark, options.sources)
    if options.header is None:
        raw_df = read_csv(spark, paths, **dict(options.option))
    else:
        header_check = unless_exactly(options.header)
        rejects = _get_auxiliary_table(spark, options, "refused")
        raw_df = csv_load.screen_files(
            read_csv_files(*paths), header_check, rejects
        ).texts(options.header)
    target = _get_target(spark, options)
    preserve_types = options.preserve_types
    csv_load.load_rows(
        raw_df,
        target,
        options.columns,
        options.load_time,
        preserve_types=preserve_types,
    )


def append_csv(spark: SparkSession, options: Options) -> None:
    """Append CSV files with differing headers to a table, matching their columns by name."""
    target = _get_target(spark, options)
    rejects = _get_auxiliary_table(spark, options, "refused")
    if options.widen and not isinstance(target, CatalogTarget):
        raise SystemExit("--widen only works on tables in the warehouse")
    files = read_csv_files(*resolve_source_paths(spark, options.sources))
    append = csv_load.load_widening if options.widen else csv_load.append_by_name
    append(files, target, rejects, load_time=options.load_time)


def watch_csv(spark: SparkSession, options: Options) -> None:
    """Watch a directory and load each new CSV file once."""
    source_dir = SharedPath(spark, options.folder)
    target = _get_target(spark, options)
    runner = _build_stream_runner(spark, options, options.table)
    stream = loads.autoload_csv(
        source_dir, options.columns, target, runner, options.batch_limit
    )
    stream.awaitTermination()


def load_topic(spark: SparkSession, options: Options) -> None:
    """Load the next batch from a topic and commit its offsets. Intended for scheduled runs."""
    staging = (
        StagingArea(SharedPath(spark, options.staging)) if options.staging else None
    )
    consumer = _build_consumer(
        spark, options, on_error=options.on_error, staging=staging
    )
    consumer.run(options.cap)
    if options.on_error == "stop" and (
        blocked_count := consumer.blocked.read().count()
    ):
        log.warning(
            "%d partitions are blocked; see %s", blocked_count, consumer.blocked.root
        )


def lag(spark: SparkSession, options: Options) -> None:
    """Show the partitions with the highest consumer lag."""
    committed_offsets = get_committed_offsets(
        ProgressTable(_get_consumer_state_path(spark, options)).read()
    )
    lag_df = topic_audit.compute_consumer_lag(
        _get_topic(spark, options).read(), committed_offsets
    )
    lag_df.orderBy("lag_messages", ascending=False).show(options.rows, truncate=False)


def stream_topic(spark: SparkSession, options: Options) -> None:
    """Stream a topic into a table with exactly-once semantics, resuming from committed offsets."""
    consumer = _build_consumer(spark, options, options.batch_limit)
    loads.follow_topic(
        consumer, None if options.drain else options.interval
    ).awaitTermination()


def track_topic(spark: SparkSession, options: Options) -> None:
    """Maintain a table of five-minute counts, sender sessions or the latest contact details."""
    messages = _get_topic(spark, options, options.batch_limit).stream()
    table = _get_namespace(spark, options).table(options.table)
    runner = _build_stream_runner(spark, options, f"{options.topic}-{options.table}")
    TRACKERS[options.what](messages, table, runner).awaitTermination()


def replay_topic(spark: SparkSession, options: Options) -> None:
    """Replay a time range of a topic, skipping messages that are already in the table."""
    topic = _get_topic(spark, options)
    loader = _build_message_loader(spark, options)
    topic_load.replay_time_range(topic, loader, options.since, options.until)


def archive_topic(spark: SparkSession, options: Options) -> None:
    """Append a topic's raw messages to an archive partitioned by day."""
    archive.archive_messages(
        _get_topic(spark, options).read(), SharedPath(spark, options.folder)
    )


def repair_quarantine(spark: SparkSession, options: Options) -> None:
    """Repair and load quarantined contact messages whose fields can be recovered."""
    quarantine = _get_auxiliary_table(spark, options, "quarantine")
    topic_load.load_repaired(
        topic_load.MessageLoader(_get_target(spark, options), quarantine)
    )


def load_staged(spark: SparkSession, options: Options) -> None:
    """Load pending text files from a staging area, then move them to its archive."""
    staging = StagingArea(SharedPath(spark, options.folder))
    staged_load.load_staged(
        staging, _build_line_loader(spark, options, load_time=options.load_time)
    )


def watch_staged(spark: SparkSession, options: Options) -> None:
    """Watch a staging area and load each new text file once."""
    staging = StagingArea(SharedPath(spark, options.folder))
    loader = _build_line_loader(spark, options)
    runner = _build_stream_runner(spark, options, options.table)
    loads.drain_staging(staging, loader, runner, options.batch_limit).awaitTermination()


def publish(spark: SparkSession, options: Options) -> None:
    """Publish rows from Parquet files to a topic as delimited records."""
    topic = _get_topic(spark, options)
    rejects = _get_rejects_table(spark, options)
    publisher = Publisher(
        topic, rejects, options.order_by, _build_record_format(options), options.key
    )
    publisher(spark.read.parquet(options.source))


def publish_invented(spark: SparkSession, options: Options) -> None:
    """Publish synthetic contacts to test a pipeline."""
    publisher = Publisher(
        _get_topic(spark, options),
        _get_rejects_table(spark, options),
        order_by="row_no",
    )
    if options.count is not None:
        publisher(generate_contacts(spark, options.count, options.seed))
    else:
        contacts = stream_contacts(spark, options.per_second, options.seed)
        runner = _build_stream_runner(spark, options, options.topic)
        loads.publish_rows(contacts, publisher, runner).awaitTermination()


def tables(spark: SparkSession, options: Options) -> None:
    """List the tables in a namespace or database schema."""
    if options.jdbc_url:
        names = _get_database(spark, options).table_names(options.namespace.lower())
    else:
        namespace = _get_namespace(spark, options)
        namespace.register_stored_tables()
        names = namespace.table_names()
    print(*names, sep="\n")


def preview(spark: SparkSession, options: Options) -> None:
    """Show the first rows of a table."""
    df = _get_target(spark, options).read()
    preview_df = profiling.preview(df, _get_selected_columns(df, options), options.rows)
    preview_df.show(options.rows, truncate=False)


def export(spark: SparkSession, options: Options) -> None:
    """Read a table in parallel and export the selected columns to a new directory."""
    df = _get_target(spark, options).read()
    df.select(*_get_selected_columns(df, options)).write.parquet(options.folder)


def compact(spark: SparkSession, options: Options) -> None:
    """Compact a table's small files into larger ones, partitioned by day."""
    maintenance.compact_by_day(
        _get_namespace(spark, options).table(options.table), options.file_bytes
    )


def dedup(spark: SparkSession, options: Options) -> None:
    """Deduplicate a table, keeping the first occurrence and recording the removed rows."""
    table = _get_namespace(spark, options).table(options.table)
    dedup_columns = options.by or table.read().drop(*GENERATED_COLUMNS).columns
    maintenance.deduplicate_table(
        table, dedup_columns, _get_auxiliary_table(spark, options, "removed")
    )


def backfill_positions(spark: SparkSession, options: Options) -> None:
    """Backfill topic positions in a table and restore any missing consumed messages."""
    progress = ProgressTable(_get_consumer_state_path(spark, options)).read()
    messages = filter_consumed(_get_topic(spark, options).read(), progress)
    target = _get_namespace(spark, options).target(options.table)
    backfill.backfill_positions(
        target, messages, options.load_time, _build_record_format(options)
    )


def erase(spark: SparkSession, options: Options) -> None:
    """Apply contact erasure requests and list old directories that still contain the data."""
    namespace = _get_namespace(spark, options)
    store = erasure.ContactStore(namespace.table(options.table), options.row_id)
    erasure_requests = erasure.get_erasure_requests(_get_topic(spark, options).read())
    for path in erasure.apply_erasures(
        store, erasure_requests, namespace.table("erasure_log")
    ):
        print(path)


def superseded(spark: SparkSession, options: Options) -> None:
    """List superseded table and progress directories that are safe to delete."""
    for root in options.folders:
        for path in FolderTable(SharedPath(spark, root)).versions.superseded(
            options.keep
        ):
            print(path)


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query against a directory of stored tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _get_namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace(SharedPath(spark, options.warehouse), options.namespace)


def _get_database(spark: SparkSession, options: Options) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(spark, options.jdbc_url, properties, options.connections)


def _get_target(spark: SparkSession, options: Options) -> Target:
    if options.jdbc_url:
        table_identifier = options.namespace, options.table
        return DatabaseTarget(
            _get_database(spark, options), *table_identifier, direct=options.direct
        )
    return _get_namespace(spark, options).target(options.table)


def _get_auxiliary_table(
    spark: SparkSession, options: Options, suffix: str
) -> CatalogTable:
    return _get_namespace(spark, options).table(f"{options.table}_{suffix}")


def _get_rejects_table(spark: SparkSession, options: Options) -> CatalogTable:
    name = f"{options.command}_{options.topic}_rejects"
    return _get_namespace(spark, options).table(
        name.replace("-", "_").replace(".", "_")
    )


def _get_topic(
    spark: SparkSession, options: Options, batch_limit: int | None = None
) -> Topic:
    topic_args = options.broker, options.topic, options.partitions
    kafka_options = dict(options.kafka_option)
    return open_topic(
        spark,
        *topic_args,
        batch_limit,
        any_order=options.any_order,
        options=kafka_options,
    )


def _build_consumer(
    spark: SparkSession, options: Options, batch_limit: int | None = None, **kwargs
) -> topic_load.ScheduledConsumer:
    topic = _get_topic(spark, options, batch_limit)
    loader = _build_message_loader(spark, options)
    state_path = _get_consumer_state_path(spark, options)
    consumer = topic_load.ScheduledConsumer(topic, loader, state_path, **kwargs)
    if options.start == "latest":
        consumer.start_from(topic.ends())
    if options.after is not None:
        consumer.seek(options.after)
    return consumer


def _build_record_format(options: Options) -> RecordFormat:
    return RecordFormat(options.fields, options.delimiter, CONTACT_FORMAT.flattened)


def _build_message_loader(
    spark: SparkSession, options: Options
) -> topic_load.MessageLoader:
    quarantine = _get_auxiliary_table(spark, options, "quarantine")
    return topic_load.MessageLoader(
        _get_target(spark, options), quarantine, _build_record_format(options)
    )


def _build_line_loader(
    spark: SparkSession, options: Options, **kwargs
) -> staged_load.LineLoader:
    target = _get_target(spark, options)
    quarantine = _get_auxiliary_table(spark, options, "short_lines")
    return staged_load.LineLoader(
        target, quarantine, _build_record_format(options), **kwargs
    )


def _state(spark: SparkSession, options: Options, job_name: str) -> SharedPath:
    if options.state:
        return SharedPath(spark, options.state)
    return _get_namespace(spark, options).folder / f"_state/{job_name}"


def _get_consumer_state_path(spark: SparkSession, options: Options) -> SharedPath:
    return _state(
        spark, options, f"load-topic/{options.topic}-{options.group or options.table}"
    )


def _build_stream_runner(
    spark: SparkSession, options: Options, stream_name: str
) -> StreamRunner:
    interval = None if options.drain else options.interval
    return StreamRunner(
        _state(spark, options, f"{options.command}/{stream_name}"), interval
    )


def _get_selected_columns(df: DataFrame, options: Options) -> list[str]:
    return [quoted(name) for name in options.select or df.columns]
