"""Audit a topic's delivery completeness, message ordering and consumer progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import DAY, MICROS_PER_SECOND, MINUTE, utc_date
from loadbay.operators.joins import union_by_name
from loadbay.operators.offsets import NO_OFFSET, get_end_offsets, unseen
from loadbay.operators.ordering import (
    count_before,
    max_before,
    quantile_ordering,
    min_after,
    sequential_ordering,
    with_running_aggregates,
)
from loadbay.schemas import PARTITION_KEY_COLUMNS, POSITION_COLUMNS


def compute_consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Compute consumer lag for each partition in either ``messages`` or ``progress``.

    Offsets have gaps, so lag is computed by counting messages instead of subtracting offsets.
    """
    backlog = (
        unseen(messages, progress)
        .selectExpr(*POSITION_COLUMNS, "msg_ts", "length(msg_value) AS bytes")
        .distinct()
    )
    end_offsets = get_end_offsets(messages).withColumnRenamed(
        "last_offset", "end_offset"
    )
    partitions = (
        union_by_name(
            backlog, end_offsets, progress.select(*PARTITION_KEY_COLUMNS, "last_offset")
        )
        .groupBy(*PARTITION_KEY_COLUMNS)
        .agg(
            F.max("last_offset").alias("marker"),
            F.max("end_offset").alias("end_offset"),
            F.count("msg_offset").alias("lag_messages"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("lag_bytes"),
            F.min("msg_ts").alias("oldest_unseen_ts"),
        )
    )
    return partitions.selectExpr(
        *PARTITION_KEY_COLUMNS,
        f"coalesce(marker, {NO_OFFSET}) AS saved_offset",
        "end_offset",
        "lag_messages",
        "lag_bytes",
        "oldest_unseen_ts",
        """CASE WHEN end_offset IS NULL THEN 'no_messages'
                WHEN marker IS NULL THEN 'never_read'
                WHEN marker > end_offset THEN 'ahead'
                WHEN marker = end_offset THEN 'caught_up'
                ELSE 'behind' END AS state""",
    )


def find_offset_rewinds(progress: DataFrame) -> DataFrame:
    """Find commits with a lower offset than an earlier commit for the same partition.

    A consumer resuming from its latest commit would reprocess the ``rewound_offsets``.
    """
    commits = progress.select(
        *PARTITION_KEY_COLUMNS, "saved_at", "last_offset"
    ).distinct()
    ordering = quantile_ordering(
        progress, PARTITION_KEY_COLUMNS, "saved_at", "last_offset"
    )
    return (
        with_running_aggregates(
            commits, ordering, reached_offset=max_before("last_offset")
        )
        .filter("last_offset < reached_offset")
        .withColumn("rewound_offsets", F.expr("reached_offset - last_offset"))
    )


def compute_load_latency(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Summarize message-to-commit latency per topic and UTC day.

    Latency ends at the first commit at or beyond the message's offset. Messages and commits are
    unioned and ordered by offset, to avoid joining each message to all later commits. A commit
    timestamped before its message counts as zero latency.
    """
    message_times = (
        messages.select(*POSITION_COLUMNS, "msg_ts")
        .distinct()
        .withColumn("is_save", F.lit(False))
    )
    commits = (
        progress.groupBy(
            *PARTITION_KEY_COLUMNS, F.col("last_offset").alias("msg_offset")
        )
        .agg(F.min("saved_at").alias("saved_at"))
        .withColumn("is_save", F.lit(True))
    )
    ordering = sequential_ordering(PARTITION_KEY_COLUMNS, "msg_offset", "is_save")
    events = with_running_aggregates(
        union_by_name(message_times, commits), ordering, taken_at=min_after("saved_at")
    )
    latency_micros = F.unix_micros("taken_at") - F.unix_micros("msg_ts")
    latency_seconds = (
        F.when(latency_micros < 0, 0).otherwise(latency_micros) / MICROS_PER_SECOND
    )
    return (
        events.filter("NOT is_save")
        .groupBy("topic", utc_date("msg_ts").alias("msg_date"))
        .agg(
            F.count("taken_at").alias("taken_count"),
            F.count_if(F.isnull("taken_at")).alias("waiting_count"),
            F.count_if(latency_seconds > 5 * MINUTE).alias("over_5_minutes"),
            F.avg(latency_seconds).alias("avg_wait_seconds"),
            F.max(latency_seconds).alias("max_wait_seconds"),
        )
    )


def find_offset_anomalies(messages: DataFrame) -> DataFrame:
    """Find runs of consecutive offsets that are 'missing' or were 'redelivered'.

    Gaps are detected between adjacent rows and never expanded, so their size does not affect cost.
    """
    is_duplicate = F.expr("count > 1")
    follows_gap = F.expr("previous < msg_offset - 1")
    offsets = with_running_aggregates(
        messages.groupBy(*POSITION_COLUMNS).count(),
        sequential_ordering(PARTITION_KEY_COLUMNS, "msg_offset"),
        previous=max_before("msg_offset"),
        earlier_repeats=count_before(is_duplicate),
    )
    gap = F.expr("""named_struct('kind', 'missing', 'run', msg_offset,
                        'first', previous + 1, 'last', msg_offset - 1, 'extra', 0L)""")
    # Gaps and islands: the offset minus the running duplicate count is constant within a run.
    redelivery = F.expr(
        """named_struct('kind', 'redelivered', 'run', msg_offset - earlier_repeats,
                        'first', msg_offset, 'last', msg_offset, 'extra', count - 1)"""
    )
    anomalies = F.inline(
        F.array(F.when(follows_gap, gap), F.when(is_duplicate, redelivery))
    )
    return (
        offsets.select(*PARTITION_KEY_COLUMNS, anomalies)
        .dropna(subset="kind")
        .groupBy(*PARTITION_KEY_COLUMNS, "kind", "run")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("extra").alias("extra_rows"),
        )
        .drop("run")
    )


def summarize_lateness(messages: DataFrame) -> DataFrame:
    """Summarize lateness per partition, relative to the latest timestamp at any lower offset."""
    message_times = messages.selectExpr(
        *POSITION_COLUMNS, "unix_micros(msg_ts) AS micros"
    ).distinct()
    ordering = sequential_ordering(PARTITION_KEY_COLUMNS, "msg_offset")
    with_prior_max = with_running_aggregates(
        message_times, ordering, clock=max_before("micros")
    )
    lateness = F.expr("greatest(clock - micros, 0)")
    return with_prior_max.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.count("*").alias("message_count"),
        F.count_if(lateness > 0).alias("late_count"),
        F.count_if(lateness > 5 * MINUTE * MICROS_PER_SECOND).alias("over_5_minutes"),
        F.count_if(lateness > DAY * MICROS_PER_SECOND).alias("over_1_day"),
        F.max(lateness).alias("max_lateness_us"),
    )


def reconcile(records: DataFrame, table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the records whose counts differ between the consumed messages and the table.

    The record format cannot represent null, so the table's nulls are compared as empty strings.
    """
    source = records.select(*fields, F.lit(True).alias("is_message"))
    target = table.select(*fields, F.lit(False).alias("is_message")).fillna("")
    finding = """CASE WHEN row_count < message_count THEN 'lost'
                      WHEN message_count = 0 THEN 'no_message' ELSE 'duplicated' END"""
    return (
        source.unionByName(target)
        .groupBy(*fields)
        .agg(
            F.expr("count_if(is_message) AS message_count"),
            F.expr("count_if(NOT is_message) AS row_count"),
        )
        .filter("message_count != row_count")
        .withColumn("finding", F.expr(finding))
    )
