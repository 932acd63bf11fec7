"""Analyze topic content: key snapshots, hot keys, message sizes and cardinality estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import utc_date
from loadbay.operators.joins import broadcast_if_small, skew_safe_join
from loadbay.operators.records import (
    CONTACT_FORMAT,
    RecordFormat,
    filter_valid,
    decode_messages,
)
from loadbay.schemas import PARTITION_KEY_COLUMNS, POSITION_COLUMNS

# 2^14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_key_snapshot(
    messages: DataFrame, record_format: RecordFormat = CONTACT_FORMAT
) -> DataFrame:
    """Return the latest valid record per partition and key, unless a later tombstone deleted it."""
    decoded = decode_messages(messages.dropna(subset="msg_key"), record_format)
    changes = decoded.filter("reason IS NULL OR msg_value IS NULL")
    latest = (
        changes.select(*POSITION_COLUMNS, "msg_key", "msg_value")
        .distinct()
        .groupBy(*PARTITION_KEY_COLUMNS, "msg_key")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max_by("msg_value", "msg_offset").alias("msg_value"),
            F.count("msg_value").alias("version_count"),
        )
    )
    return filter_valid(decode_messages(latest, record_format)).select(
        *PARTITION_KEY_COLUMNS,
        F.hex("msg_key").alias("key_hex"),
        "msg_offset",
        *record_format.fields,
        "version_count",
    )


def find_hot_keys(messages: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find keys with at least ``min_fraction`` of a topic's keyed deliveries, by exact count."""
    keyed = messages.dropna(subset="msg_key")
    counts = keyed.groupBy("topic", "msg_key").agg(F.count("*").alias("delivery_count"))
    totals = keyed.groupBy("topic").agg(F.count("*").alias("topic_deliveries"))
    return (
        skew_safe_join(counts, broadcast_if_small(totals), ["topic"])
        .filter(F.col("delivery_count") / F.col("topic_deliveries") >= min_fraction)
        .selectExpr(
            "topic", "hex(msg_key) AS key_hex", "delivery_count", "topic_deliveries"
        )
    )


def compute_size_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute percentiles and the maximum of message value sizes per partition.

    Percentiles are exact and computed from a histogram. The broker's message size limit bounds the
    number of rows per window, regardless of the message count.
    """
    sizes = (
        messages.selectExpr(*POSITION_COLUMNS, "bigint(length(msg_value)) AS bytes")
        .dropna()
        .distinct()
    )
    window = Window.partitionBy(*PARTITION_KEY_COLUMNS)
    histogram = (
        sizes.groupBy(*PARTITION_KEY_COLUMNS, "bytes")
        .count()
        .withColumn("rank", F.sum("count").over(window.orderBy("bytes")))
        .withColumn("message_count", F.sum("count").over(window))
    )
    percentile_exprs = [
        F.expr(
            f"min(IF(100 * rank >= {pct:d} * message_count, bytes, NULL)) AS p{pct}_bytes"
        )
        for pct in percentiles
    ]
    return histogram.groupBy(*PARTITION_KEY_COLUMNS, "message_count").agg(
        F.max("bytes").alias("max_bytes"), *percentile_exprs
    )


def build_daily_sketches(messages: DataFrame, column: str) -> DataFrame:
    """Build a message count and HLL sketch of non-null ``column`` values per topic and UTC day."""
    hashed = messages.dropna(subset=column).select(
        *POSITION_COLUMNS,
        utc_date("msg_ts").alias("msg_date"),
        F.xxhash64(column).alias("item"),
    )
    return (
        hashed.distinct()
        .groupBy("topic", "msg_date")
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg("item", SKETCH_BITS).alias("sketch"),
        )
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_sketches`` results computed from disjoint sets of messages."""
    return sketches.groupBy("topic", "msg_date").agg(
        F.sum("message_count").alias("message_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts from one sketch per topic and day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("msg_date")
    )
    return sketches.select(
        "topic",
        "msg_date",
        "message_count",
        F.hll_sketch_estimate("sketch").alias("day_items"),
        F.hll_sketch_estimate(cumulative_sketch).alias("items_to_date"),
    )
