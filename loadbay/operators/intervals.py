"""Event-time operators for sessionization and counting events in a lookahead window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import MICROS_PER_SECOND, time_bucket
from loadbay.operators.joins import skew_safe_join


def activity_spans(
    events: DataFrame, key: str, instant: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into partial sessions, one per key and ``gap_seconds`` time bucket."""
    buckets = events.groupBy(key, time_bucket(instant, gap_seconds).alias("slot"))
    return buckets.agg(
        F.min(instant).alias("first_ts"),
        F.max(instant).alias("last_ts"),
        F.count("*").alias("event_count"),
    ).drop("slot")


def merge_spans(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans into sessions where they are at most ``gap_seconds`` apart.

    The window runs over spans rather than events, so even a hot key has about one row per bucket.
    """
    time_window = Window.partitionBy(key).orderBy("first_ts")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.max(F.unix_micros("last_ts")).over(preceding_window)
    is_same_session = (
        F.unix_micros("first_ts") - previous_end <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn(
            "opening", F.when(is_same_session, None).otherwise(F.col("first_ts"))
        )
        .withColumn("first_ts", F.max("opening").over(time_window))
        .groupBy(key, "first_ts")
        .agg(
            F.max("last_ts").alias("last_ts"), F.sum("event_count").alias("event_count")
        )
    )


def count_following_events(
    probes: DataFrame, events: DataFrame, key: str, seconds: int
) -> DataFrame:
    """Count events with the same key from each probe's timestamp to ``seconds`` later, inclusive.

    Both inputs hold timestamps in ``micros``. The result adds ``match_count`` and ``first_micros``.
    A range join would pair every probe with every match. Instead, time is bucketed by the range
    length, so two running sums cover each range: the rest of one bucket and the start of the next.
    """
    bucket_micros = seconds * MICROS_PER_SECOND
    probe_rows = probes.selectExpr(
        key, "micros", "0 AS here", "0 AS next", "true AS is_probe"
    )
    # Also emit each event one bucket earlier, at the earliest timestamp whose range includes it.
    event_rows = events.selectExpr(
        key,
        f"stack(2, micros, 1, 0, micros - {bucket_micros}, 0, 1) AS (micros, here, next)",
        "false AS is_probe",
    )
    timeline = (
        probe_rows.unionByName(event_rows)
        .groupBy(key, "micros")
        .agg(
            F.sum("here").alias("here"),
            F.sum("next").alias("next"),
            F.some("is_probe").alias("asked"),
        )
    )
    bucket_window = Window.partitionBy(
        key, F.expr(f"micros - pmod(micros, {bucket_micros})")
    )
    suffix_window = bucket_window.orderBy(F.desc("micros"))
    prefix_window = bucket_window.orderBy("micros")
    match_count = F.sum("here").over(suffix_window) + F.sum("next").over(prefix_window)
    first_micros = F.least(
        F.expr("min(IF(here > 0, micros, NULL))").over(suffix_window),
        F.expr(f"min(IF(next > 0, micros + {bucket_micros}, NULL))").over(
            prefix_window
        ),
    )
    match_stats = (
        timeline.withColumns({"match_count": match_count, "first_micros": first_micros})
        .filter("asked")
        .select(key, "micros", "match_count", "first_micros")
    )
    return skew_safe_join(probes, match_stats, [key, "micros"])
