"""Model each topic's daily and weekly seasonality and detect hourly volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import HOUR, time_bucket
from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.schemas import POSITION_COLUMNS
from loadbay.session import get_shuffle_partitions
from loadbay.storage import materialize_with_metric

DEFAULT_THRESHOLD = 4.0

# Even for low-variance topics, an hour is only flagged if its volume has halved or doubled.
_MIN_ANOMALY_FACTOR = 2
# Days below this fraction of the typical daily volume are excluded from the baseline.
_MIN_REGULAR_DAY_FRACTION = 0.02
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_SIGMA = 1.4826
_HOURS_PER_CHUNK = 4096
_HOUR_OF_WEEK = f"pmod(hour, {7 * 24})"


def compute_hourly_volumes(messages: DataFrame) -> DataFrame:
    """Count distinct messages per topic and ``hour``, filling gaps with zeros.

    Each series runs from the topic's first hour to the latest hour across all topics.
    """
    positions = messages.select(
        *POSITION_COLUMNS, time_bucket("msg_ts", HOUR).alias("hour")
    ).distinct()
    counts, max_hour = materialize_with_metric(
        positions.groupBy("topic", "hour").count(), F.max("hour")
    )
    next_hour = F.lead("hour", 1, max_hour + 1).over(
        Window.partitionBy("topic").orderBy("hour")
    )
    # A single bad timestamp can create a gap of centuries, so generate the hours in chunks.
    chunks = counts.withColumn("last", next_hour - 1).selectExpr(
        "*", f"explode(sequence(hour, last, {_HOURS_PER_CHUNK})) AS first"
    )
    hours_expr = f"explode(sequence(first, least(first + {_HOURS_PER_CHUNK - 1}, last))) AS listed"
    return (
        chunks.repartition(
            get_shuffle_partitions(messages.sparkSession), "topic", "first"
        )
        .selectExpr("*", hours_expr)
        .selectExpr(
            "topic", "listed AS hour", "IF(listed = hour, count, 0) AS message_count"
        )
    )


def detect_volume_anomalies(
    volumes: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each hour's ``expected_count``, a ``score`` in standard deviations and the ``finding``.

    Consecutive empty hours are scored together, so every hour of an outage is flagged, including
    off-peak hours and ongoing outages. A topic's observation period runs from its first regular
    day to the latest message of any topic at most a day after the last regular day. Hours outside
    this period are attributed to bad timestamps and labelled 'out_of_period'.
    """
    regular_volumes, last_regular_hour = materialize_with_metric(
        _filter_regular_days(volumes), F.max("hour")
    )
    seasonality = materialize_with_join_hint(
        _estimate_weekly_seasonality(regular_volumes)
    )
    with_baseline = skew_safe_join(
        volumes.withColumn("week_hour", F.expr(_HOUR_OF_WEEK)),
        seasonality,
        ["topic", "week_hour"],
        "left",
    ).fillna({"expected_count": 0.0, "scatter": 1.0})
    active_hours = volumes.filter(
        f"message_count > 0 AND hour <= {last_regular_hour + 24}"
    )
    in_period = F.col("hour").between(
        F.col("first_regular"), active_hours.agg(F.max("hour")).first()[0]
    )

    # Out-of-period hours can be numerous and need no topic-wide window, so partition them by hour.
    topic_window = Window.partitionBy("topic", F.when(~in_period, F.col("hour")))
    last_active = F.expr("max(IF(message_count > 0, hour, NULL))").over(
        topic_window.orderBy("hour")
    )
    score = F.col("score")
    count = F.col("message_count")
    run_window = Window.partitionBy(
        "topic", F.when(~in_period, F.col("hour")), "last_active", count > 0
    )
    is_outage = (score <= -threshold) & (
        count * _MIN_ANOMALY_FACTOR <= F.col("expected_count")
    )
    is_surge = (score >= threshold) & (
        count >= _MIN_ANOMALY_FACTOR * F.col("expected_count")
    )
    finding = (
        F.when(~in_period, "out_of_period")
        .when(is_outage, "outage")
        .when(is_surge, "surge")
    )
    return (
        with_baseline.withColumn("last_active", last_active)
        .withColumn("due", F.sum("expected_count").over(run_window))
        .withColumn("score", _anscombe_residual("due") / F.col("scatter"))
        .select(
            "topic",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "message_count",
            "expected_count",
            "score",
            finding.otherwise("normal").alias("finding"),
        )
    )


def _filter_regular_days(volumes: DataFrame) -> DataFrame:
    """Keep the hours of days that reach a minimum fraction of the topic's typical daily volume.

    The typical volume is weighted by message count, so outlier timestamps have little effect.
    """
    with_day = volumes.withColumn("day", F.expr("floor(hour / 24)"))
    by_day = with_day.filter("message_count > 0").groupBy("topic", "day")
    typical_volume = F.percentile("total", 0.25, F.col("total")).over(
        Window.partitionBy("topic")
    )
    daily_totals = by_day.agg(F.sum("message_count").alias("total")).withColumn(
        "typical", typical_volume
    )
    regular_days = daily_totals.filter(
        F.col("total") >= _MIN_REGULAR_DAY_FRACTION * F.col("typical")
    )
    return with_day.join(regular_days, ["topic", "day"], "left_semi")


def _estimate_weekly_seasonality(regular_volumes: DataFrame) -> DataFrame:
    """Estimate volume per hour of the week as the weekday level times a time-of-day factor.

    Medians and winsorized means keep the baseline robust to short outages and surges.
    The windows hold one row per hour, regardless of message volume.
    """
    day_window = Window.partitionBy("topic", "day")
    weekday_window = Window.partitionBy("topic", F.expr("pmod(day, 7)"))
    hour_window = Window.partitionBy("topic", F.expr("pmod(hour, 24)"))
    winsorized_ratio = F.expr("greatest(usual[0], least(ratio, usual[1]))")
    fitted = (
        regular_volumes.repartition("topic")
        .withColumn("day_mean", F.avg("message_count").over(day_window))
        .withColumn("level", F.median("day_mean").over(weekday_window))
        .withColumn("ratio", F.col("message_count") / F.col("level"))
        .withColumn("usual", F.percentile("ratio", [0.1, 0.9]).over(hour_window))
        .withColumn(
            "expected_count", F.col("level") * F.avg(winsorized_ratio).over(hour_window)
        )
    )
    # Producers are bursty, so counts are overdispersed relative to a Poisson distribution.
    dispersion = F.greatest(
        F.median(F.abs(_anscombe_residual("expected_count"))) * _MAD_TO_SIGMA,
        F.lit(1.0),
    )
    weekly_profile = F.map_from_entries(
        F.collect_set(F.struct(F.expr(_HOUR_OF_WEEK), "expected_count"))
    )
    return (
        fitted.groupBy("topic")
        .agg(
            dispersion.alias("scatter"),
            F.min("hour").alias("first_regular"),
            weekly_profile.alias("week"),
        )
        .selectExpr("*", f"explode(sequence(0L, {7 * 24 - 1})) AS week_hour")
        .withColumn("expected_count", F.try_element_at("week", F.col("week_hour")))
        .drop("week")
    )


def _anscombe_residual(expected_column: str) -> Column:
    """Return the residual after the Anscombe transform, which stabilizes Poisson variance near 1."""
    return 2 * (
        F.sqrt(F.col("message_count") + 3 / 8) - F.sqrt(F.col(expected_column) + 3 / 8)
    )
