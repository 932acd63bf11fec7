"""Upserts and slowly changing dimension (SCD Type 2) history for versioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.operators.ordering import (
    count_before,
    latest_per_key,
    max_before,
    quantile_ordering,
    min_after,
    with_running_aggregates,
)
from loadbay.storage import materialize

ROWS_PER_WINDOW = 1000


def upsert_if_newer(
    target: DataFrame, source: DataFrame, key: str, version: str
) -> DataFrame:
    """Insert new keys, and update a target row only if the source ``version`` is strictly newer.

    A null version is the oldest. ``merge_action`` records whether a row was 'inserted', 'updated'
    or 'kept'. Stale rows are ignored, and repeating a merge changes no values.
    """
    values = F.struct(*(name for name in source.columns if name != key))
    old = target.select(key, values.alias("old"))
    new = source.select(key, values.alias("new"))
    is_newer = F.struct(f"new.{version}") > F.struct(f"old.{version}")
    action = (
        F.when(F.isnull("old"), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    return (
        old.join(new, key, "full")
        .withColumn("merge_action", action)
        .withColumn("row", F.expr("IF(merge_action = 'kept', old, new)"))
        .select(key, "row.*", "merge_action")
    )


def build_scd2_history(
    df: DataFrame,
    key: str,
    instant: str,
    tracked_columns: Sequence[str],
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and period of unchanged ``tracked_columns``.

    Ties on key and instant are resolved by the highest ``id``. ``valid_to`` is exclusive, and null
    for the current version. A key with more than ``rows_per_window`` rows is split across tasks.
    """
    records = df.dropna(subset=[key, instant]).select(
        key,
        F.col(instant).alias("valid_from"),
        "id",
        F.struct(*tracked_columns).alias("state"),
    )
    hot_keys = records.groupBy(key).count().filter(F.col("count") > rows_per_window)
    hot_key_flags = materialize_with_join_hint(
        hot_keys.select(key, F.lit(True).alias("is_large"))
    )
    updates = skew_safe_join(
        latest_per_key(records, [key, "valid_from"], ["id"]),
        hot_key_flags,
        [key],
        "left",
    )
    ordering = quantile_ordering(records, [key], "valid_from").cutting_only(
        F.col("is_large")
    )
    with_previous = with_running_aggregates(
        updates, ordering, previous=max_before(F.struct("valid_from", "state"))
    )
    changes = with_previous.filter("state IS DISTINCT FROM previous.state").drop(
        "id", "previous"
    )
    periods = with_running_aggregates(
        materialize(changes),
        ordering,
        earlier=count_before(),
        valid_to=min_after("valid_from"),
    )
    return periods.selectExpr(
        key, "int(earlier + 1) AS version_no", "state.*", "valid_from", "valid_to"
    )
