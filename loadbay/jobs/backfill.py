"""Backfill missing topic positions by matching table rows to their source messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import digest, quoted
from loadbay.operators.joins import broadcast_if_small, skew_safe_join, union_by_name
from loadbay.operators.ordering import (
    count_after,
    quantile_ordering,
    with_running_aggregates,
)
from loadbay.operators.records import (
    CONTACT_FORMAT,
    RecordFormat,
    filter_valid,
    decode_messages,
)
from loadbay.schemas import POSITION_COLUMNS
from loadbay.sinks.catalog import CatalogTarget
from loadbay.storage import materialize, materialize_with_metric, temporary_results

# Maximum number of duplicate rows ranked in a single task. Larger groups are split into blocks.
MAX_UNCUT_ROWS = 16_384


def backfill_positions(
    target: CatalogTarget,
    consumed_df: DataFrame,
    load_time: datetime | None = None,
    record_format: RecordFormat = CONTACT_FORMAT,
) -> int:
    """Ensure each valid message of one topic has exactly one row, and return the number restored.

    Rows and messages with equal fields are matched newest first, treating nulls as empty strings.
    ``origin`` records whether a row was 'paired', remained 'unpaired', or was 'restored' from a
    message. Existing positions are preserved, so the job is safe to rerun, even after a failure.
    """
    fields = record_format.fields
    position_cols = list(POSITION_COLUMNS)
    valid_df = filter_valid(decode_messages(consumed_df, record_format)).select(
        *POSITION_COLUMNS, "msg_ts", *fields
    )
    has_origin = "origin" in target.schema.names
    rows = union_by_name(
        target.read(),
        valid_df.select(*POSITION_COLUMNS, F.lit("").alias("origin")).limit(0),
    )
    with temporary_results():
        # A loader may have already recorded the partition and offset, but never the topic.
        unmatched_messages = _with_content_hash(
            valid_df.join(rows, position_cols[1:], "left_anti"), fields
        )
        unmatched_messages, unmatched_count = materialize_with_metric(
            unmatched_messages, F.count("*")
        )
        if has_origin and not unmatched_count:
            return 0
        unmatched_rows = _with_content_hash(rows.filter("msg_offset IS NULL"), fields)
        unmatched_rows = materialize(
            unmatched_rows.select("date_created", "id", "_content")
        )
        pairs_df = _rank_by_recency(unmatched_rows, "date_created", "id").join(
            _rank_by_recency(
                unmatched_messages.drop(*fields), "msg_ts", *position_cols[1:]
            ),
            ["_content", "newer"],
        )
        matches_df = pairs_df.select("id", F.struct(*POSITION_COLUMNS).alias("found"))
        matches_df, match_count = materialize_with_metric(matches_df, F.count("*"))
        if match_count or not has_origin:
            position_exprs = {
                name: F.coalesce(f"found.{name}", name) for name in POSITION_COLUMNS
            }
            prior_origin = F.coalesce(
                "origin", F.nvl2("msg_offset", F.lit("paired"), F.lit("unpaired"))
            )
            origin = F.nvl2("found", F.lit("paired"), prior_origin)
            backfilled_df = rows.join(matches_df, "id", "left").withColumns(
                {**position_exprs, "origin": origin}
            )
            target.replace(backfilled_df.select(*map(quoted, rows.columns)))
        missing_df = unmatched_messages.select(*POSITION_COLUMNS, *fields).join(
            target.read(), position_cols[1:], "left_anti"
        )
        restored_df = missing_df.distinct().withColumn("origin", F.lit("restored"))
        return target.load(restored_df, load_time=load_time)


def _with_content_hash(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a hash of ``fields`` as ``_content``, treating nulls as empty strings."""
    content_hash = digest(
        F.to_json(F.array(*(F.concat_ws("", quoted(name)) for name in fields)))
    )
    return rows.withColumn("_content", content_hash)


def _rank_by_recency(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Deduplicate rows and add ``newer``, the count of later rows with the same content hash."""
    group_sizes = rows.groupBy("_content").count()
    skewed_keys = broadcast_if_small(
        group_sizes.filter(F.col("count") > MAX_UNCUT_ROWS)
    )
    flagged_df = skew_safe_join(rows, skewed_keys, ["_content"], "left")
    is_skewed = F.isnotnull("count")
    ordering = quantile_ordering(
        flagged_df.filter(is_skewed), ["_content"], *order_cols
    ).cutting_only(is_skewed)
    return with_running_aggregates(
        flagged_df.distinct(), ordering, newer=count_after()
    ).drop("count")
