"""Find all record pairs within edit distance two, using blocking to avoid a cross join.

Records are bucketed by shared text and keep the remaining text as two segments, ``one`` and
``other``. Each bucket represents one way its members may differ: by at most one edit per segment
or, when ``other`` is null, by up to two edits in ``one``.

A single edit leaves either the first or the last half of a segment intact. Instead of generating
pairs, oversized buckets are therefore split on each half into smaller buckets with shorter
segments. Buckets are never truncated, so no pair is missed.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.distance import MAX_EDITS, bounded_edit_distance
from loadbay.functions.text import pushdown_barrier
from loadbay.operators.joins import skew_safe_join
from loadbay.session import get_shuffle_partitions
from loadbay.storage import materialize, materialize_with_metric, new_run_folder

# Above this size, pairing a bucket's members produces more rows than refining the bucket.
MEMBERS_PER_BUCKET = 32

_SEGMENT_COLUMNS = ("one", "other")
_SIZE_STEP = 4


def find_near_duplicates(
    records: DataFrame,
    first_column: str,
    second_column: str,
    members_per_bucket: int = MEMBERS_PER_BUCKET,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``distance`` for record pairs at most two edits apart.

    Records must have a unique ``id`` and two non-null string columns, and should be deduplicated.
    The distance is the sum of the columns' edit distances in code points.
    """
    spark = records.sparkSession
    run_folder = new_run_folder(spark, "near-pairs")
    renamed = records.select("id", first_column, second_column).toDF(
        "id", "first", "second"
    )
    records = materialize(
        renamed.repartition(get_shuffle_partitions(spark), "id"), run_folder / "records"
    )

    source = records
    expand = _initial_bucket_members
    candidates = []
    for iteration in count():
        members = _drop_singleton_buckets(
            reduce(_refine_buckets, _SEGMENT_COLUMNS, expand(source)),
            members_per_bucket,
        )
        members, pending_count = materialize_with_metric(
            members, F.count_if("is_crowded"), run_folder / f"{iteration}"
        )
        candidates.append(_generate_candidate_pairs(members.filter("NOT is_crowded")))
        if not pending_count:
            return _filter_by_edit_distance(
                reduce(DataFrame.union, candidates).distinct(), records
            )
        pending_members = _rebuild_with_segments(
            members.filter("is_crowded"), source, expand
        )
        source = materialize(pending_members, run_folder / f"{iteration}-pieces")
        expand = _split_two_edit_segments


def _rebuild_with_segments(
    pending_members: DataFrame,
    source: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the members of oversized buckets from ``source`` to restore their segment text."""
    plan = F.struct("bucket", F.struct("narrows_one", "narrows_other"))
    plans = pending_members.groupBy("id").agg(
        F.map_from_entries(F.collect_set(plan)).alias("plans")
    )
    members = reduce(
        _refine_buckets, _SEGMENT_COLUMNS, expand(source.join(plans, "id"))
    )
    with_plan = members.withColumn(
        "plan", pushdown_barrier(F.try_element_at("plans", F.col("bucket")))
    )
    columns = (
        "id",
        "bucket",
        *_SEGMENT_COLUMNS,
        *(f"{segment}_size" for segment in _SEGMENT_COLUMNS),
    )
    return with_plan.filter("plan IS NOT NULL").select(*columns, "plan.*")


def _initial_bucket_members(records: DataFrame) -> DataFrame:
    """Bucket records for each case: two edits in the first field, two in the second, or one each."""
    members = records.selectExpr(
        "* EXCEPT (first, second)",
        """stack(3, xxhash64(1, second), first, NULL, false,
                    xxhash64(2, first), second, NULL, false,
                    xxhash64(3), first, second, true) AS (bucket, one, other, narrows_one)""",
    ).withColumn("narrows_other", F.col("narrows_one"))
    # Matching records must split at the same offset, so each bucket fixes a minimum segment length.
    edit_budget = F.nvl2("other", F.lit(1), F.lit(MAX_EDITS))
    for segment in _SEGMENT_COLUMNS:
        lengths = (
            F.greatest(F.length(segment) - deletions, F.lit(0))
            for deletions in (0, edit_budget)
        )
        sizes = F.array_distinct(
            F.array(*(length - length % _SIZE_STEP for length in lengths))
        )
        members = members.withColumn(f"{segment}_size", F.explode(sizes))
    return members.withColumn("bucket", F.xxhash64("bucket", "one_size", "other_size"))


def _refine_buckets(members: DataFrame, piece: str) -> DataFrame:
    """Move the first or last half of segment ``piece`` into the bucket key, one row per ``choice``.

    A segment too short to split is hashed whole and with each single-character deletion. Two
    strings one edit apart always share one of these variants.
    """
    text = F.col(piece)
    size = F.col(f"{piece}_size")
    choice = F.col("choice")
    half = F.shiftright(size, 1)
    length = F.length(text)
    is_skipped = F.isnull(text) | ~F.col(f"narrows_{piece}")

    def select_by_case(
        if_skipped: object, if_short: object, if_split: object
    ) -> Column:
        return (
            F.when(is_skipped, if_skipped).when(half == 0, if_short).otherwise(if_split)
        )

    affix = F.when(choice == 0, F.left(text, half)).otherwise(F.right(text, half))
    remainder = F.when(choice == 0, F.substr(text, half + 1)).otherwise(
        F.left(text, length - half)
    )
    blocking_key = select_by_case(
        "", _without_character(text, choice), F.concat(choice, affix)
    )
    choices = F.explode(F.sequence(F.lit(0), select_by_case(0, length, 1)))
    refined_columns = {
        "bucket": F.xxhash64("bucket", blocking_key),
        piece: select_by_case(text, "", remainder),
        f"{piece}_size": select_by_case(size, 0, size - half),
    }
    return (
        members.withColumn("choice", choices)
        .withColumns(refined_columns)
        .drop("choice")
    )


def _split_two_edit_segments(members: DataFrame) -> DataFrame:
    """Prepare segments that may contain two edits for refinement, which assumes at most one.

    Two edits in the same half need no extra handling. To cover one in each half, the segment is
    also split in two, at two positions because an insertion shifts the midpoint. Short segments
    use one of their edits on a deletion.
    """
    text = F.col("one")
    size = F.col("one_size")
    position = F.col("place")
    half = F.shiftright(size, 1)
    allows_two_edits = F.isnull("other")
    split_columns = {
        "bucket": F.xxhash64("bucket"),
        "one": F.left(text, position),
        "one_size": half,
        "other": F.substr(text, position + 1),
        "other_size": size - half - 1,
        "narrows_other": F.lit(True),
    }
    deletion_columns = {"one": _without_character(text, position), "other": F.lit("")}

    def explode_positions(
        condition: Column, first: Column, last: Column, columns: dict
    ) -> DataFrame:
        exploded = members.filter(condition).withColumn(
            "place", F.explode(F.sequence(first, last))
        )
        return exploded.withColumns(columns).drop("place")

    return (
        members.filter(~allows_two_edits | (half > 0))
        .unionByName(
            explode_positions(
                allows_two_edits & (half > 0), half, half + 1, split_columns
            )
        )
        .unionByName(
            explode_positions(
                allows_two_edits & (half == 0),
                F.lit(0),
                F.length(text),
                deletion_columns,
            )
        )
    )


def _without_character(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def _drop_singleton_buckets(members: DataFrame, members_per_bucket: int) -> DataFrame:
    """Drop singleton buckets, flag oversized ones as ``is_crowded`` and choose segments to refine.

    Refining a segment that nearly all members share would double the rows without separating them.
    Only segments with relatively high cardinality, estimated with a 64-bit sketch, are refined.
    Only IDs and sketch bits are shuffled.
    """
    bit_indices = (
        f"hash(bucket, {segment}) & 63 AS {segment}" for segment in _SEGMENT_COLUMNS
    )
    members = members.selectExpr("id", "bucket", *bit_indices)
    cardinalities = [
        F.expr(f"bit_count(bit_or(shiftleft(1L, {segment}))) AS {segment}_kinds")
        for segment in _SEGMENT_COLUMNS
    ]
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("members"), *cardinalities
    )
    plans = bucket_stats.filter("members > 1").selectExpr(
        "bucket",
        f"members > {members_per_bucket:d} AND one_kinds * other_kinds > 1 AS is_crowded",
        "one_kinds > 1 AND 2 * one_kinds >= other_kinds AS narrows_one",
        "other_kinds > 1 AND 2 * other_kinds >= one_kinds AS narrows_other",
    )
    # Force a sort-merge join: Spark ignores each record's fan-out and may underestimate `plans`.
    return skew_safe_join(
        members.drop(*_SEGMENT_COLUMNS), plans.hint("merge"), ["bucket"]
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    left, right = (
        members.selectExpr("bucket", f"id AS {side}_id") for side in ("left", "right")
    )
    return left.join(right, "bucket").filter("left_id < right_id").drop("bucket")


def _filter_by_edit_distance(pairs: DataFrame, records: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        renamed = records.toDF(*(f"{side}_{name}" for name in records.columns))
        pairs = pairs.join(renamed, f"{side}_id")
    distance = bounded_edit_distance("left_first", "right_first")
    distance += bounded_edit_distance("left_second", "right_second")
    scored_pairs = pairs.select(
        "left_id", "right_id", pushdown_barrier(distance).alias("distance")
    )
    return scored_pairs.filter(F.col("distance") <= MAX_EDITS)
