"""Convert reply trees into training conversations, one per top-ranked branch.

Messages have a ``tree_id``, a ``message_id`` within that tree, a ``parent_id``, a ``role``, a
``text`` and a ``score``. Ancestors are resolved by pointer jumping: each self-join doubles the
distance covered, so depth ``d`` takes about log2(d) joins. These joins shuffle only ids and scores;
the text is joined to the selected paths at the end.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.arrays import SLICE_BYTES, slice_batches
from loadbay.llm.chat_template import Turn, render
from loadbay.llm.documents import sanitize_text
from loadbay.operators.joins import (
    skew_safe_join,
    union_by_name,
    materialize_with_join_hint,
)
from loadbay.operators.ordering import (
    max_before,
    sequential_ordering,
    with_running_aggregates,
)
from loadbay.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from loadbay.storage import (
    materialize,
    materialize_with_metric,
    new_run_folder,
    temporary_results,
)
from loadbay.tasks import Batches, Output, iter_rows, map_batches

# Larger trees are partitioned by message to avoid skew, at the cost of a second shuffle.
SMALL_TREE_ROWS = 4096
# Well above any model's context window, and well below row size and task memory limits.
PART_CHARS = 2**24

_NULL_TURN_SENTINEL = 2**63 - 1
_ANCESTOR_COLUMNS = ("next_ancestor", "next_total", "next_length")
_BRANCH_COLUMNS = ("tree_id", "leaf_id", "branch_rank", "branch_score")
_FORMATTED_SCHEMA = "part int, formatted string, loss_spans array<struct<start: bigint, length: bigint>>"
# Approximate chat template overhead per turn, so empty turns also count towards the part size.
_MARKER_CHARS = 16


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply trees.

    Each turn's parent is the previous turn. Turn numbers need not be consecutive; nulls sort last.
    """
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("tree_id"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "message_id"
        ),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    ids = messages.select("tree_id", "message_id").distinct()
    ordering = sequential_ordering(["tree_id"], "message_id")
    edges = materialize(
        with_running_aggregates(ids, ordering, parent_id=max_before("message_id"))
    )
    # Grouping by the join keys lets Spark eliminate the join when only the text is selected.
    parents = edges.groupBy("tree_id", "message_id").agg(
        F.max("parent_id").alias("parent_id")
    )
    return messages.join(parents, ["tree_id", "message_id"], "left")


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's best root-to-leaf paths, with their 0-based ``depth``.

    A branch's score is the mean of its message scores, treating null and NaN as 0. Ties go to the
    longer branch, then to the lower ``leaf_id``. ``branches=None`` keeps all branches.

    A message with a null or missing parent is a root. Messages in or below a reply cycle are
    excluded, as are messages with a null id. Rows that share an id are merged into one message
    with the lowest parent id and the highest score.
    """
    spark = messages.sparkSession
    folder = new_run_folder(spark, "paths")
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS), temporary_results():
        return materialize(_compute_top_paths(messages, branches), folder)


def format_branches(
    messages: DataFrame, branches: int | None = 1, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each path from ``select_best_paths`` as ``formatted`` text with its ``loss_spans``.

    A conversation is a single row with ``part`` 0 until its turns reach ``part_chars``. It then
    continues in further rows, so no task has to hold all of it in memory. Concatenating the parts
    in order gives the full conversation. Span offsets are relative to the start of each part.

    A null role or text is treated as empty. Rows that share a message id each become a turn,
    ordered by role and text. Text is never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    paths = select_best_paths(messages, branches)
    contents = messages.dropna(subset=["tree_id", "message_id"]).select(
        "tree_id",
        "message_id",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    tree_sizes = contents.groupBy("tree_id").count()
    large_trees = materialize_with_join_hint(
        tree_sizes.filter(F.col("count") > SMALL_TREE_ROWS).select("tree_id")
    )
    turns = _join_turns_by_tree(
        *(df.join(large_trees, "tree_id", "anti") for df in (paths, contents))
    )
    if not large_trees.isEmpty():
        large_tree_dfs = (
            df.join(large_trees, "tree_id", "semi") for df in (paths, contents)
        )
        turns = turns.unionByName(_join_turns_by_branch(*large_tree_dfs))
    sorted_turns = turns.sortWithinPartitions(
        "tree_id", "leaf_id", "depth", "role", "text"
    )
    schema = f"{paths.select(*_BRANCH_COLUMNS).schema.toDDL()}, {_FORMATTED_SCHEMA}"
    render_partition = partial(_render_branches, part_chars=part_chars)
    return map_batches(
        sorted_turns.select(*_BRANCH_COLUMNS, "role", "text"), render_partition, schema
    )


def _compute_top_paths(messages: DataFrame, branches: int | None) -> DataFrame:
    nodes = materialize(
        messages.filter(F.col("tree_id").isNotNull() & F.col("message_id").isNotNull())
        .groupBy("tree_id", "message_id")
        .agg(
            F.min("parent_id").alias("ancestor"),
            F.max(F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0)))).alias(
                "total"
            ),
        )
    )
    jump_tables = _build_jump_tables(nodes)
    parents = nodes.select("tree_id", F.col("ancestor").alias("message_id")).distinct()
    leaves = _get_root_path_totals(jump_tables).join(
        parents, ["tree_id", "message_id"], "anti"
    )
    mean_score = F.col("total") / F.col("length")
    rank_window = Window.partitionBy("tree_id").orderBy(
        mean_score.desc(), F.desc("length"), "message_id"
    )
    ranked_leaves = leaves.select(
        "tree_id",
        F.col("message_id").alias("leaf_id"),
        F.row_number().over(rank_window).alias("branch_rank"),
        mean_score.alias("branch_score"),
        "message_id",
        (F.col("length") - 1).alias("depth"),
    )
    is_selected = F.lit(True) if branches is None else F.col("branch_rank") <= branches
    selected_leaves = materialize(ranked_leaves.filter(is_selected))
    paths = selected_leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        # Add each leaf at the highest level whose jump distance does not exceed its depth.
        level_leaves = selected_leaves.filter(F.shiftright("depth", level) == 1)
        paths = _with_ancestors(paths.union(level_leaves), jump_table, 2**level)
    return paths.union(selected_leaves.filter("depth = 0"))


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k maps each message to its ``ancestor`` 2 ** k levels up.

    ``ancestor`` is null if the jump passes the root. ``length`` and ``total`` are the message count
    and score sum from the message up to, but excluding, that ancestor. Once a message's jump passes
    the root, it is omitted from later tables, so shallow trees finish early.
    """
    existing_ids = nodes.selectExpr(
        "tree_id", "message_id AS ancestor", "true AS found"
    )
    jump_table = skew_safe_join(
        nodes, existing_ids, ["tree_id", "ancestor"], "left"
    ).selectExpr(
        "tree_id",
        "message_id",
        "IF(found, ancestor, NULL) AS ancestor",
        "total",
        "1L AS length",
    )
    tables, unresolved_count = [], None
    while True:
        previous_count = unresolved_count
        jump_table, unresolved_count = materialize_with_metric(
            jump_table, F.count("ancestor")
        )
        tables.append(jump_table)
        # Each join resolves at least one message to its root, unless only cycles remain.
        if unresolved_count in (0, previous_count):
            return tables
        unresolved = jump_table.filter("ancestor IS NOT NULL")
        ancestors = (
            _get_root_path_totals(tables)
            .union(unresolved)
            .toDF("tree_id", "ancestor", *_ANCESTOR_COLUMNS)
        )
        jump_table = skew_safe_join(
            unresolved, ancestors, ["tree_id", "ancestor"]
        ).selectExpr(
            "tree_id",
            "message_id",
            "next_ancestor AS ancestor",
            "total + next_total AS total",
            "length + next_length AS length",
        )


def _get_root_path_totals(jump_tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, jump_tables).filter("ancestor IS NULL")


def _with_ancestors(
    paths: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Extend each path with the ancestor ``distance`` levels above each message already on it."""
    edges = jump_table.filter("ancestor IS NOT NULL").select(
        "tree_id", "message_id", "ancestor"
    )
    ancestor_columns = F.col("ancestor").alias("message_id"), (
        F.col("depth") - distance
    ).alias("depth")
    message_and_ancestor = F.inline(
        F.array(F.struct("message_id", "depth"), F.struct(*ancestor_columns))
    )
    joined = skew_safe_join(paths, edges, ["tree_id", "message_id"], "left")
    return joined.select(*_BRANCH_COLUMNS, message_and_ancestor).filter(
        "message_id IS NOT NULL"
    )


def _join_turns_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join message contents to paths in a single shuffle that also co-locates each branch."""
    positions = paths.select(
        "tree_id", "message_id", F.struct(*_BRANCH_COLUMNS, "depth").alias("place")
    )
    message_positions = F.collect_list("place").over(
        Window.partitionBy("tree_id", "message_id")
    )
    combined = (
        union_by_name(positions, contents)
        .repartition("tree_id")
        .withColumn("places", message_positions)
    )
    return combined.filter("text IS NOT NULL").select(
        F.inline("places"), "role", "text"
    )


def _join_turns_by_branch(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join message contents to paths on the message key, then repartition by branch."""
    turns = skew_safe_join(paths, contents, ["tree_id", "message_id"]).drop(
        "message_id"
    )
    return turns.repartition("tree_id", "leaf_id")


def _render_branches(batches: Batches, part_chars: int) -> Iterator[Output]:
    buffer, buffered_chars = [], 0
    for branch_key, rows in groupby(
        iter_rows(slice_batches(batches)), lambda row: row[: len(_BRANCH_COLUMNS)]
    ):
        for part, turns in enumerate(
            _chunk_turns((row[len(_BRANCH_COLUMNS) :] for row in rows), part_chars)
        ):
            formatted, loss_spans = render(turns, continues=part > 0)
            buffer.append((*branch_key, part, formatted, loss_spans))
            buffered_chars += len(formatted)
            if buffered_chars >= SLICE_BYTES:
                yield buffer
                buffer, buffered_chars = [], 0
    yield buffer


def _chunk_turns(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    chunk, chunk_chars = [], 0
    for role, text in turns:
        if chunk and chunk_chars >= part_chars:
            yield chunk
            chunk, chunk_chars = [], 0
        chunk.append((role, text))
        chunk_chars += len(role) + len(text) + _MARKER_CHARS
    yield chunk
