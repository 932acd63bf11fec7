"""Hierarchies stored as a unique ``node`` and its ``parent``, allowing cycles and dangling parents.

Both operators use pointer jumping, quadrupling the distance covered in each iteration. A chain of
a million nodes takes ten iterations, and none stores more than one row per node.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_safe_join
from loadbay.storage import materialize, materialize_with_metric, new_run_folder

_JUMPS_PER_PASS = 3


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Resolve each node's topmost ancestor (``top``) and its distance from it (``depth``).

    ``state`` is 'rooted' if that ancestor has no parent, 'orphaned' if its parent is unknown, and
    'cyclic', with null ``top`` and ``depth``, if the parent chain leads into a cycle.
    """
    run_folder = new_run_folder(edges.sparkSession, "chains")
    known_nodes = edges.selectExpr("node AS parent", "true AS is_known")
    pointers = skew_safe_join(edges, known_nodes, ["parent"], "left").selectExpr(
        "node",
        "IF(is_known, parent, node) AS top",
        "IF(is_known, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN is_known IS NULL THEN 'orphaned' END AS state",
    )
    resolved, prev_unresolved_count = [], None
    for iteration in count():
        unresolved_metric = F.count_if(F.isnull("state"))
        materialized, unresolved_count = materialize_with_metric(
            pointers, unresolved_metric, run_folder / f"{iteration}"
        )
        resolved.append(materialized.filter("state IS NOT NULL"))
        pointers = materialized.filter("state IS NULL")
        # Each iteration resolves at least the shallowest unresolved node, unless only cycles remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_pointers = reduce(DataFrame.union, resolved, pointers).selectExpr(
            "node AS top", "struct(top, depth, state) AS next"
        )
        for _ in range(_JUMPS_PER_PASS):
            pointers = skew_safe_join(pointers, next_pointers, ["top"]).selectExpr(
                "node", "next.top", "depth + next.depth AS depth", "next.state"
            )
    cyclic = pointers.selectExpr(
        "node", "NULL AS top", "NULL AS depth", "'cyclic' AS state"
    )
    return reduce(DataFrame.union, [*resolved, cyclic])


def aggregate_subtrees(edges: DataFrame) -> DataFrame:
    """Compute subtree aggregates for each node that is neither in nor below a cycle.

    Returns the ``children`` and ``descendants`` counts, the subtree ``height``, and the ``total``
    of the ``weight`` column over the node and its descendants.
    """
    run_folder = new_run_folder(edges.sparkSession, "subtrees")
    # Each row aggregates nodes less than `stride` levels down and points `stride` levels up.
    stride, prev_unresolved_count = 1, None
    subtotals = materialize(
        edges.selectExpr(
            "node",
            "parent AS ancestor",
            "0L AS children",
            "1L AS members",
            "0L AS height",
            "coalesce(weight, 0) AS total",
        ),
        run_folder / "0",
    )
    while True:
        propagated = _propagate_to_ancestors(subtotals, stride)
        stride *= _JUMPS_PER_PASS + 1
        subtotals, unresolved_count = materialize_with_metric(
            propagated, F.count("ancestor"), run_folder / f"{stride}"
        )
        if unresolved_count in (0, prev_unresolved_count):
            return subtotals.filter("ancestor IS NULL").selectExpr(
                "node", "children", "members - 1 AS descendants", "height", "total"
            )
        prev_unresolved_count = unresolved_count


def _propagate_to_ancestors(subtotals: DataFrame, stride: int) -> DataFrame:
    """Add each node's subtotals to its ancestors one, two and three times ``stride`` levels up."""
    # Each join appends one ancestor to `path`, or null once past the root.
    paths = subtotals.dropna(subset="ancestor").withColumn("path", F.array("node"))
    next_pointers = subtotals.dropna(subset="ancestor").selectExpr(
        "node AS ancestor", "ancestor AS next"
    )
    for _ in range(_JUMPS_PER_PASS):
        paths = (
            skew_safe_join(paths, next_pointers, ["ancestor"], "left")
            .withColumn("path", F.array_append("path", F.col("ancestor")))
            .withColumn("ancestor", F.col("next"))
            .drop("next")
        )
    resolved = subtotals.filter("ancestor IS NULL").withColumn("path", F.array("node"))
    return (
        paths.unionByName(resolved)
        .drop("node")
        .selectExpr("*", "posexplode(path) AS (jumps, node)")
        .dropna(subset="node")
        .groupBy("node")
        .agg(
            F.expr("max(IF(jumps = 0, ancestor, NULL)) AS ancestor"),
            F.expr(
                f"sum(IF(jumps = 0, children, bigint(jumps * {stride}L = 1))) AS children"
            ),
            F.expr("sum(members) AS members"),
            F.expr(f"max(height + jumps * {stride}L) AS height"),
            F.expr("sum(total) AS total"),
            F.expr("min(jumps) = 0 AS is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )
