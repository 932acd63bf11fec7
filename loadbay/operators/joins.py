"""Joins of many rows to a table that has one row per key."""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import quoted
from loadbay.storage import materialize_with_metric

# Rows of a few numbers and a short name: some megabytes in all.
MAX_BROADCAST_ROWS = 100_000
# For rows of any width, measured as JSON text.
MAX_BROADCAST_BYTES = 64 * 2**20


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``table`` to ``rows`` where one key may hold a large share of them. Null equals null.

    Adaptive execution broadcasts ``table`` if it turns out small, and otherwise splits the hot
    key's partition. It refuses to split when an aggregate before or after the join shares the
    join's partitioning. Null-safe keys hash differently, so this join always has its own.
    """
    aliases = {key: f"_lookup_{number}" for number, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def union_by_name(*tables: DataFrame) -> DataFrame:
    """The rows of all tables, null where one lacks a column.

    Grouping them does the work of a full outer join of aggregates, in a single shuffle.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def materialize_with_join_hint(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Compute a table once, measure it, and mark it for a broadcast or else for a shuffle join.

    The large side is then not shuffled just to learn that the other is small. The size of the
    stored files would not do as a measure, since repetitive rows compress a hundredfold.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    stored, byte_count = materialize_with_metric(table, size)
    return stored.hint("broadcast" if byte_count <= max_bytes else "merge")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Compute a table of narrow rows and mark it for broadcast, if it has few enough of them.

    A larger table comes back unchanged, to be joined by shuffle.
    """
    return collect_if_small(table)[0]


def collect_if_small(table: DataFrame) -> tuple[DataFrame, pa.Table | None]:
    """``broadcast_if_small``, with a small table's rows for filters that a scan can use."""
    rows = table.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if rows.num_rows > MAX_BROADCAST_ROWS:
        return table, None
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema)), rows
