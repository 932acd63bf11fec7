"""Row numbers and other running aggregates over groups that are too large for one task.

A plain window sorts each group in a single task. Here the sort order is split into blocks. One
summary row per block supplies the aggregate of the preceding blocks, so a window spans one block.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnOrName, quoted
from loadbay.session import get_shuffle_partitions

# A block spans 16,384 consecutive keys. Unless a shuffle has more tasks than that, the whole table
# has fewer block summaries than a single task has rows.
SERIAL_BLOCK_BITS = 14
# Blocks are hash-partitioned, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Ordering:
    """A row order partitioned by ``keys`` and sorted by ``columns``, which are unique per group.

    ``block`` is non-decreasing in that order. It is null for all rows of a group that does not need
    splitting. Keys and columns are never null.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    block: Column

    def cutting_only(self, is_large: Column) -> "Ordering":
        """Split only the large groups. This avoids a summary per row when most groups are tiny."""
        return replace(self, block=F.when(is_large, self.block))


def sequential_ordering(
    keys: Sequence[str], sequence_column: str, *tie_breakers: str
) -> Ordering:
    """Build an ordering on a sequence with few gaps, such as an offset or a line number."""
    return Ordering(
        tuple(keys),
        (sequence_column, *tie_breakers),
        F.shiftright(sequence_column, SERIAL_BLOCK_BITS),
    )


def quantile_ordering(df: DataFrame, keys: Sequence[str], *columns: str) -> Ordering:
    """Build an ordering on integers or timestamps of any distribution, using one extra pass.

    Block boundaries are quantiles of the first column, computed eagerly. A frequent value becomes a
    boundary itself, and its rows are split by the next column's quantiles. Blocks are therefore
    roughly equal in size, and their number scales with the number of shuffle partitions.
    """
    dtypes = dict(df.dtypes)
    sort_values = [
        (
            F.unix_micros(quoted(name))
            if dtypes[name] == "timestamp"
            else F.col(quoted(name))
        )
        for name in columns
    ]
    num_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    probabilities = _array_literal(
        [i / num_blocks for i in range(1, num_blocks)], "double"
    )
    quantile_exprs = (
        F.percentile_approx(value, probabilities, 4 * num_blocks)
        for value in sort_values
    )
    buckets, is_tied = [], F.lit(True)
    for value, quantiles in zip(
        sort_values, df.agg(*quantile_exprs).first(), strict=True
    ):
        bounds = sorted(set(quantiles or ()))
        bound_index = _count_below(bounds, value)
        is_bound = F.get(_array_literal(bounds, "bigint"), bound_index).eqNullSafe(
            value
        )
        buckets.append(
            F.when(is_tied, 2 * bound_index + is_bound.cast("int")).otherwise(0)
        )
        is_tied &= is_bound
    block = F.struct(*(bucket.alias(f"part_{i}") for i, bucket in enumerate(buckets)))
    return Ordering(tuple(keys), columns, block)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _count_below(bounds: list[int], value: Column) -> Column:
    """Count the entries of ascending ``bounds`` that are below ``value``, using binary search."""
    bounds_array = _array_literal(bounds, "bigint")
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc)

    return F.aggregate(_array_literal(strides, "int"), F.lit(0), advance)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding or following rows, built from partial aggregates.

    ``of_blocks`` aggregates a column of partial results, and ``combine`` merges two of them.
    """

    of_rows: Column
    of_blocks: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Count the preceding rows (a zero-based row number), or only those matching ``condition``."""
    count = F.count("*") if condition is None else F.count_if(condition)
    return RunningAggregate(
        count, F.sum, lambda local, carry: local + F.zeroifnull(carry)
    )


def count_after() -> RunningAggregate:
    """Count the following rows."""
    return replace(count_before(), looks_ahead=True)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        F.sum(value),
        F.sum,
        lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum over preceding rows. Acts as ``lag`` on a struct led by the sort columns."""
    return RunningAggregate(F.max(value), F.max, F.greatest)


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum over following rows."""
    return RunningAggregate(F.min(value), F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column per running aggregate. ``df`` is read twice, so it must be deterministic."""
    block_keys = [*ordering.keys, "_block"]
    with_blocks = df.withColumn("_block", ordering.block)
    summaries = (
        with_blocks.dropna(subset="_block")
        .groupBy(*block_keys)
        .agg(*(agg.of_rows.alias(name) for name, agg in aggregates.items()))
    )
    carry_columns = {
        name: agg.of_blocks(name).over(
            _exclusive_window(ordering.keys, ["_block"], agg.looks_ahead)
        )
        for name, agg in aggregates.items()
    }
    result_columns = {
        name: agg.combine(
            agg.of_rows.over(
                _exclusive_window(block_keys, ordering.columns, agg.looks_ahead)
            ),
            F.col(name),
        )
        for name, agg in aggregates.items()
    }
    carries = summaries.withColumns(carry_columns).dropna(
        how="all", subset=list(aggregates)
    )
    joined = with_blocks.join(carries, block_keys, "left").withColumns(result_columns)
    return joined.select(*map(quoted, df.columns), *aggregates)


def _exclusive_window(
    keys: Sequence[str], columns: Sequence[str], descending: bool
) -> WindowSpec:
    order_by = [F.desc(name) for name in columns] if descending else columns
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first), plus ``extra_aggs`` over its rows.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the
    shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_columns)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *extra_aggs)
    extra_names = grouped.columns[len(keys) + 1 :]
    return grouped.select("*", "_latest.*").select(*df.columns, *extra_names)
