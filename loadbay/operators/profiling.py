"""Profile loaded tables: column statistics, control totals and per-load audits."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import quoted, utf8_length
from loadbay.operators.ordering import (
    max_before,
    quantile_ordering,
    with_running_aggregates,
)
from loadbay.schemas import GENERATED_COLUMNS


def preview(
    df: DataFrame, columns: Sequence[str] = ("*",), limit: int = 5
) -> DataFrame:
    """Return ``columns`` of the rows with the lowest IDs, so that the preview is deterministic."""
    return df.orderBy("id").limit(limit).select(*columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact column statistics in one pass. String statistics are null for other types.

    Values are counted first and summarized afterwards, so constant and all-distinct columns are
    distributed across the cluster like any other.
    """
    values = F.array(*(_comparable_text(name, dtype) for name, dtype in df.dtypes))
    value_counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    stats = value_counts.groupBy("place").agg(
        F.expr("sum(IF(value IS NULL, 0, count)) AS value_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
        F.expr("sum(IF(value != trim(value), count, 0)) AS padded_count"),
        F.expr("min(length(value)) AS min_length"),
        F.expr("max(length(value)) AS max_length"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    count_stats = [
        "value_count",
        "null_count",
        "distinct_count",
        "top_count",
        "padded_count",
    ]
    string_stats = [
        "padded_count",
        "min_length",
        "max_length",
        "min_value",
        "max_value",
    ]
    string_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "string"]
    is_string = F.col("place").isin(string_indices)
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(df.columns)).alias("place", "column_name")
    )
    return (
        column_names.join(stats, "place", "left")
        .fillna(0, count_stats)
        .withColumns({name: F.when(is_string, F.col(name)) for name in string_stats})
        .drop("place")
    )


def _comparable_text(name: str, dtype: str) -> Column:
    """Cast a column to strings that are equal if and only if the original values are."""
    value = F.col(quoted(name))
    if dtype in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0.
        value = value + 0.0
    elif dtype == "timestamp":
        # Local times are ambiguous when daylight saving time ends.
        value = F.unix_micros(value)
    elif dtype == "binary":
        value = F.hex(value)
    elif "<" in dtype:
        value = F.to_json(value)
    return value.cast("string")


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns with their ordinal position, row count and null count."""

    def describe_table(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts = F.array(*(F.count(quoted(name)) for name in df.columns))
        counts = df.agg(
            F.count("*").alias("row_count"), non_null_counts.alias("filled")
        )
        names = F.lit([name.lower() for name in df.columns])
        return counts.select(
            "*", F.posexplode(names).alias("place", "column_name")
        ).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.expr("place + 1 AS column_no"),
            "row_count",
            F.expr("row_count - filled[place] AS null_count"),
        )

    return reduce(
        DataFrame.unionByName, (describe_table(name, df) for name, df in tables.items())
    )


def compute_daily_control_totals(
    df: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    """Compute control totals per ``load_date``, which a table rewrite must preserve."""
    return df.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("date_created").alias("load_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum(utf8_length(text_columns)).alias("text_bytes"),
    )


def audit_loads(df: DataFrame) -> DataFrame:
    """Report each load's row count and ID range, and its duplicates and overlap with earlier loads.

    A load is all rows with the same ``date_created``. Each distinct record is attributed to its
    first load, and a load's remaining rows count as repeated, which avoids a join on row content.
    """
    content = F.struct(
        *(quoted(name) for name in df.columns if name not in GENERATED_COLUMNS)
    )
    new_row_counts = (
        df.groupBy(content.alias("content"), "date_created")
        .count()
        .groupBy("content")
        .agg(
            F.min("date_created").alias("date_created"),
            F.min_by("count", "date_created").alias("new_rows"),
        )
        .groupBy("date_created")
        .agg(F.sum("new_rows").alias("new_rows"))
    )
    loads = df.groupBy("date_created").agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    ordering = quantile_ordering(loads, [], "date_created")
    with_prior_max = with_running_aggregates(
        loads, ordering, reached=max_before("max_id")
    )
    return with_prior_max.join(new_row_counts, "date_created", "left").selectExpr(
        *loads.columns,
        "row_count - coalesce(new_rows, 0) AS repeated_rows",
        "coalesce(min_id < reached, false) AS overlaps_earlier",
    )
