"""Conform a DataFrame to a target schema: column names, types, surrogate key and load time."""

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadbay.functions.text import quoted
from loadbay.operators.ordering import (
    count_before,
    quantile_ordering,
    with_running_aggregates,
)
from loadbay.schemas import GENERATED_COLUMNS
from loadbay.session import get_shuffle_partitions

# Spark types preserved in the sink, mapped to their database types. All others are stored as text.
SINK_TYPES = {
    "int": "integer",
    "float": "real",
    "double": "double precision",
    "timestamp": "timestamp",
}

_KEYS_PER_BLOCK = 1000
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z")


class ColumnError(ValueError):
    """The input columns are incompatible with the target schema. Nothing was written."""


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names, rejecting any that end up duplicated, reserved or empty."""
    names = [name.lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ColumnError(f"column names collide in lower case: {duplicates}")
    if reserved := [name for name in names if name in GENERATED_COLUMNS]:
        raise ColumnError(f"the target fills these columns itself: {reserved}")
    if "" in names:
        raise ColumnError("a column has no name")
    return df if names == df.columns else df.toDF(*names)


def to_sink_types(df: DataFrame) -> DataFrame:
    """Preserve int, float, double and timestamp columns, and convert all others to strings.

    Timestamps without a time zone are treated as UTC. Nested values are serialized as JSON and
    binary values are hex-encoded.
    """
    is_utc_session = (
        df.sparkSession.conf.get("spark.sql.session.timeZone") in _UTC_NAMES
    )
    return df.select(
        *(
            _cast_to_sink_type(field, is_utc_session).alias(field.name)
            for field in df.schema
        )
    )


def _cast_to_sink_type(field: StructField, is_utc_session: bool) -> Column:
    value = F.col(quoted(field.name))
    if field.dataType.simpleString() in SINK_TYPES:
        return value
    if isinstance(field.dataType, TimestampNTZType):
        utc_value = (
            value if is_utc_session else F.concat(value.cast("string"), F.lit("Z"))
        )
        return utc_value.cast("timestamp")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.to_json(value, {"timeZone": "UTC"})
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return value.cast("string")


def sink_type_of(type_name: Column) -> Column:
    """Map a Spark type name to the database type used to store it."""
    mapping = F.map_from_arrays(
        F.lit(list(SINK_TYPES)), F.lit(list(SINK_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(mapping, type_name), F.lit("text"))


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name, null-filling missing ones and rejecting unknown ones.

    A value that does not fit its target type fails the job instead of being truncated or nulled.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    source_types = {field.name: field.dataType for field in df.schema}
    if unknown := [name for name in source_types if name not in schema.names]:
        raise ColumnError(f"the target has no columns named {unknown}")
    columns = (
        _checked_cast(field, source_types.get(field.name)).alias(field.name)
        for field in schema
    )
    return df.select(*columns)


def _checked_cast(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(field.dataType)
    value = F.col(quoted(field.name))
    type_name = field.dataType.simpleString()
    if source_type.simpleString() == type_name:
        return value
    converted = value.try_cast(field.dataType)
    is_lossy = F.isnotnull(value) & F.isnull(converted)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        is_lossy |= converted != value
    error_message = F.concat(
        F.lit(f"{field.name} is {type_name} and cannot hold "), value.cast("string")
    )
    return F.when(is_lossy, F.raise_error(error_message)).otherwise(converted)


def with_generated_columns(
    df: DataFrame,
    last_id: int,
    load_time: datetime | None = None,
    order_by: str | None = None,
) -> DataFrame:
    """Prepend a surrogate key greater than ``last_id`` and the load time, which defaults to now.

    If ``order_by`` names a unique integer column, keys are consecutive in that order, which costs
    a shuffle. Otherwise each task numbers its own rows from key blocks assigned round-robin.
    """
    columns = [quoted(name) for name in df.columns]
    if order_by is None:
        spark = df.sparkSession
        num_partitions = max(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        # The low 33 bits of this ID are the row index within the partition.
        df, row_index = (
            df.coalesce(num_partitions),
            "monotonically_increasing_id() % (1L << 33)",
        )
        block_index = f"{row_index} DIV {_KEYS_PER_BLOCK} * {num_partitions} + spark_partition_id()"
        position = F.expr(
            f"({block_index}) * {_KEYS_PER_BLOCK} + {row_index} % {_KEYS_PER_BLOCK}"
        )
    else:
        df = with_running_aggregates(
            df, quantile_ordering(df, [], order_by), _position=count_before()
        )
        position = F.col("_position")
    key = F.coalesce(
        F.try_add(position, F.lit(last_id + 1)), F.raise_error("keys are used up")
    )
    load_timestamp = F.current_timestamp() if load_time is None else F.lit(load_time)
    return df.select(key.alias("id"), load_timestamp.alias("date_created"), *columns)
