"""Builders for small test inputs. All people and addresses in the tests are fictional."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from loadbay.schemas import CONTACT_TOPIC, MESSAGE_SCHEMA, PROGRESS_SCHEMA
from loadbay.sources.topics import FolderTopic

START = datetime(2024, 3, 4, tzinfo=UTC)
CONTACT_SCHEMA = "name string, address string, phone string, email string"
REPAIRABLE_RECORD = b"Ann Lee;1 Way;555-010-0200;a@example.com;"


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return SparkSession.active().createDataFrame(table, spark_schema)


def evaluate(expression: Column, texts: Iterable[str | None]) -> list:
    """Evaluate an expression over a ``text`` column and return the results in input order."""
    result_df = make_df("text string", zip(texts)).select(expression)
    return result_df.toArrow().column(0).to_pylist()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_record(index: int) -> bytes:
    return f"Name {index};Street {index};555-{index};user{index}@example.com".encode()


def message(offset: int, partition: int = 0, **changes) -> tuple:
    """Build a valid contact message, timestamped ``offset`` seconds after ``START`` by default."""
    defaults = {"seconds": offset, "key": b"raw", "value": make_record(offset)}
    seconds, key, value = (defaults | changes).values()
    return CONTACT_TOPIC, partition, offset, at(seconds), key, value


def make_messages_df(rows: Iterable[tuple]) -> DataFrame:
    return make_df(MESSAGE_SCHEMA, rows)


def progress(*partition_offsets: tuple[int, int]) -> DataFrame:
    return make_df(
        PROGRESS_SCHEMA, [(CONTACT_TOPIC, *position) for position in partition_offsets]
    )


def deliver(topic: FolderTopic, rows: Iterable[tuple]) -> None:
    """Append messages to a topic as a single file, preserving their offsets."""
    make_messages_df(rows).coalesce(1).write.parquet(str(topic.folder), mode="append")


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def outage(*args, **kwargs):
    """Raise ``ConnectionError`` to simulate a failure in any patched step."""
    raise ConnectionError("made-up outage")
