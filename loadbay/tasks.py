"""Run Python functions on Arrow record batches in Spark tasks."""

import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loadbay
from loadbay.storage import unique_name

Batches = Iterable[pa.RecordBatch]
Output = Mapping[str, object] | Sequence[tuple]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Output]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column mappings or lists of row tuples."""
    _distribute_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for output in filter(None, func(batches)):
            if not isinstance(output, Mapping):
                output = dict(zip(arrow_schema.names, zip(*output), strict=True))
            yield pa.RecordBatch.from_pydict(output, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from iter_batch_rows(batch)


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship this library to executors, so that they only need its dependencies installed."""
    package_dir = Path(loadbay.__file__).parent
    if not package_dir.is_dir():
        return
    # Spark serves files from this directory for the lifetime of the application.
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"loadbay-{unique_name()}.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    context.addPyFile(str(archive_path))
