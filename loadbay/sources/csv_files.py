"""Read CSV files from any path that Spark supports.

Files that share a header use Spark's native CSV reader, which needs no shuffle. Files whose headers
may differ are read as text lines, so each can be mapped by column name or rejected individually.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.functions.text import equals_ignore_case, quoted
from loadbay.operators.csv_rows import CsvFiles
from loadbay.operators.joins import materialize_with_join_hint
from loadbay.sources.text_files import read_lines, file_stream_options
from loadbay.storage import SharedPath, unique_name

# By default Spark maps columns by position, so a mismatched header would silently swap values.
_HEADER_VALIDATION_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "recursiveFileLookup": True,
}
# Random suffixes avoid collisions with column names in the CSV header.
_FILE = f"file_{unique_name()}"
_HEADER = f"header_{unique_name()}"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def scan_csv(
    spark: SparkSession,
    paths: Sequence[SharedPath | str],
    names: Iterable[str] | None = None,
    **options,
) -> DataFrame:
    """Read CSV files that share the header ``names``, which defaults to the first file's header.

    ``options`` are passed to Spark's reader. Columns are strings unless schema inference is
    enabled. A file with a different header fails the read.
    """
    reader = spark.read.options(**(_HEADER_VALIDATION_OPTIONS | options))
    schema = None if names is None else _text_schema(names)
    return reader.csv([str(path) for path in paths], schema=schema)


def read_csv(
    spark: SparkSession,
    paths: Sequence[SharedPath | str],
    names: Iterable[str] | None = None,
    **options,
) -> DataFrame:
    """Read like ``scan_csv``, dropping the repeated header rows of concatenated files."""
    df = scan_csv(spark, paths, names, **options)
    with_path_df = df.withColumn(_FILE, df.metadataColumn("_metadata")["file_path"])
    return drop_repeated_headers(with_path_df, **options).drop(_FILE)


def read_csv_stream(
    folder: SharedPath, names: Iterable[str], files_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files as they arrive in a folder, validating headers like ``scan_csv``."""
    folder.make_folder()
    reader = folder.spark.readStream.options(
        **(_HEADER_VALIDATION_OPTIONS | file_stream_options(files_per_batch))
    )
    return reader.schema(_text_schema(names)).csv(str(folder))


def drop_repeated_headers(rows: DataFrame, **options) -> DataFrame:
    """Drop rows that exactly match their file's header. The last column must be the file path.

    Spark matches headers case-insensitively and then discards them, so the rare files with a
    header-like row are read again to recover the header's exact case.
    """
    if any(dtype != "string" for _, dtype in rows.dtypes):
        return rows
    *names, path_column = rows.columns
    is_header_candidate = reduce(
        and_, (equals_ignore_case(quoted(name), name) for name in names)
    )
    candidate_paths = [
        row[0]
        for row in rows.filter(is_header_candidate)
        .select(path_column)
        .distinct()
        .collect()
    ]
    if not candidate_paths:
        return rows

    def build_join_key(path: Column | str) -> Column:
        # Streaming and batch reads report the same path with different numbers of slashes.
        return F.array(F.regexp_replace(path, "/+", "/"), *map(quoted, names))

    paths = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(path)) for path in candidate_paths
    ]
    lines_df = scan_csv(
        rows.sparkSession, paths, names, **(options | {"header": False})
    )
    metadata = lines_df.metadataColumn("_metadata")
    position = F.struct(
        metadata["file_block_start"], F.monotonically_increasing_id()
    ).alias("place")
    candidates_df = lines_df.filter(is_header_candidate).select(
        build_join_key(metadata["file_path"]).alias("line"), position
    )
    first_lines_df = candidates_df.groupBy(F.col("line")[0]).agg(
        F.min_by("line", "place").alias("line")
    )
    headers_df = materialize_with_join_hint(
        first_lines_df.select(F.col("line").alias(_HEADER))
    )
    is_header = (
        F.when(is_header_candidate, build_join_key(path_column)) == headers_df[_HEADER]
    )
    return rows.join(headers_df, is_header, "left_anti")


def _text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def read_csv_files(*paths: SharedPath) -> CsvFiles:
    """Recursively read CSV files whose headers may differ or be invalid."""
    lines_df = read_lines(*paths)
    headers_df = describe_files(lines_df.filter("in_first_split")).select(
        "source_file", "header"
    )
    files = CsvFiles(
        "source_file", headers_df, lines_df.select("source_file", "line_text")
    )
    return files.with_stored_headers()


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Return the header, line count and size of each non-empty file."""
    # A task reads its splits in order, so the lowest id of a file's first split is its first line.
    numbered_df = lines_df.withColumn("reading_order", F.monotonically_increasing_id())
    return numbered_df.groupBy("source_file", "file_size").agg(
        F.expr("min_by(line_text, IF(in_first_split, reading_order, NULL)) AS header"),
        F.count("*").alias("line_count"),
    )
