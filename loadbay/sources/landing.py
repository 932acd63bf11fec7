"""Write recorded downloads to shared storage as CSV files."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.files import new_file
from loadbay.operators.csv_headers import unless_exactly
from loadbay.operators.csv_rows import CsvFiles
from loadbay.operators.joins import skew_safe_join, union_by_name
from loadbay.session import get_shuffle_partitions
from loadbay.sources.csv_files import describe_files
from loadbay.sources.text_files import read_lines
from loadbay.storage import (
    SharedPath,
    appearing_whole,
    materialize,
    list_owned_folders,
    delete_owned_path,
    writer_without_success_marker,
)
from loadbay.tasks import Batches, Output, iter_rows, map_batches

_INDEX_SCHEMA = "uri string, file_name string"
_LINES_PER_WRITE = 1000


class LandingZone:
    """Stores the latest content of each URI in a file named after the URI's SHA-256 hash.

    Each write creates a new version that becomes current only once it is complete. The previous
    version is then deleted if this run created it, and is otherwise listed as ``superseded``.
    """

    def __init__(self, root: SharedPath):
        self.root = root

    def current(self) -> SharedPath | None:
        """Return the folder holding the latest version's files, if any."""
        version_dir = self.root.last_match("v[0-9]*")
        return version_dir and version_dir / "files"

    def path_of(self, uri: str) -> SharedPath:
        return self.current() / _uri_to_file_name(uri)

    def land(self, files: CsvFiles) -> SharedPath:
        """Write one file per download, empty if it has no lines. URIs must be unique."""
        downloads_df = files.headers.select("download_id", "uri")
        lines_df = skew_safe_join(
            files.lines, downloads_df.drop("uri"), ["download_id"]
        )
        # Each download's metadata row has a null line number, so it sorts before its lines.
        sorted_df = (
            union_by_name(downloads_df, lines_df)
            .repartition(get_shuffle_partitions(self.root.spark), "download_id")
            .sortWithinPartitions("download_id", "line_no")
            .select("download_id", "uri", "line_text")
        )
        current_dir = self.current()
        version_dir = (
            self.root
            / f"v{int(current_dir.parent.name[1:]) + 1 if current_dir else 1:08d}"
        )
        with appearing_whole(version_dir) as temp_dir:
            (temp_dir / "files").make_folder()
            write = partial(_write_files, folder=str(temp_dir / "files"))
            materialize(
                map_batches(sorted_df, write, _INDEX_SCHEMA), temp_dir / "index"
            )
        for old_version_dir in list_owned_folders(self.root, "v[0-9]+")[:-1]:
            delete_owned_path(old_version_dir)
        return version_dir / "files"

    def superseded(self) -> list[SharedPath]:
        return self.root.glob("v[0-9]*")[:-1]

    def inventory(self) -> DataFrame:
        """Return the line and byte counts of each URI, computed from its landed file."""
        files_dir = self.current()
        file_stats_df = describe_files(read_lines(files_dir)).selectExpr(
            "substring_index(source_file, '/', -1) AS file_name",
            "line_count",
            "file_size",
        )
        index_df = self.root.spark.read.schema(_INDEX_SCHEMA).parquet(
            str(files_dir.parent / "index")
        )
        return index_df.join(file_stats_df, "file_name", "left").selectExpr(
            "uri", "nvl(line_count, 0) AS line_count", "nvl(file_size, 0) AS byte_count"
        )


def _uri_to_file_name(uri: str) -> str:
    return hashlib.sha256(uri.encode()).hexdigest() + ".csv"


def _write_files(batches: Batches, folder: str) -> Iterator[Output]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        _, uri, _ = next(rows)
        with new_file(f"{folder}/{_uri_to_file_name(uri)}") as stream:
            while chunk := "".join(
                f"{line}\n" for *_, line in islice(rows, _LINES_PER_WRITE)
            ):
                stream.write(chunk.encode())
        yield [(uri, _uri_to_file_name(uri))]


def compact_downloads(
    files: CsvFiles,
    columns: Sequence[str],
    folder: SharedPath,
    num_buckets: int | None = None,
) -> None:
    """Compact the downloads whose header matches ``columns`` into one CSV file per task.

    Small downloads share a file and large ones span several, so ``download_id`` is prepended to
    each line. If ``num_buckets`` is set, the output is hash-partitioned by ``download_id`` into
    that many folders.
    """
    lines_df = files.passing(unless_exactly(columns)).data_lines()
    # Each line is written as a single field, with the header as its column name. Lines never
    # contain a carriage return, so using it as the separator writes both verbatim.
    line = F.concat_ws(",", "download_id", "line_text").alias(
        ",".join(["download_id", *columns])
    )
    verbatim_options = {"sep": "\r", "quote": "", "ignoreTrailingWhiteSpace": False}
    if num_buckets is None:
        writer = writer_without_success_marker(lines_df.select(line))
    else:
        bucket = F.pmod(F.xxhash64("download_id"), num_buckets).alias("lot")
        writer = writer_without_success_marker(
            lines_df.select(bucket, line)
        ).partitionBy("lot")
    with appearing_whole(folder) as temp_dir:
        writer.options(header=True, **verbatim_options).csv(str(temp_dir))
