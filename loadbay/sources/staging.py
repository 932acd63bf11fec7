"""Staging area for text files that are waiting to be loaded."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.files import move_file, list_visible_names
from loadbay.session import get_shuffle_partitions
from loadbay.sinks.target import IdempotencyKey
from loadbay.sources.text_files import read_lines, write_lines
from loadbay.storage import (
    SharedPath,
    appearing_whole,
    materialize,
    temporary_results,
    unique_name,
)
from loadbay.tasks import Batches, Output, iter_rows, map_batches

# Up to this many files, renaming on the driver is faster than launching a Spark job.
FEW_FILES = 100

_VISIBLE_GLOB = "[!_.]*"


class StagingArea:
    """A folder of immutable files that are added atomically and archived once loaded.

    The archive defaults to a sibling folder. External producers must write to a name that starts
    with '_' or '.' and then rename the file, so that a load never reads a partial file.
    """

    def __init__(self, folder: SharedPath, archive: SharedPath | None = None):
        if folder.is_file():
            raise NotADirectoryError(
                f"a staging area is a folder of files, unlike {folder}"
            )
        self.folder = folder
        self.archive = archive or folder.parent / f"{folder.name}_archive"
        self._loading = folder / "_loading"

    def add(self, lines_df: DataFrame, name: str | None = None) -> None:
        """Stage the ``line_text`` column, unless an entry with this name is already staged."""
        entry = self.folder / (name or unique_name())
        if not entry.exists():
            with appearing_whole(entry) as temp_dir:
                # The low 33 bits of this id are the row number within the partition.
                write_lines(
                    lines_df, temp_dir, F.monotonically_increasing_id() % 2**33 == 0
                )

    def read(self, name: str | None = None) -> DataFrame:
        """Read the lines staged under ``name``, or all lines not yet claimed by a load."""
        self.folder.make_folder()
        return read_lines(self.folder / name if name else self.folder)

    def is_empty(self) -> bool:
        return not (
            self.folder.count_matches(_VISIBLE_GLOB) or self._loading.count_matches("*")
        )

    def drain(self, load: Callable[[DataFrame, IdempotencyKey], int]) -> int:
        """Call ``load`` with the staged lines and an idempotency key, then archive the files.

        The files are first moved to a subfolder named after the key. Late arrivals are left for the
        next run, and a failed load is retried with the same files and the same key.
        """
        loaded_count = self._load_gathered(load)
        _move_entries(self.folder, self._loading / unique_name())
        return loaded_count + self._load_gathered(load)

    def clear(self, name: str) -> None:
        """Archive the entry staged under ``name``, if it still exists."""
        entry = self.folder / name
        if entry.exists():
            entry.move_to(self.archive / f"{name}-{unique_name()}")

    def _load_gathered(self, load: Callable[[DataFrame, IdempotencyKey], int]) -> int:
        batch_dir = self._loading.last_match("*")
        if batch_dir is None:
            return 0
        loaded_count = load(
            read_lines(batch_dir), IdempotencyKey(str(self.folder), batch_dir.name)
        )
        batch_dir.move_to(self.archive / batch_dir.name)
        return loaded_count


def _move_entries(folder: SharedPath, target: SharedPath) -> None:
    """Move non-hidden entries to ``target``. The folder stays because producers write to it."""
    if folder.count_matches(_VISIBLE_GLOB) <= FEW_FILES:
        for entry in folder.glob(_VISIBLE_GLOB):
            entry.move_to(target / entry.name)
        return
    spark = folder.spark
    source = str(folder)
    destination = str(target)

    def list_entries(_: Batches) -> Iterator[Output]:
        yield {"name": list_visible_names(source)}

    def move_files(batches: Batches) -> Iterator[Output]:
        for (name,) in iter_rows(batches):
            move_file(f"{source}/{name}", f"{destination}/{name}")
        yield []

    target.make_folder()
    with temporary_results():
        single_partition_df = spark.range(1, numPartitions=1)
        names_df = materialize(
            map_batches(single_partition_df, list_entries, "name string")
        )
        map_batches(
            names_df.repartition(get_shuffle_partitions(spark)),
            move_files,
            "name string",
        ).collect()
