"""Path and materialization utilities for storage shared by all cluster nodes."""

from __future__ import annotations

import copy
import os
import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

# Folders written entirely by this process. The library never deletes anything else.
_own_folders: set[str] = set()
_temporary_folders: ContextVar[list | None] = ContextVar(
    "temporary_folders", default=None
)


class SharedPath:
    """A path on any Hadoop-compatible file system, with basic file operations."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | SharedPath):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._files.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __repr__(self) -> str:
        return f"SharedPath({self._text!r})"

    def __eq__(self, other: object) -> bool:
        return isinstance(other, SharedPath) and self._text == other._text

    def __hash__(self) -> int:
        return hash(self._text)

    def __truediv__(self, name: str) -> SharedPath:
        return self._on_same_storage(f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return self._on_same_storage(self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> None:
        if not self.exists() and not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def file_count(self) -> int:
        return self._files.getContentSummary(self._path).getFileCount()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, *, update: bool = False) -> None:
        """Write a small file. Fail if it exists, unless ``update`` is set to overwrite it."""
        with closing(self._files.create(self._path, update)) as stream:
            stream.write(text.encode())

    def glob(self, pattern: str) -> list[SharedPath]:
        """Return the paths under this one that match ``pattern``, sorted by name."""
        return [self._of_status(status) for status in self._matches(pattern)]

    def count_matches(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last_match(self, pattern: str) -> SharedPath | None:
        """Return the last path of ``glob(pattern)`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._of_status(matches[len(matches) - 1]) if len(matches) else None

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``. Fail if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return self._files.globStatus((self / pattern)._path) or []

    def _of_status(self, status) -> SharedPath:
        return self._on_same_storage(status.getPath().toString())

    def _on_same_storage(self, text: str) -> SharedPath:
        new_path = copy.copy(self)
        new_path._text = text
        return new_path

    @property
    def _path(self):
        return self._hadoop_path(self._text)


def unique_name() -> str:
    return uuid4().hex[:20]


@contextmanager
def scratch_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Yield a temporary path in a hidden folder under ``parent``, and delete the folder on exit."""
    scratch_dir = parent / f"_scratch-{unique_name()}"
    try:
        yield scratch_dir / "files"
    finally:
        scratch_dir._files.delete(scratch_dir._path, True)


@contextmanager
def appearing_whole(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden path for an atomic write, and rename it to ``target`` on success."""
    with scratch_folder(target.parent) as temp_dir:
        yield temp_dir
        temp_dir.move_to(target)
        register_owned_folder(target)


def register_owned_folder(folder: SharedPath) -> None:
    """Record that this process created ``folder`` and all of its contents."""
    _own_folders.add(str(folder))


def list_owned_folders(root: SharedPath, name: str) -> list[SharedPath]:
    """List this process's folders whose path relative to ``root`` matches the regex ``name``."""
    pattern = re.compile(re.escape(str(root / "")) + name)
    matches = sorted(filter(pattern.fullmatch, _own_folders.copy()))
    return [root._on_same_storage(path) for path in matches]


def delete_owned_path(path: SharedPath, *, with_empty_parent: bool = False) -> None:
    """Delete a folder created by this process, or a direct child of one. Reject any other path."""
    if _own_folders.isdisjoint([str(path), str(path.parent)]):
        raise PermissionError(f"{path} was not made by this run")
    path._files.delete(path._path, True)
    _own_folders.discard(str(path))
    if with_empty_parent and not path._files.listStatus(path.parent._path):
        path._files.delete(path.parent._path, False)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the run folders created within the block, such as by ``materialize``."""
    created_folders: list[SharedPath] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            delete_owned_path(folder)


def checkpoint_root(spark: SparkSession) -> SharedPath:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadbay-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root)


def new_run_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a path in shared storage that is unique to this run."""
    folder = checkpoint_root(spark) / f"loadbay/{label}-{unique_name()}"
    if (created_folders := _temporary_folders.get()) is not None:
        register_owned_folder(folder)
        created_folders.append(folder)
    return folder


def writer_without_success_marker(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits ``_SUCCESS``, for output that is only visible once complete."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


def write_with_metrics(
    rows: DataFrame, folder: SharedPath, *partition_by: str, **aggregates: Column
) -> dict:
    """Write ``rows`` as Parquet and return the named aggregates, computed in the same pass."""
    observation = Observation()
    metrics = (value.alias(name) for name, value in aggregates.items())
    writer_without_success_marker(rows.observe(observation, *metrics)).parquet(
        str(folder), None, partition_by
    )
    return observation.get


def materialize(rows: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size stats.
    """
    folder = folder or new_run_folder(rows.sparkSession, "rows")
    writer_without_success_marker(rows).parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


def materialize_with_metric(
    rows: DataFrame, metric: Column, folder: SharedPath | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return a count or sum computed during the write."""
    folder = folder or new_run_folder(rows.sparkSession, "rows")
    metric_value = write_with_metrics(rows, folder, value=metric)["value"]
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(str(folder)),
        metric_value or 0,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
