"""Parquet tables with atomic commits.

Spark's built-in append can leave partial data, and its overwrite deletes before it writes. Here,
each change is written to a hidden staging folder and then renamed into place::

    <table>/v00000002/00000007/[<partition>=<value>/]part-*.parquet

An append adds a load to the latest version. A replacement creates a new version, which may reuse
partition folders from older ones. A table supports one writer at a time and, like Spark
checkpoints, requires a file system with atomic folder renames.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.operators.conform import ColumnError, align_columns
from loadbay.session import default_settings, get_file_listing_settings
from loadbay.sinks.target import IdempotencyKey
from loadbay.sinks.versions import Partitioning, TableState, VersionStore
from loadbay.storage import SharedPath, scratch_folder, write_with_metrics

# Each load adds a folder that every read has to list. This is one day of five-minute batches.
MAX_LOADS = 288

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table first, so this write was not committed."""


@dataclass(frozen=True)
class Rewrite:
    """A table's current ``rows`` and a staging ``folder`` whose files replace them on ``commit``.

    ``write`` writes to the folder using the table's partitioning and reads the result back.
    """

    rows: DataFrame
    folder: SharedPath
    write: Callable[[DataFrame], DataFrame]
    commit: Callable[..., None]


class FolderTable:
    """A table stored in a folder. Its schema is set when it is provisioned or first loaded."""

    def __init__(self, root: SharedPath):
        self.root = root
        self.spark = root.spark
        self.versions = VersionStore(root)

    def state(self) -> TableState:
        """Read the current state from the latest load's metadata file, without caching."""
        return self.versions.state()

    @property
    def schema(self) -> StructType | None:
        """The table schema, or None if the table does not exist."""
        return self.state().schema

    def has_load(self, load_key: IdempotencyKey) -> bool:
        """Return whether ``load_key`` identifies its writer's latest commit to the table."""
        return load_key in self.state().load_keys

    def provision(
        self, schema: StructType, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        state = self.state()
        if state.schema is None:
            with self._change(state, version=0, load=0) as (_, commit):
                commit(schema=schema, partitioning=partitioning)

    def read(self, folders: Sequence[SharedPath] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only of ``folders``. Later loads are not visible."""
        return self._read(self.state(), folders)

    def read_partitioned(self) -> DataFrame:
        """Read the table with its partition column, so that filters can prune partitions."""
        state = self.state()
        reader = self.spark.read.options(
            **self.versions.read_options(state.partitioning)
        )
        with default_settings(self.spark, get_file_listing_settings(self.spark)):
            folders = map(str, self.versions.folders(state))
            return reader.schema(state.schema_with(state.partitioning)).parquet(
                *folders
            )

    def read_newest_load(self) -> DataFrame:
        state = self.state()
        return self._read(state, [self.versions.load_folder(state)])

    def append(
        self,
        rows: DataFrame,
        load_key: IdempotencyKey | None = None,
        *,
        widen: bool = False,
    ) -> int:
        """Append rows, matching columns by name, and return the number written.

        The load is skipped if ``load_key`` is already committed. New columns are rejected unless
        ``widen`` enables schema evolution.
        """
        return self._append(self.state(), rows, load_key, widen)

    def replace(
        self,
        rows: DataFrame,
        load_key: IdempotencyKey | None = None,
        partitioning: Partitioning | None = None,
        kept: Sequence[SharedPath] = (),
    ) -> None:
        """Overwrite all but the ``kept`` folders with ``rows``, which may read from this table."""
        state = self.state()
        partitioning = partitioning or state.partitioning
        if load_key not in state.load_keys:
            with self._change(state, state.version + 1, load=1) as (folder, commit):
                row_count, max_id = _write(rows, folder, partitioning)
                layout = {"partitioning": partitioning, "kept": tuple(kept)}
                commit(max_id, load_key, schema=rows.schema, **layout)
                log.info(
                    "wrote %d rows as the next version of %s", row_count, self.root
                )

    @contextmanager
    def rewrite(self) -> Iterator[Rewrite]:
        """Like ``replace``, but let the caller lay out or validate the files before committing."""
        state = self.state()
        with self._change(state, state.version + 1, load=1) as (folder, commit):

            def write(rows: DataFrame) -> DataFrame:
                _write(rows, folder, state.partitioning)
                return self._read(state, [folder])

            yield Rewrite(self._read(state), folder, write, commit)

    def consolidate(
        self, transform: Callable[[DataFrame], DataFrame], max_loads: int = MAX_LOADS
    ) -> None:
        """Compact the table into a single load once it reaches ``max_loads`` loads.

        ``transform`` sorts or aggregates the rows. Intended for tables that every batch of a job
        both appends to and reads.
        """
        if self.state().load_count >= max_loads:
            self.replace(transform(self.read()))
            self.versions.expire()

    def _read(
        self, state: TableState, folders: Sequence[SharedPath] | None = None
    ) -> DataFrame:
        paths = map(str, self.versions.folders(state) if folders is None else folders)
        settings = get_file_listing_settings(self.spark) if state.partitioning else {}
        with default_settings(self.spark, settings):
            return self.spark.read.schema(state.schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def _append(
        self,
        state: TableState,
        rows: DataFrame,
        load_key: IdempotencyKey | None,
        widen: bool,
    ) -> int:
        if load_key in state.load_keys:
            return 0
        base_schema = state.schema or rows.schema
        new_fields = [
            field
            for field in rows.schema
            if widen and field.name not in base_schema.names
        ]
        schema = StructType([*base_schema, *new_fields])
        with self._change(state, state.version, state.load_count + 1) as (
            folder,
            commit,
        ):
            row_count, max_id = _write(
                align_columns(rows, schema), folder, state.partitioning
            )
            if row_count:
                commit(max_id, load_key, schema=schema)
                log.info("appended %d rows to %s", row_count, self.root)
            elif schema != state.schema:
                commit(schema=schema)
        return row_count

    @contextmanager
    def _change(
        self, base_state: TableState, version: int, load: int
    ) -> Iterator[tuple[SharedPath, Callable[..., None]]]:
        """Yield a staging folder for a load's files and a function that commits them."""

        def commit(
            max_id: int = 0, key: IdempotencyKey | None = None, **changes
        ) -> None:
            new_state = replace(base_state.after(version, load, max_id, key), **changes)
            new_state = replace(new_state, schema=new_state.schema.toNullable())
            if self.state() != base_state:
                raise ConcurrentWriteError(str(self.root))
            self.versions.publish(staging_folder, new_state)
            self._changed(new_state)

        with scratch_folder(self.root) as staging_root:
            staging_folder = staging_root / VersionStore.load_name(load)
            yield staging_folder, commit

    def _changed(self, state: TableState) -> None:
        """Post-commit hook for subclasses that keep external state in sync with the table."""


def _write(
    rows: DataFrame, folder: SharedPath, partitioning: Partitioning | None
) -> tuple[int, int]:
    """Write rows and return the row count and the maximum ``id`` (0 if there is none)."""
    id_col = F.col("id") if ("id", "bigint") in rows.dtypes else F.lit(0)
    partition_cols = (
        {partitioning.name: F.expr(partitioning.expression)} if partitioning else {}
    )
    if partitioning and partitioning.name in rows.columns:
        raise ColumnError(
            f"the table is partitioned by {partitioning.name}, and fills that itself"
        )
    metric_exprs = {"count": F.count("*"), "highest_id": F.max(id_col)}
    metrics = write_with_metrics(
        rows.withColumns(partition_cols), folder, *partition_cols, **metric_exprs
    )
    return metrics["count"], metrics["highest_id"] or 0
