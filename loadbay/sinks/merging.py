"""Tables updated by incremental merges, such as running totals or the latest value per key."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import materialize_with_join_hint
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sinks.versions import Partitioning, TableState
from loadbay.storage import SharedPath, cached, temporary_results

BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 4096

_BUCKET_COLUMN_PREFIX = "_bucket_of_"


@dataclass(frozen=True)
class MergingTable:
    """A table that stores the result of applying ``combine`` to all rows merged so far.

    ``combine`` must preserve the schema, give the same result on partially combined input, and only
    combine rows with the same value of the SQL expression ``key``. The table is hash-bucketed on
    that value, and a merge rewrites the buckets affected by its batch.
    """

    table: FolderTable
    combine: Callable[[DataFrame], DataFrame]
    key: str

    def merge(self, rows: DataFrame, load_key: IdempotencyKey | None = None) -> None:
        """Merge a batch, skipping it if ``load_key`` is already committed."""
        self.table.provision(rows.schema)
        state = self.table.state()
        if load_key in state.load_keys:
            return
        bucket_col, _, bucket_expr = partitioning = self._buckets(state)
        folders = self.table.versions.partition_folders(state)
        with ExitStack() as stack:
            if partitioning == state.partitioning and len(folders) > 1:
                stack.enter_context(temporary_results())
                rows = stack.enter_context(cached(self.combine(rows)))
                affected, unaffected = _split_affected_folders(
                    folders, partitioning, rows
                )
                merged_df = self._combine_affected(rows, self.table.read(affected))
            else:
                merged_df, unaffected = (
                    self.combine(rows.unionByName(self.table.read())),
                    [],
                )
            bucketed_df = (
                merged_df.withColumn(bucket_col, F.expr(bucket_expr))
                .hint("rebalance", bucket_col)
                .drop(bucket_col)
            )
            self.table.replace(bucketed_df, load_key, partitioning, unaffected)
        self.table.versions.expire()

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``rows`` hash to."""
        state = self.table.state()
        folders = self.table.versions.partition_folders(state)
        if len(folders) <= 1 or not state.partitioning.name.startswith(
            _BUCKET_COLUMN_PREFIX
        ):
            return self.table.read()
        return self.table.read(
            _split_affected_folders(folders, state.partitioning, rows)[0]
        )

    def _combine_affected(self, rows: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Combine the batch with matching rows. Unmatched rows skip the shuffles in ``combine``."""
        key_hash = F.expr(f"xxhash64({self.key})")
        keys_df = materialize_with_join_hint(
            rows.select(key_hash.alias("_key_hash")).distinct()
        )
        matched_df, unmatched_df = (
            existing_df.join(keys_df, key_hash == keys_df["_key_hash"], how)
            for how in ("semi", "anti")
        )
        return self.combine(rows.unionByName(matched_df)).unionByName(unmatched_df)

    def _buckets(self, state: TableState) -> Partitioning:
        """Return the bucket partitioning for the table's current size.

        The bucket count doubles whenever buckets outgrow ``BUCKET_BYTES``, forcing a full rewrite.
        """
        total_bytes = sum(
            folder.size() for folder in self.table.versions.folders(state)
        )
        num_buckets = min(1 << (total_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
        if state.partitioning and state.partitioning.name.startswith(
            _BUCKET_COLUMN_PREFIX
        ):
            num_buckets = max(
                num_buckets,
                int(state.partitioning.name.removeprefix(_BUCKET_COLUMN_PREFIX)),
            )
        return Partitioning(
            f"{_BUCKET_COLUMN_PREFIX}{num_buckets}",
            "long",
            f"pmod(xxhash64({self.key}), {num_buckets})",
        )


def _split_affected_folders(
    folders: list[SharedPath], partitioning: Partitioning, rows: DataFrame
) -> tuple[list[SharedPath], list[SharedPath]]:
    """Split bucket folders into those affected by ``rows`` and those unaffected."""
    bucket_ids = rows.selectExpr(partitioning.expression).distinct().collect()
    affected_names = {f"{partitioning.name}={bucket_id}" for (bucket_id,) in bucket_ids}
    affected = [folder for folder in folders if folder.name in affected_names]
    return affected, [folder for folder in folders if folder.name not in affected_names]
