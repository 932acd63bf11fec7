"""Deduplicate records that are resent at a new offset, with no time limit.

Digests from recent loads are append-only. Once enough loads accumulate, their digests are merged
into a hash-bucketed history table. A batch reads only the buckets that its own digests hash to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.sinks.folder import MAX_LOADS, FolderTable
from loadbay.sinks.merging import MergingTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import SharedPath, materialize_with_metric

# Digests are 16 bytes each. Their stored matches, also broadcast, are at most twice as many.
MAX_BROADCAST_DIGESTS = 2_000_000


class DigestStore:
    """Stores the ``digest`` of every record a stream has loaded, under its ``state`` directory."""

    def __init__(
        self, state: SharedPath, schema: StructType, max_loads: int = MAX_LOADS
    ):
        self.recent = FolderTable(state / "seen_digests")
        history_table = FolderTable(state / "older_digests")
        self.history = MergingTable(history_table, DataFrame.distinct, "digest")
        self.max_loads = max_loads
        self.recent.provision(StructType([schema["digest"]]))

    def has_load(self, load_key: IdempotencyKey) -> bool:
        return self.recent.has_load(load_key)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return one row from the batch for each digest that is not yet stored.

        Duplicates are reduced map-side. Stored digests are scanned without a shuffle, unless
        the batch has too many digests to broadcast.
        """
        deduped_df, digest_count = materialize_with_metric(
            batch_df.dropDuplicates(["digest"]), F.count("*")
        )
        join_hint = "broadcast" if digest_count <= MAX_BROADCAST_DIGESTS else "merge"
        digests_df = deduped_df.select("digest")
        seen_df = self.candidates(digests_df).join(
            digests_df.hint(join_hint), "digest", "left_semi"
        )
        return deduped_df.join(seen_df.hint(join_hint), "digest", "left_anti")

    def candidates(self, digests_df: DataFrame) -> DataFrame:
        """Read all recent digests and the history buckets that could contain the given digests."""
        if self.history.table.schema is None:
            return self.recent.read()
        return self.recent.read().union(self.history.read_buckets_of(digests_df))

    def add(self, rows: DataFrame, load_key: IdempotencyKey) -> None:
        """Append digests. To survive failures, clear recent ones only after the history merge."""
        self.recent.append(rows.select("digest"), load_key)
        if self.recent.state().load_count >= self.max_loads:
            recent_df = self.recent.read()
            self.history.merge(recent_df)
            self.recent.replace(recent_df.limit(0))
            self.recent.versions.expire()
