"""Track a consumer's committed offsets, shared by its scheduled runs and its stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import union_by_name
from loadbay.operators.offsets import NO_OFFSET, get_committed_offsets
from loadbay.schemas import PARTITION_KEY_COLUMNS
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import SharedPath, unique_name

_USER = "user"


class ProgressTable(FolderTable):
    """Stores each partition's highest consumed offset as ``last_offset`` under a ``state`` folder.

    A stream can receive lower offsets late. When it advances a partition, ``stream_start`` records
    the offset it started from so that late messages are not skipped after a restart.
    """

    def __init__(self, state: SharedPath):
        super().__init__(state / "progress")

    def start_from(self, progress: DataFrame) -> None:
        """Set a new consumer's starting offsets. Does nothing if it already has saved progress."""
        if self.state().load_count == 0:
            self.replace(get_committed_offsets(progress))

    def seek(self, progress: DataFrame) -> None:
        """Overwrite the committed offsets of the given partitions, even with lower values."""
        key = IdempotencyKey(_USER, unique_name()) if self.state().load_count else None
        self._update(
            progress, key, "nvl(given, last_offset)", "nvl2(given, NULL, stream_start)"
        )

    def last_seek(self) -> str | None:
        """Return the ID of the latest seek, if any. Messages may be redelivered after a seek."""
        return dict(self.state().load_keys).get(_USER)

    def advance(
        self, offsets: DataFrame, key: IdempotencyKey, *, by_stream: bool = False
    ) -> None:
        start_expr = (
            f"coalesce(stream_start, last_offset, {NO_OFFSET})" if by_stream else "NULL"
        )
        offset_expr = "greatest(last_offset, given)"
        self._update(
            offsets, key, offset_expr, f"nvl2(given, {start_expr}, stream_start)"
        )

    def stream_starts(self) -> DataFrame:
        """Return the offset in each partition after which a stream should start reading."""
        return self._rows().selectExpr(
            *PARTITION_KEY_COLUMNS, "nvl(stream_start, last_offset) AS last_offset"
        )

    def _rows(self) -> DataFrame:
        rows = self.read()
        null_offset = F.lit(None).cast("bigint")
        return (
            rows
            if "stream_start" in rows.columns
            else rows.withColumn("stream_start", null_offset)
        )

    def _update(
        self,
        offsets: DataFrame,
        key: IdempotencyKey | None,
        offset_expr: str,
        start_expr: str,
    ) -> None:
        combined = union_by_name(
            self._rows(),
            offsets.selectExpr(*PARTITION_KEY_COLUMNS, "last_offset AS given"),
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("last_offset", "stream_start", "given")
        )
        update_exprs = f"{offset_expr} AS last_offset", f"{start_expr} AS stream_start"
        self.replace(
            combined.groupBy(*PARTITION_KEY_COLUMNS)
            .agg(*max_exprs)
            .selectExpr(*PARTITION_KEY_COLUMNS, *update_exprs),
            key,
        )
        self.versions.expire()
