"""Incrementally load a topic into a table in scheduled batch runs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.jobs.progress import ProgressTable
from loadbay.operators.conform import ColumnError, align_columns
from loadbay.operators.offsets import (
    DEFAULT_BATCH_SIZE,
    get_batch_ranges,
    filter_before_first_reject,
    find_first_rejects,
    progress_from_offsets,
    get_rejects_and_bounds,
    get_offset_ranges_by_time,
)
from loadbay.operators.records import (
    CONTACT_FORMAT,
    RecordFormat,
    filter_valid,
    decode_messages,
    has_line_break,
    parse_lines,
    quarantine_rows,
    require_valid,
)
from loadbay.operators.repairs import repair_messages
from loadbay.schemas import MESSAGE_SCHEMA, POSITION_COLUMNS, PROGRESS_SCHEMA
from loadbay.session import create_empty_df
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey, Target
from loadbay.sources.staging import StagingArea
from loadbay.sources.topics import Topic
from loadbay.storage import SharedPath, materialize, temporary_results, unique_name
from loadbay.streaming.runner import StreamRunner

OnError = Literal["quarantine", "stop", "fail"]

# Lineage columns that identify a loaded row's source message in the topic.
ORIGIN_COLUMNS = ("partition_id", "msg_offset")


@dataclass(frozen=True)
class MessageLoader:
    """Loads valid messages and quarantines the rest. The input must already be deduplicated.

    Each row has the source partition and offset, any ``kept`` message columns, and the record
    fields. With ``skips_stored``, messages whose partition and offset are already in the table are
    skipped. Passing a known ``min_offset`` avoids an extra scan to compute it.
    """

    target: Target
    quarantine: FolderTable
    record_format: RecordFormat = CONTACT_FORMAT
    kept: tuple[str, ...] = ()
    skips_stored: bool = False

    def provision(self) -> None:
        """Create the target and quarantine tables if missing, so they exist before data arrives."""
        empty_df = create_empty_df(self.quarantine.spark, MESSAGE_SCHEMA)
        decoded = decode_messages(empty_df, self.record_format)
        self.target.provision(self.records(decoded).schema)
        self.quarantine.provision(quarantine_rows(decoded).schema)

    def __call__(
        self, messages: DataFrame, load_key: IdempotencyKey | None = None
    ) -> int:
        decoded = decode_messages(messages, self.record_format)
        self.set_aside(quarantine_rows(decoded), load_key)
        return self.store(self.records(filter_valid(decoded)), load_key)

    def records(self, decoded: DataFrame) -> DataFrame:
        """Select the target table's columns from decoded messages."""
        return decoded.select(*ORIGIN_COLUMNS, *self.kept, *self.record_format.fields)

    def store(
        self,
        records: DataFrame,
        load_key: IdempotencyKey | None = None,
        min_offset: int | None = None,
    ) -> int:
        """Load ``records``, dropping any origin columns that are not in the target schema."""
        schema = self.target.schema or records.schema
        missing_columns = [name for name in ORIGIN_COLUMNS if name not in schema.names]
        if self.skips_stored and not missing_columns:
            records = _exclude_already_loaded(records, self.target, min_offset)
        return self.target.load(records.drop(*missing_columns), load_key)

    def set_aside(
        self,
        rejects: DataFrame,
        load_key: IdempotencyKey | None = None,
        min_offset: int | None = None,
    ) -> None:
        new_rejects = (
            _exclude_already_loaded(rejects, self.quarantine, min_offset)
            if self.skips_stored
            else rejects
        )
        self.quarantine.append(new_rejects, load_key)


class ScheduledConsumer:
    """Consumes the next batch of a topic on each run, with exactly-once semantics.

    A run records its offset ranges in a write-ahead log, writes the rows under the batch's
    idempotency key, and then commits its offsets. If a run finds an uncommitted batch, it completes
    that batch first, and the tables skip writes already made under its key.

    ``on_error`` controls how a malformed message is handled: 'quarantine' quarantines it and
    continues, 'stop' halts its partition just before it and records it in ``blocked``, and 'fail'
    fails the run. With a ``staging`` area, records pass through text files, so a line break is also
    an error.

    Between runs, ``streaming.loads.follow_topic`` can resume from the same committed offsets.
    """

    def __init__(
        self,
        topic: Topic,
        loader: MessageLoader,
        state: SharedPath,
        on_error: OnError = "quarantine",
        staging: StagingArea | None = None,
    ):
        self.topic = topic
        self.loader = loader
        self.on_error = on_error
        self.staging = staging
        self.state = state
        self.batches = FolderTable(state / "batches")
        self.blocked = FolderTable(state / "blocked")
        self.progress = ProgressTable(state)
        self.progress.provision(StructType.fromDDL(PROGRESS_SCHEMA))
        self.loader.provision()

    def start_from(self, progress: DataFrame) -> None:
        """Set a new consumer's starting offsets. Does nothing if it already has saved progress."""
        self.progress.start_from(progress.filter(F.col("topic") == self.topic.name))

    def seek(self, offsets: int | Mapping[int, int] | DataFrame) -> None:
        """Resume after ``offsets``: one for all existing partitions, or one per listed partition.

        Offsets may be lower than the committed ones. Messages already loaded are not written again.
        """
        self.finish_open_batch()
        self._require_resting_stream()
        if isinstance(offsets, int):
            offsets = self.topic.ends().withColumn(
                "last_offset", F.lit(offsets).cast("bigint")
            )
        elif isinstance(offsets, Mapping):
            offsets = progress_from_offsets(self.state.spark, self.topic.name, offsets)
        self.progress.seek(offsets.filter(F.col("topic") == self.topic.name))

    @property
    def stream_state(self) -> SharedPath:
        """The checkpoint location of the consumer's stream. A ``seek`` starts a new checkpoint."""
        return self.state / f"stream-{self.progress.last_seek() or 'first'}"

    def take_from_stream(self, messages: DataFrame, load_key: IdempotencyKey) -> None:
        """Load a micro-batch of deduplicated messages and commit their offsets."""
        self._current_loader()(messages, load_key)
        offsets = messages.withColumnRenamed("msg_offset", "last_offset")
        self.progress.advance(offsets, load_key, by_stream=True)

    def run(self, cap: int | None = DEFAULT_BATCH_SIZE) -> int:
        """Load up to ``cap`` messages per partition (all if None). Return the loaded row count."""
        with temporary_results():
            loaded_count = self.finish_open_batch()
            rejects = self.open_batch(cap)
            return loaded_count + self.finish_open_batch(rejects)

    def open_batch(self, cap: int | None) -> DataFrame | None:
        """Record the next batch's offset ranges. No batch is opened if no messages are pending.

        In quarantine mode without a cap, the same scan finds and returns the rows to quarantine.
        """
        if self._open_batch_key() is not None:
            raise RuntimeError("the previous batch is not finished")
        self._require_resting_stream()
        pending = self.topic.read(self.progress.read())
        rejects = None
        if self.on_error == "stop":
            self.blocked.replace(find_first_rejects(self._decode(pending)))
            pending = filter_before_first_reject(pending, self.blocked.read())
        elif self.on_error == "quarantine" and cap is None:
            pending = materialize(get_rejects_and_bounds(self._decode(pending)))
            rejects = quarantine_rows(pending)
        self.batches.consolidate(lambda ranges: ranges.orderBy("last_offset"))
        self.batches.append(
            get_batch_ranges(pending, cap),
            IdempotencyKey(str(self.state), unique_name()),
        )
        return rejects

    def store_batch(self, rejects: DataFrame | None = None) -> int:
        """Write the open batch idempotently, reusing precomputed ``rejects`` if provided."""
        load_key = self._open_batch_key()
        loader = self._current_loader()
        if load_key is None or loader.target.has_load(load_key):
            return 0
        ranges = self.batches.read_newest_load()
        min_offset = (
            ranges.agg(F.min("first_offset")).first()[0]
            if loader.skips_stored
            else None
        )
        decoded = self._decode(self.topic.read_ranges(ranges))
        if self.on_error == "quarantine":
            if rejects is None:
                rejects = quarantine_rows(decoded).distinct()
            loader.set_aside(rejects, load_key, min_offset)
            valid = filter_valid(decoded)
        else:
            valid = require_valid(decoded, *POSITION_COLUMNS)
        records = loader.records(valid).distinct()
        if self.staging is not None:
            records = self._through_staging(records, load_key.batch)
        return loader.store(records, load_key, min_offset)

    def close_batch(self) -> None:
        """Clear the open batch's staged lines and commit its offsets."""
        load_key = self._open_batch_key()
        if load_key is None:
            return
        if self.staging is not None:
            self.staging.clear(load_key.batch)
        self.progress.advance(self.batches.read_newest_load(), load_key)

    def finish_open_batch(self, rejects: DataFrame | None = None) -> int:
        loaded_count = self.store_batch(rejects)
        self.close_batch()
        return loaded_count

    def _current_loader(self) -> MessageLoader:
        return (
            replace(self.loader, skips_stored=True)
            if self.progress.last_seek()
            else self.loader
        )

    def _require_resting_stream(self) -> None:
        if StreamRunner(self.stream_state).has_open_batch():
            raise BlockingIOError(
                "the consumer's stream is in a batch; let it finish that first"
            )

    def _open_batch_key(self) -> IdempotencyKey | None:
        keys = self.batches.state().load_keys
        return keys[-1] if keys and not self.progress.has_load(keys[-1]) else None

    def _decode(self, messages: DataFrame) -> DataFrame:
        decoded = decode_messages(messages, self.loader.record_format)
        if self.staging is None:
            return decoded
        line_break_reason = F.when(has_line_break("line_text"), "line_break")
        return decoded.withColumn("reason", F.coalesce("reason", line_break_reason))

    def _through_staging(self, records: DataFrame, batch_name: str) -> DataFrame:
        line_format = replace(self.loader.record_format, fields=tuple(records.columns))
        self.staging.add(
            records.select(line_format.line().alias("line_text")), batch_name
        )
        staged = require_valid(
            parse_lines(self.staging.read(batch_name), line_format), "source_file"
        )
        return align_columns(staged.select(*records.columns), records.schema)


def replay_time_range(
    topic: Topic, loader: MessageLoader, start: datetime, end: datetime
) -> int:
    """Load a topic's messages between two timestamps, regardless of any committed offsets.

    Messages already in the target or quarantine table are skipped, so replays are idempotent and
    may overlap.
    """
    decoded = decode_messages(
        topic.read_ranges(get_offset_ranges_by_time(topic.read(), start, end)),
        loader.record_format,
    )
    loader.quarantine.append(
        _exclude_already_loaded(quarantine_rows(decoded).distinct(), loader.quarantine)
    )
    records = loader.records(filter_valid(decoded)).distinct()
    return loader.target.load(_exclude_already_loaded(records, loader.target))


def load_repaired(loader: MessageLoader) -> int:
    """Load quarantined contacts that can be repaired and are not already in the target.

    The quarantine table is left unchanged as a record of the original messages.
    """
    records = loader.records(repair_messages(loader.quarantine.read()))
    return loader.target.load(_exclude_already_loaded(records, loader.target))


def _exclude_already_loaded(
    rows: DataFrame, table: Target | FolderTable, min_offset: int | None = None
) -> DataFrame:
    schema = table.schema
    if schema is None:
        return rows
    if not set(ORIGIN_COLUMNS) <= set(schema.names):
        raise ColumnError(
            f"only a table with the columns {ORIGIN_COLUMNS} can tell which messages it has"
        )
    if min_offset is None:
        min_offset = rows.agg(F.min("msg_offset")).first()[0]
    existing = table.read().filter(F.col("msg_offset") >= min_offset)
    return rows.join(existing, list(ORIGIN_COLUMNS), "left_anti")
