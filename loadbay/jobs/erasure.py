"""Propagate erasure requests from a topic to the tables that store the same contacts."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.contacts import strict_email_key
from loadbay.functions.text import ColumnOrName
from loadbay.jobs.publish import CONSTANT_KEY
from loadbay.operators.joins import (
    skew_safe_join,
    union_by_name,
    materialize_with_join_hint,
)
from loadbay.operators.ordering import (
    min_after,
    sequential_ordering,
    with_running_aggregates,
)
from loadbay.operators.records import filter_valid, decode_messages
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import SharedPath, materialize

_SENDER_KEY_COLUMNS = ("topic", "partition_id", "msg_key")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContactStore:
    """A contact table, its ``email`` column, and the columns identifying a row in the audit log."""

    table: FolderTable
    row_id: str = "id"
    email: ColumnOrName = "email"
    line_no: str | None = None

    @classmethod
    def of_lines(cls, table: FolderTable) -> "ContactStore":
        """Create a store for staged lines, where the email is the fourth field."""
        return cls(table, "file_id", F.get(F.split("line_text", ";", 5), 3), "line_no")


def get_erasure_requests(messages: DataFrame) -> DataFrame:
    """Return each ``email_key`` to erase with its earliest ``requested_at`` timestamp.

    A tombstone (a message with a sender key and a null value) requests erasure of every email
    previously sent to that partition under the same key. Tombstones are matched to messages by
    offset order rather than by joining the two directly.
    """
    keyed = messages.filter(F.col("msg_key") != F.lit(CONSTANT_KEY.encode()))
    tombstones = (
        keyed.filter("msg_value IS NULL")
        .select(*_SENDER_KEY_COLUMNS, "msg_offset", "msg_ts")
        .distinct()
    )
    tombstones = materialize(tombstones)
    requester_messages = skew_safe_join(
        keyed,
        materialize_with_join_hint(tombstones.select(*_SENDER_KEY_COLUMNS).distinct()),
        _SENDER_KEY_COLUMNS,
    )
    first_offsets = materialize(
        filter_valid(decode_messages(requester_messages))
        .groupBy(*_SENDER_KEY_COLUMNS, strict_email_key("email").alias("email_key"))
        .agg(F.min("msg_offset").alias("msg_offset"))
    )
    ordering = sequential_ordering(_SENDER_KEY_COLUMNS, "msg_offset")
    with_request_time = with_running_aggregates(
        union_by_name(first_offsets, tombstones),
        ordering,
        requested_at=min_after("msg_ts"),
    )
    requests_by_email = with_request_time.dropna(
        subset=["email_key", "requested_at"]
    ).groupBy("email_key")
    return materialize_with_join_hint(
        requests_by_email.agg(F.min("requested_at").alias("requested_at"))
    )


def apply_erasures(
    store: ContactStore, erasures: DataFrame, audit_log: FolderTable
) -> list[SharedPath]:
    """Delete rows with a requested email, recording each in ``audit_log`` without its contact data.

    The rewrite commits only if the retained and erased row counts reconcile. Earlier table versions
    written by this run are then deleted. Any other superseded versions are returned, and still
    contain the erased rows until the caller deletes them.
    """
    table, state = store.table, store.table.state()
    # Derive the key from the table state so that a retry does not duplicate audit log entries.
    load_key = IdempotencyKey(str(table.root), f"{state.version}-{state.load_count}")
    with table.rewrite() as rewrite:
        rows = rewrite.rows.withColumn("_email", strict_email_key(store.email))
        requests = erasures.selectExpr(
            "email_key AS _email", "requested_at AS _requested_at"
        )
        erased = materialize(
            skew_safe_join(rows, requests, ["_email"]).select(*_entry(store))
        )
        audit_log.provision(erased.schema)
        if erased_count := erased.count():
            retained = rewrite.write(
                skew_safe_join(rows, requests, ["_email"], "left_anti").drop("_email")
            )
            if retained.count() + erased_count != rewrite.rows.count():
                raise RuntimeError(
                    f"rows went missing in the rewrite; {table.root} was kept"
                )
            audit_log.append(erased, load_key)
            rewrite.commit()
            log.info("erased %d rows from %s", erased_count, table.root)
    table.versions.expire(keep=1)
    return table.versions.superseded(keep=1)


def _entry(store: ContactStore) -> tuple[Column, ...]:
    return (
        F.lit(store.table.root.name).alias("table_name"),
        F.col(store.row_id).cast("bigint").alias("row_id"),
        (F.col(store.line_no) if store.line_no else F.lit(0))
        .cast("bigint")
        .alias("line_no"),
        F.col("_requested_at").alias("requested_at"),
    )
