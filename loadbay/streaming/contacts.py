"""Streaming jobs that maintain contact tables from the contact topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.contacts import email_key
from loadbay.functions.text import digest
from loadbay.operators.employees import select_current_columns
from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.operators.ordering import latest_per_key
from loadbay.operators.records import filter_valid, decode_messages
from loadbay.schemas import CONTACT_FIELDS, POSITION_COLUMNS
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.merging import MergingTable
from loadbay.sinks.target import IdempotencyKey, Target
from loadbay.storage import cached
from loadbay.streaming.redeliveries import once_per_message
from loadbay.streaming.resends import DigestStore
from loadbay.streaming.runner import StreamRunner


def load_distinct_contacts(
    messages: DataFrame, target: Target, runner: StreamRunner
) -> StreamingQuery:
    """Append valid records, deduplicating by content even when resent at new offsets."""
    valid_df = filter_valid(decode_messages(messages))
    records_df = valid_df.select(digest("msg_value").alias("digest"), *CONTACT_FIELDS)
    digest_store = DigestStore(runner.state, records_df.schema)
    target.provision(records_df.drop("digest").schema)

    def load_batch(batch_df: DataFrame, load_key: IdempotencyKey) -> None:
        if digest_store.has_load(load_key):
            return
        with cached(digest_store.unseen(batch_df)) as new_df:
            target.load(new_df.drop("digest"), load_key)
            digest_store.add(new_df, load_key)

    return runner.start(records_df, load_batch)


def latest_contacts_table(table: FolderTable) -> MergingTable:
    """Return a table of the latest row per ``email_key``, by timestamp, partition and offset."""

    def merge_contacts(df: DataFrame) -> DataFrame:
        order_by = ["last_seen", "partition_id", "msg_offset"]
        latest_df = latest_per_key(
            df, ["email_key"], order_by, F.min("first_seen").alias("earliest")
        )
        return latest_df.withColumn("first_seen", F.col("earliest")).drop("earliest")

    return MergingTable(table, merge_contacts, "email_key")


def upsert_contacts(
    messages: DataFrame, table: FolderTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert into ``latest_contacts_table``. Late or duplicate messages never revert newer data."""
    contacts_df = filter_valid(decode_messages(messages)).select(
        email_key("email").alias("email_key"),
        "name",
        "address",
        "phone",
        F.col("msg_ts").alias("first_seen"),
        F.col("msg_ts").alias("last_seen"),
        "partition_id",
        "msg_offset",
    )
    table.provision(contacts_df.schema)
    return runner.start(
        contacts_df.dropna(subset="email_key"), latest_contacts_table(table).merge
    )


def match_employees(
    messages: DataFrame,
    employee_records: DataFrame,
    table: FolderTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Left join valid messages to current employees by email and append the result.

    Employees are read at job startup and aggregated to one row per email, so a shared mailbox
    causes no join fan-out. Each output row has the lowest matching employee ID and the match count.
    """
    employees_df = select_current_columns(employee_records, "email", "job_id")
    lookup_df = materialize_with_join_hint(
        employees_df.groupBy(email_key("email").alias("email_key"))
        .agg(
            F.count("*").alias("match_count"),
            F.min("employee_id").alias("employee_id"),
            F.min_by("job_id", "employee_id").alias("job_id"),
        )
        .dropna(subset="email_key")
    )

    def join_employees(df: DataFrame) -> DataFrame:
        joined_df = skew_safe_join(df, lookup_df, ["email_key"], "left")
        return joined_df.fillna({"match_count": 0}).drop("email_key")

    def append_batch(batch_df: DataFrame, load_key: IdempotencyKey) -> None:
        table.append(join_employees(batch_df), load_key)

    senders_df = filter_valid(decode_messages(messages)).select(
        *POSITION_COLUMNS, "msg_ts", email_key("email").alias("email_key")
    )
    table.provision(join_employees(senders_df).schema)
    return runner.start(senders_df, once_per_message(append_batch, runner.state))
