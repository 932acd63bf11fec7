"""Table maintenance jobs: compaction, deduplication and upserts.

Readers see the previous version until a rewrite commits, and that version's files are retained.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadbay.functions.dates import DAY
from loadbay.functions.text import quoted
from loadbay.operators.conform import ColumnError
from loadbay.operators.joins import skew_safe_join
from loadbay.operators.versions import upsert_if_newer
from loadbay.session import (
    default_settings,
    get_file_listing_settings,
    get_shuffle_partitions,
)
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.sinks.versions import Partitioning
from loadbay.storage import SharedPath

DEFAULT_FILE_BYTES = 128 * 2**20

BY_LOAD_DATE = Partitioning(
    "load_date",
    "date",
    f"date_from_unix_date(int(floor(unix_seconds(date_created) / {DAY})))",
)


def compact_by_day(table: FolderTable, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
    """Partition a table by UTC load date and compact it into files of about ``file_bytes``.

    Later loads use the same partitioning. Each partition ends up with at most one file under half
    the target size, and partitions that already meet this condition are skipped. Large files
    compress better than small ones by an unknown factor, so a partition that is still fragmented
    after compaction is rewritten again.
    """
    state = table.state()
    if state.partitioning != BY_LOAD_DATE:
        dated = table.read().withColumn("load_date", F.expr(BY_LOAD_DATE.expression))
        if "load_date" in state.schema.names:
            raise ColumnError("the table has a column load_date of its own")
        row_counts = dict(dated.groupBy("load_date").count().collect())
        if not row_counts:
            return
        total_bytes = sum(folder.size() for folder in table.versions.folders(state))
        files_per_row = total_bytes / sum(row_counts.values()) / file_bytes
        file_counts = {
            day: max(1, int(count * files_per_row)) for day, count in row_counts.items()
        }
        _rewrite_day_partitions(table, file_counts, row_counts)
    while True:
        day_stats = _collect_day_stats(table.read_partitioned(), file_bytes)
        if not (fragmented := [day for day in day_stats if day.small_files > 1]):
            return
        file_counts = {
            day.load_date: max(1, min(day.file_count - 1, day.byte_count // file_bytes))
            for day in fragmented
        }
        _rewrite_day_partitions(
            table, file_counts, {day.load_date: day.row_count for day in fragmented}
        )


def _rewrite_day_partitions(
    table: FolderTable, files: dict[date, int], expected_counts: dict[date, int]
) -> None:
    """Rewrite the given date partitions, validating row counts before committing."""
    with table.rewrite() as rewrite:
        state, rows, unchanged_folders = table.state(), rewrite.rows, []
        if state.partitioning == BY_LOAD_DATE:
            partition_names = {
                f"load_date={day or '__HIVE_DEFAULT_PARTITION__'}" for day in files
            }
            folders = table.versions.partition_folders(state)
            rows = table.read(
                [folder for folder in folders if folder.name in partition_names]
            )
            unchanged_folders = [
                folder for folder in folders if folder.name not in partition_names
            ]
        dated = rows.withColumn("load_date", F.expr(BY_LOAD_DATE.expression))
        _write_days(dated, files, rewrite.folder)
        with default_settings(table.spark, get_file_listing_settings(table.spark)):
            written = table.spark.read.schema(dated.schema).parquet(str(rewrite.folder))
        actual_counts = dict(written.groupBy("load_date").count().collect())
        if (
            actual_counts != expected_counts
            or sum(actual_counts.values()) != rows.count()
        ):
            raise RuntimeError(
                f"row counts changed in the rewrite; {table.root} was kept"
            )
        rewrite.commit(partitioning=BY_LOAD_DATE, kept=tuple(unchanged_folders))


def _write_days(
    dated: DataFrame, files: Mapping[date, int], folder: SharedPath
) -> None:
    """Write each date partition as the planned number of files, each from a separate task."""
    first_file_ids, total_files = [], 0
    for count in files.values():
        first_file_ids.append(total_files)
        total_files += count
    plan = pa.table(
        {
            "load_date": list(files),
            "_first": first_file_ids,
            "_files": list(files.values()),
        }
    )
    plan = folder.spark.createDataFrame(plan)
    num_tasks = min(
        total_files, total_files - len(files) + get_shuffle_partitions(folder.spark)
    )
    task_id = F.expr(f"int((_first + pmod(xxhash64(id), _files)) % {num_tasks})")
    (
        # The plan has only one row per calendar day, so it is safe to broadcast.
        skew_safe_join(dated, F.broadcast(plan), ["load_date"])
        .repartitionById(num_tasks, task_id)
        .drop("_first", "_files")
        .write.partitionBy("load_date")
        .option("maxRecordsPerFile", 0)
        .parquet(str(folder))
    )


def _collect_day_stats(rows: DataFrame, file_bytes: int) -> list[Row]:
    file_stats = rows.groupBy(
        "load_date", "_metadata.file_path", "_metadata.file_size"
    ).count()
    day_stats = file_stats.groupBy("load_date").agg(
        F.count("*").alias("file_count"),
        F.sum("count").alias("row_count"),
        F.sum("file_size").alias("byte_count"),
        F.count_if(F.col("file_size") < math.ceil(file_bytes / 2)).alias("small_files"),
    )
    return day_stats.collect()


def deduplicate_table(
    table: FolderTable, key_columns: Sequence[str], audit_log: FolderTable
) -> int:
    """Deduplicate on ``key_columns``, keeping the lowest ``id``, and return the removed row count.

    Each removed id is written to ``audit_log`` with its surviving ``kept_id`` before the commit.
    """
    state = table.state()
    # Derive the key from the table state so that a retry does not duplicate audit log entries.
    load_key = IdempotencyKey(str(table.root), f"{state.version}-{state.load_count}")
    with table.rewrite() as rewrite:
        rows = rewrite.rows
        other_columns = [
            name for name in rows.columns if name not in ("id", *key_columns)
        ]
        deduplicated = rows.groupBy(*map(quoted, key_columns)).agg(
            F.min("id").alias("id"),
            *(F.min_by(quoted(name), "id").alias(name) for name in other_columns),
        )
        retained = rewrite.write(deduplicated.select(*map(quoted, rows.columns)))
        retained_ids = retained.select(
            *map(quoted, key_columns), F.col("id").alias("kept_id")
        )
        duplicates = (
            skew_safe_join(rows, retained_ids, key_columns)
            .filter("id != kept_id")
            .select("id", "kept_id")
        )
        is_retry = audit_log.has_load(load_key)
        removed_count = audit_log.append(duplicates, load_key)
        if removed_count or is_retry:
            rewrite.commit()
    return removed_count


def upsert(table: FolderTable, incoming: DataFrame, key: str, version: str) -> None:
    """Upsert rows using ``upsert_if_newer``. Both the rows and the table are unique on ``key``."""
    existing = incoming.limit(0) if table.schema is None else table.read()
    table.replace(upsert_if_newer(existing, incoming, key, version))
