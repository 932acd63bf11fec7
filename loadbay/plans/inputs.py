"""Expose the recorded datasets as job inputs: CSV file sets, topics and streams."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.csv_rows import CsvFiles
from loadbay.operators.downloads import current_downloads, successful
from loadbay.schemas import CONTACT_TOPIC, EMPLOYEE_COLUMNS
from loadbay.sources.datasets import read_table, table_path
from loadbay.sources.playback import Playback
from loadbay.sources.topics import FolderTopic
from loadbay.storage import SharedPath

STANDARD_HEADER = tuple(EMPLOYEE_COLUMNS)

# The employee table stores badge_no and is_active as strings; the files declare stricter types.
DECLARED_COLUMNS = EMPLOYEE_COLUMNS | {"badge_no": "bigint", "is_active": "boolean"}
PACKED_COLUMNS = {"download_id": "bigint"} | DECLARED_COLUMNS


def read_all_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read all non-empty downloads, regardless of status."""
    return CsvFiles.of_downloads(
        read_table(spark, data_dir, "csv_lines")
    ).with_stored_headers()


def read_fetched_files(
    spark: SparkSession, data_dir: str, *, headers_only: bool = False
) -> CsvFiles:
    """Read all successful downloads. Reports that set ``headers_only`` skip storing the headers."""
    downloads_df = successful(read_table(spark, data_dir, "csv_downloads"))
    files = CsvFiles.of_downloads(
        read_table(spark, data_dir, "csv_lines"), downloads_df
    )
    return files if headers_only else files.with_stored_headers()


def read_current_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the current download for each URI."""
    downloads_df = current_downloads(read_table(spark, data_dir, "csv_downloads"))
    files = CsvFiles.of_downloads(
        read_table(spark, data_dir, "csv_lines"), downloads_df
    )
    return files.with_stored_headers()


def contact_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the contact topic with all recorded messages, including redeliveries."""
    return FolderTopic(
        SharedPath(spark, table_path(data_dir, "topic_messages")), CONTACT_TOPIC
    )


def replayed_topic(data_dir: str, folder: SharedPath) -> tuple[Playback, FolderTopic]:
    """Return a playback of the recorded contact messages and the topic it feeds."""
    playback = Playback.of_rows(
        contact_topic(folder.spark, data_dir).read(), folder / "messages"
    )
    return playback, topic_from_playback(playback)


def topic_from_playback(playback: Playback) -> FolderTopic:
    return FolderTopic(
        playback.folder, CONTACT_TOPIC, batch_limit=playback.files_per_batch
    )


def held_out(key: str) -> Column:
    """Flag the 20% of rows held out from model training. These rows are still scored."""
    return (F.col(key) % 5 == 0).alias("held_out")
