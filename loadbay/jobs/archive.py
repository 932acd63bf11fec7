"""Archive raw messages beyond the broker's retention period, partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import utc_date
from loadbay.schemas import POSITION_COLUMNS
from loadbay.storage import SharedPath

_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_ts timestamp, "
    "key_hex string, value_hex string, msg_date date"
)


def archive_messages(messages: DataFrame, folder: SharedPath) -> None:
    """Append messages that are not yet archived, hex-encoding their keys and values.

    Archived messages are matched by topic, partition and offset, so a failed run is safe to retry.
    """
    new_df = messages.distinct().withColumn("msg_date", utc_date("msg_ts"))
    if folder.exists():
        min_date, max_date = messages.agg(
            utc_date(F.min("msg_ts")), utc_date(F.max("msg_ts"))
        ).first()
        archived_df = read_archive(folder).filter(
            F.col("msg_date").between(min_date, max_date)
        )
        new_df = new_df.join(archived_df, list(POSITION_COLUMNS), "left_anti")
    (
        # Rebalance so a low-volume day is written as one file and a skewed day is split over tasks.
        new_df.hint("rebalance", "msg_date")
        .withColumns({"key_hex": F.hex("msg_key"), "value_hex": F.hex("msg_value")})
        .drop("msg_key", "msg_value")
        .write.partitionBy("msg_date")
        .parquet(str(folder), mode="append")
    )


def read_archive(folder: SharedPath) -> DataFrame:
    archived_df = folder.spark.read.schema(_SCHEMA).parquet(str(folder))
    return archived_df.select(
        *POSITION_COLUMNS, "msg_ts", "msg_date", "key_hex", "value_hex"
    )


def restore_messages(archived_df: DataFrame) -> DataFrame:
    """Decode archived rows back into the original messages, byte for byte."""
    return archived_df.selectExpr(
        *POSITION_COLUMNS,
        "msg_ts",
        "unhex(key_hex) AS msg_key",
        "unhex(value_hex) AS msg_value"
    )
