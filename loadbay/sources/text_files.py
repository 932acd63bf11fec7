"""Read and write text files with one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.session import default_settings, get_file_listing_settings
from loadbay.storage import SharedPath, writer_without_success_marker

_BYTE_ORDER_MARK = "\ufeff"
_LINE_COLUMNS = (
    "value AS line_text",
    "_metadata.file_path AS source_file",
    "_metadata.file_size AS file_size",
    "_metadata.file_block_start = 0 AS in_first_split",
)


def read_lines(*paths: SharedPath) -> DataFrame:
    """Recursively read all lines under ``paths``, along with their source file metadata."""
    spark = paths[0].spark
    with default_settings(spark, get_file_listing_settings(spark)):
        text_df = spark.read.text(
            [str(path) for path in paths], recursiveFileLookup=True
        )
    return text_df.selectExpr(*_LINE_COLUMNS)


def file_stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return options for a file stream that recursively reads every file in its folder."""
    # By default Spark skips newly arrived files whose modification time is over a week old.
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return options | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )


def stream_lines(
    folder: SharedPath,
    files_per_batch: int | None = None,
    archive: SharedPath | None = None,
) -> DataFrame:
    """Stream lines like ``read_lines``. If ``archive`` is set, Spark moves processed files to it."""
    folder.make_folder()
    reader = folder.spark.readStream.options(**file_stream_options(files_per_batch))
    if archive is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=str(archive))
    return reader.text(str(folder)).selectExpr(*_LINE_COLUMNS)


def write_lines(
    lines_df: DataFrame, folder: SharedPath, is_first_line: Column, *partition_by: str
) -> None:
    """Write ``line_text`` losslessly, with one file per task and ``partition_by`` value.

    Readers strip a leading byte order mark (BOM), so a first line that has one gets an extra BOM.
    """
    needs_bom = F.col("starts_file") & F.col("line_text").startswith(_BYTE_ORDER_MARK)
    line = F.concat(F.when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "line_text")
    escaped_df = lines_df.withColumn("starts_file", is_first_line).select(
        *partition_by, line.alias("line_text")
    )
    writer_without_success_marker(escaped_df).option(
        "maxRecordsPerFile", 0
    ).partitionBy(*partition_by).text(str(folder))
