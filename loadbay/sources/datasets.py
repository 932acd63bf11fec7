"""Input tables for the named queries, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.schemas import (
    CONTACT_FIELDS,
    EMPLOYEE_COLUMNS,
    MESSAGE_SCHEMA,
    PROGRESS_SCHEMA,
)

_GENERATED_DDL = "id bigint, date_created timestamp"
_CONTACT_DDL = ", ".join(f"{name} string" for name in CONTACT_FIELDS)
_EMPLOYEE_DDL = ", ".join(
    f"{name} {type_name}" for name, type_name in EMPLOYEE_COLUMNS.items()
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "consumer_progress": f"{PROGRESS_SCHEMA}, saved_at timestamp",
    "staged_lines": "file_id bigint, line_no bigint, line_text string",
    "outbound_contacts": f"contact_id bigint, created_at timestamp, {_CONTACT_DDL}",
    "contact_records": f"{_GENERATED_DDL}, {_CONTACT_DDL}",
    "contact_pair_reviews": "pair_id bigint, left_id bigint, right_id bigint, is_match boolean",
    "csv_downloads": "download_id bigint, uri string, fetched_at timestamp, http_status int",
    "csv_lines": "download_id bigint, line_no bigint, line_text string",
    "emp_records": f"{_GENERATED_DDL}, {_EMPLOYEE_DDL}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. A declared schema avoids a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))
