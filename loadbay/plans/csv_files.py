"""Queries that land, validate and load recorded downloads of employee CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs import csv_load
from loadbay.jobs.maintenance import upsert
from loadbay.operators import csv_headers, csv_types, downloads
from loadbay.operators.csv_rows import CsvFiles
from loadbay.operators.employees import get_current_employees
from loadbay.operators.ordering import latest_per_key
from loadbay.operators.profiling import profile_columns
from loadbay.plans.inputs import (
    DECLARED_COLUMNS,
    PACKED_COLUMNS,
    STANDARD_HEADER,
    read_all_files,
    read_current_files,
    read_fetched_files,
)
from loadbay.plans.workspace import LOAD_TIME, Workspace
from loadbay.schemas import EMPLOYEE_COLUMNS, GENERATED_COLUMNS
from loadbay.sources.csv_files import scan_csv
from loadbay.sources.datasets import read_table
from loadbay.sources.landing import LandingZone, compact_downloads
from loadbay.sources.urls import fetch_urls


def _filter_standard_files(files: CsvFiles) -> CsvFiles:
    return files.passing(csv_headers.unless_exactly(STANDARD_HEADER))


def _land_and_read(files: CsvFiles, workspace: Workspace) -> DataFrame:
    """Write standard-header downloads as CSV files and read them back as string columns."""
    landing_dir = workspace.folder / "landing"
    compact_downloads(files, STANDARD_HEADER, landing_dir)
    return scan_csv(landing_dir.spark, [landing_dir], PACKED_COLUMNS)


def employee_csv_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Land current standard-header files, load them with inferred types and return the new table.

    The inferred types depend on the data, so the result is cast to the employee schema.
    """
    workspace = Workspace.new(spark, "employee-load")
    standard_files = csv_load.screen_files(
        read_current_files(spark, data_dir),
        csv_headers.unless_exactly(STANDARD_HEADER),
        workspace.namespace.table("refused_files"),
    )
    target = workspace.namespace.target("emp_records")
    raw_df = _land_and_read(standard_files, workspace).drop("download_id")
    csv_load.load_rows(raw_df, target, load_time=load_time)
    return csv_types.apply_types(target.read(), EMPLOYEE_COLUMNS)


def employee_csv_append(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the current files, matching columns by name, and return the employee table."""
    workspace = Workspace.new(spark, "employee-append")
    target = workspace.copy_of(data_dir, "emp_records")
    rejects = workspace.namespace.table("refused_files")
    csv_load.append_by_name(
        read_current_files(spark, data_dir), target, rejects, load_time
    )
    return target.read()


def employee_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fetched standard-header files into a new database table and return its rows."""
    target = Workspace.new(spark, "employee-database").database_target("emp_records")
    column_types = {
        "employee_id": "bigint",
        "salary": "double",
        "updated_at": "timestamp",
    }
    raw_df = _filter_standard_files(read_fetched_files(spark, data_dir)).texts(
        STANDARD_HEADER
    )
    csv_load.load_rows(raw_df, target, column_types)
    return target.read().drop("date_created")


def employee_csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all standard-header files and read them with declared types, keeping ``download_id``."""
    raw_df = _land_and_read(
        read_all_files(spark, data_dir), Workspace.new(spark, "typed-scan")
    )
    return csv_types.apply_types(raw_df, PACKED_COLUMNS)


def employee_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines that match the declared schema and return the quarantined lines."""
    workspace = Workspace.new(spark, "employee-rejects")
    files = _filter_standard_files(read_all_files(spark, data_dir))
    target = workspace.namespace.target("emp_records")
    quarantine = workspace.namespace.table("quarantine")
    csv_load.load_validated(
        files, target, quarantine, DECLARED_COLUMNS, {"manager_id": "-"}
    )
    return quarantine.read()


def employee_csv_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into one table, merging their schemas, and profile each column."""
    workspace = Workspace.new(spark, "schema-merge")
    files = read_fetched_files(spark, data_dir)
    required_columns = ["employee_id"]
    target = workspace.namespace.target("emp_records")
    csv_load.load_widening(
        files, target, workspace.namespace.table("refused_files"), required_columns
    )
    file_counts_df = csv_headers.files_per_column(
        files.passing(csv_headers.unless_loadable(required_columns))
    )
    profile_df = profile_columns(target.read().drop(*GENERATED_COLUMNS))
    return file_counts_df.join(profile_df, "column_name").select(
        "column_name",
        "file_count",
        "value_count",
        "null_count",
        "distinct_count",
        "min_value",
        "max_value",
    )


def employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current files into a table with one row per employee and return it."""
    table = Workspace.new(spark, "employee-upsert").namespace.table("employees")
    existing_df = get_current_employees(read_table(spark, data_dir, "emp_records"))
    table.replace(existing_df.drop(*GENERATED_COLUMNS))
    lineage_columns = ("download_id", "line_no")
    raw_df = _filter_standard_files(read_current_files(spark, data_dir)).texts(
        STANDARD_HEADER, *lineage_columns
    )
    typed_df = csv_types.apply_types(raw_df, EMPLOYEE_COLUMNS).dropna(
        subset="employee_id"
    )
    latest_df = latest_per_key(
        typed_df, ["employee_id"], ["updated_at", *lineage_columns]
    )
    upsert(table, latest_df.drop(*lineage_columns), "employee_id", "updated_at")
    return table.read()


def employee_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, updates and deletes between successive standard-header files of each URI."""
    files = _filter_standard_files(read_fetched_files(spark, data_dir))
    return downloads.snapshot_changes(files, STANDARD_HEADER, "employee_id")


def csv_uri_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each URI's current file and report fetch attempts and file statistics per URI."""
    landing_zone = LandingZone(Workspace.new(spark, "uri-landing").folder / "landing")
    landing_zone.land(read_current_files(spark, data_dir))
    summary_df = downloads.fetch_summary(read_table(spark, data_dir, "csv_downloads"))
    return summary_df.join(landing_zone.inventory(), "uri", "left").select(
        "uri",
        "attempts",
        "failures",
        "download_id",
        "line_count",
        "byte_count",
        "is_stale",
    )


def csv_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched file's header against the standard header and report any mismatch."""
    files = read_fetched_files(spark, data_dir, headers_only=True)
    return csv_headers.header_verdicts(files, STANDARD_HEADER)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each fetched file's column types from all its lines and map them to database types."""
    return csv_types.infer_file_schemas(read_fetched_files(spark, data_dir))


def csv_sampled_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each standard-header file's column types from a 10% sample (at least 200 lines)."""
    successful_df = downloads.successful(read_table(spark, data_dir, "csv_downloads"))
    files = CsvFiles.of_measured_downloads(
        read_table(spark, data_dir, "csv_lines"), successful_df
    )
    schemas_df = csv_types.infer_file_schemas_from_sample(_filter_standard_files(files))
    return schemas_df.select(
        "download_id", "column_name", "line_count", "inferred_type"
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or moved between successive downloads of a URI."""
    return downloads.schema_drift(
        read_fetched_files(spark, data_dir, headers_only=True)
    )


def csv_repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads of previously fetched content, which would duplicate every row if loaded."""
    return downloads.repeated_downloads(
        read_table(spark, data_dir, "csv_downloads"),
        read_table(spark, data_dir, "csv_lines"),
    )


def csv_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each successful download looks like a complete export before it is used."""
    return downloads.download_health(read_fetched_files(spark, data_dir))


def csv_live_url_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every known URI live and report the stored file or the error for each."""
    folder = Workspace.new(spark, "url-fetch").folder
    return fetch_urls(read_table(spark, data_dir, "csv_downloads"), folder)
