"""Compare each named query with its DuckDB reference SQL on recorded data plus edge-case rows."""

from operator import attrgetter

import pytest

from loadbay.plans import (
    contacts,
    contacts_sql,
    csv_files,
    csv_files_sql,
    streams,
    streams_sql,
)
from loadbay.plans.workspace import LOAD_TIME
from tests.compare import assert_same_ignoring_ids, assert_same_result, run_sql

SURROGATE_KEY_QUERIES = {
    csv_files.employee_csv_load: csv_files_sql.LOADED_EMPLOYEES,
    csv_files.employee_database_load: csv_files_sql.DATABASE_EMPLOYEES,
    streams.contact_topic_load: streams_sql.UNSEEN_CONTACTS,
    contacts.contact_position_backfill: contacts_sql.TRACED_CONTACTS,
}

APPEND_QUERIES = {
    csv_files.employee_csv_append: ("emp_records", csv_files_sql.APPENDED_EMPLOYEES),
    contacts.staged_contacts_load: (
        "contact_records",
        contacts_sql.CONTACTS_AFTER_STAGED_LOAD,
    ),
}


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", list(queries), ids=attrgetter("__name__"))


@parametrize_queries(SURROGATE_KEY_QUERIES)
def test_new_table_matches_reference_sql(spark, odd_data_dir, query):
    expected = run_sql(SURROGATE_KEY_QUERIES[query], odd_data_dir)
    assert_same_ignoring_ids(query(spark, odd_data_dir), expected)


@parametrize_queries(APPEND_QUERIES)
def test_append_preserves_existing_rows_and_continues_id_sequence(
    spark, odd_data_dir, query
):
    table_name, sql = APPEND_QUERIES[query]
    result_df = query(spark, odd_data_dir)
    existing = run_sql(f"FROM {table_name}", odd_data_dir)
    assert_same_ignoring_ids(result_df, run_sql(sql, odd_data_dir))
    is_existing = result_df.id <= max(existing["id"].to_pylist())
    assert_same_result(
        result_df.filter(is_existing | (result_df.date_created != LOAD_TIME)), existing
    )
