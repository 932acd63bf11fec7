"""Check that approximate results stay within their error bounds."""

from dataclasses import replace

import pytest

from loadbay.operators import topic_content
from loadbay.plans import csv_files, csv_files_sql, topics, topics_sql
from tests.builders import message, make_messages_df
from tests.compare import collect_sorted_rows, run_sql


def test_approx_distinct_contacts_are_within_tolerance(spark, odd_data_dir):
    exact = run_sql(topics_sql.EXACT_DISTINCT_CONTACTS, odd_data_dir).sort_by(
        "msg_date"
    )
    estimates = collect_sorted_rows(
        topics.topic_distinct_contacts_approx(spark, odd_data_dir)
    )
    for row, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert row[:2] == (expected["msg_date"], expected["message_count"])
        for estimate, count in zip(
            row[2:], (expected["day_contacts"], expected["contacts_to_date"])
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_sketches_merge_across_batches():
    def build_sketches(offsets):
        messages = [
            message(n, seconds=n * 30_000, key=b"%d" % (n % 4)) for n in offsets
        ]
        return topic_content.build_daily_sketches(make_messages_df(messages), "msg_key")

    combined_df = topic_content.combine_sketches(
        build_sketches([0, 1]).union(build_sketches([2, 3, 4]))
    )
    estimates = collect_sorted_rows(topic_content.estimate_distinct_counts(combined_df))
    assert [row[2:] for row in estimates] == [(3, 3, 3), (2, 2, 4)]


def test_sampled_schema_inference_is_exact_for_small_files(spark, odd_data_dir):
    exact = run_sql(csv_files_sql.FILE_SCHEMAS, odd_data_dir).to_pylist()
    exact_types = {
        (row["download_id"], row["column_name"]): row["inferred_type"] for row in exact
    }
    sampled_df = csv_files.csv_sampled_schema_inference(spark, odd_data_dir)
    actual = collect_sorted_rows(
        sampled_df.filter("line_count <= 200").drop("line_count")
    )
    assert actual and all(
        dtype == exact_types[download_id, name] for download_id, name, dtype in actual
    )
