"""Evaluate models on holdout rows and check that those rows do not leak into training."""

import math
import shutil
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest

from loadbay.models import contact_match
from loadbay.models.field_classifier import FieldClassifier
from loadbay.models.salary import SalaryModel
from loadbay.models.volume import compute_hourly_volumes, detect_volume_anomalies
from loadbay.plans.contacts import contact_field_classifier, contact_match_model
from loadbay.plans.topics import topic_volume_anomalies
from loadbay.schemas import CONTACT_FIELDS
from loadbay.sources.datasets import read_table, table_path
from tests.builders import CONTACT_SCHEMA, at, make_df, message, make_messages_df
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture
def altered(data_dir, tmp_path):
    """Provide a factory for a data directory with one table's columns replaced and rows reordered."""

    def write_altered_table(table_name: str, replacements: str) -> str:
        if table_name != "contact_records":
            shutil.copy(Path(table_path(data_dir, "contact_records")), tmp_path)
        table = run_sql(
            f"SELECT * REPLACE ({replacements}) FROM {table_name} ORDER BY 1 DESC",
            data_dir,
        )
        pq.write_table(table, table_path(str(tmp_path), table_name))
        return str(tmp_path)

    return write_altered_table


def test_match_model_meets_f1_threshold_without_leakage(spark, data_dir, altered):
    predictions = collect_sorted_rows(contact_match_model(spark, data_dir))
    reviews_df = read_table(spark, data_dir, "contact_pair_reviews")
    labels = dict(collect_sorted_rows(reviews_df, "pair_id", "is_match"))
    assert all(
        0 <= score <= 1 and pred == (score >= 0.5) for _, _, score, pred in predictions
    )
    outcomes = [
        (pred, labels[pair_id])
        for pair_id, is_holdout, _, pred in predictions
        if is_holdout
    ]
    true_positives = outcomes.count((True, True))
    errors = outcomes.count((True, False)) + outcomes.count((False, True))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.9

    altered_dir = altered(
        "contact_pair_reviews",
        "right_id AS left_id, left_id AS right_id, is_match != (pair_id % 5 = 0) AS is_match",
    )
    assert collect_sorted_rows(contact_match_model(spark, altered_dir)) == predictions


def test_match_model_scores_pairs_without_labels(folder):
    contact = ("Ann Lee", "1 Way", "555-010-0200", "ann@example.com")
    contacts = [
        (1, *contact),
        (2, *contact),
        (3, "Bo Yu", "9 Road", None, ""),
        (4, *4 * [None]),
    ]
    pairs = [(1, right_id, None) for right_id in (2, 3, 4, 99)]
    features_df = contact_match.compare_pairs(
        make_df("left_id bigint, right_id bigint, is_match boolean", pairs),
        make_df(f"id bigint, {CONTACT_SCHEMA}", contacts),
    )
    model = contact_match.train_match_model(features_df, folder / "model")
    scored_df = contact_match.score_pairs(features_df, model)
    scores = dict(collect_sorted_rows(scored_df, "right_id", "match_score"))
    assert scores.keys() == {2, 3, 4}
    assert scores[2] > scores[4] > scores[3]


def test_field_classifier_meets_recall_threshold_without_leakage(
    spark, data_dir, altered
):
    predictions = collect_sorted_rows(contact_field_classifier(spark, data_dir))
    for field in CONTACT_FIELDS:
        field_preds = [
            pred
            for _, label, is_holdout, pred in predictions
            if is_holdout and label == field
        ]
        assert field_preds.count(field) >= 0.95 * len(field_preds) > 0

    altered_dir = altered(
        "contact_records",
        "IF(id % 5 = 0, email, name) AS name, IF(id % 5 = 0, name, email) AS email",
    )
    label_swap = {"name": "email", "email": "name"}
    relabeled_predictions = [
        (key, label_swap.get(label, label) if is_holdout else label, is_holdout, pred)
        for key, label, is_holdout, pred in collect_sorted_rows(
            contact_field_classifier(spark, altered_dir)
        )
    ]
    assert sorted(relabeled_predictions) == predictions


def test_field_classifier_predicts_with_empty_training_set():
    df = make_df("field_name string, text string", [("email", "a@b")])
    classifier = FieldClassifier.train(df.limit(0), CONTACT_FIELDS)
    assert collect_sorted_rows(classifier.predict(df), "predicted_field") == [("name",)]


@pytest.mark.parametrize("salaries", [[], [math.nan, -1.0, None], [5e-324, 1.7e308]])
def test_predicted_salaries_are_finite_and_positive(salaries):
    schema = "job_id string, hire_date string, salary double"
    model = SalaryModel.train(
        make_df(schema, [("A", "01-JAN-01", salary) for salary in salaries])
    )
    input_df = make_df(
        schema, [("A", "01-JAN-99", None), ("unseen", "soon", None), (None, None, None)]
    )
    assert all(
        0 < row.predicted_salary < math.inf for row in model.predict(input_df).collect()
    )


def baseline_volume(hour: int) -> int:
    return (100 if 8 <= hour % 24 < 18 else 10) // (
        3 if hour // 24 % 7 > 4 else 1
    ) + hour % 5


def test_detects_outage_and_surge_against_seasonal_baseline():
    overrides = {200: 0, 201: 0, 410: 90}
    volumes = [
        ("t", hour, overrides.get(hour, baseline_volume(hour)))
        for hour in range(28 * 24)
    ]
    findings_df = detect_volume_anomalies(
        make_df("topic string, hour bigint, message_count bigint", volumes)
    )
    anomalies_df = findings_df.filter("finding != 'normal'").orderBy("hour_start")
    assert [row.finding for row in anomalies_df.collect()] == [
        "outage",
        "outage",
        "surge",
    ]


def test_flags_every_hour_of_long_or_ongoing_outage_despite_outlier_timestamps():
    hours = range(28 * 24)
    outlier_hours = [-20_000, 30_000]
    outage_hours = {"paused": hours[200:320], "dead": hours[-24:], "live": ()}
    active = [
        (topic, hour)
        for topic in outage_hours
        for hour in hours
        if hour not in outage_hours[topic]
    ]
    events = [
        (topic, hour) for topic, hour in active for _ in range(baseline_volume(hour))
    ]
    events += [("live", hour) for hour in outlier_hours]
    rows = [
        (topic, *message(n, seconds=hour * 3600)[1:])
        for n, (topic, hour) in enumerate(events)
    ]
    findings_df = detect_volume_anomalies(
        compute_hourly_volumes(make_messages_df(rows))
    )
    outages_df = findings_df.filter("finding = 'outage'").orderBy("topic", "hour_start")
    outages = outages_df.toArrow().to_pylist()
    assert [(row["topic"], row["hour_start"]) for row in outages] == [
        (topic, at(hour * 3600))
        for topic in sorted(outage_hours)
        for hour in outage_hours[topic]
    ]
    hours_per_topic = collect_sorted_rows(findings_df.groupBy("topic").count())
    assert hours_per_topic == [("dead", 30_001), ("live", 50_001), ("paused", 30_001)]


def test_hourly_volumes_zero_fill_missing_hours():
    volumes_df = compute_hourly_volumes(
        make_messages_df(map(message, [0, 0, 1, 3 * 3600, 10_000 * 3600]))
    )
    assert [count for _, _, count in collect_sorted_rows(volumes_df)] == [
        2,
        0,
        0,
        1,
        *9996 * [0],
        1,
    ]


def test_anomaly_rate_is_low_on_recorded_data(spark, data_dir):
    findings = dict(
        collect_sorted_rows(
            topic_volume_anomalies(spark, data_dir).groupBy("finding").count()
        )
    )
    assert 0 < findings["outage"] + findings["surge"] < 0.02 * findings["normal"]
