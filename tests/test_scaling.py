"""Scalability tests that inspect query plans, since results on small tables hide scaling issues."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadbay.operators import joins
from loadbay.operators.offsets import get_first_offsets, unseen
from loadbay.operators.records import filter_valid, decode_messages
from loadbay.plans import csv_files, inputs
from loadbay.storage import checkpoint_root, materialize
from tests.builders import message, make_messages_df, progress
from tests.compare import collect_sorted_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_decoding_splits_once_without_shuffle_or_python_udf(spark, data_dir, plan_of):
    plan = plan_of(
        filter_valid(decode_messages(inputs.contact_topic(spark, data_dir).read()))
    )
    assert plan.count("split(") == 1
    assert "EqualTo(topic,transactions)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_committed_offset_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(
        inputs.contact_topic(spark, data_dir).read(progress((0, 500), (1, 300)))
    )
    assert "GreaterThan(msg_offset,300)" in plan
    assert "hashpartitioning" not in plan


def test_batch_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(get_first_offsets(inputs.contact_topic(spark, data_dir).read(), 20))
    assert "row_number(), 20, Partial" in plan
    assert "msg_value" not in plan


def test_lines_are_joined_to_headers_without_shuffle(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        inputs.read_fetched_files(spark, data_dir).texts(inputs.STANDARD_HEADER)
    )
    assert plan.count("csv_lines.parquet") == 1
    assert "hashpartitioning" not in plan


def test_exact_and_sampled_schema_inference_scan_lines_once(spark, data_dir, plan_of):
    for query in (
        csv_files.csv_schema_inference,
        csv_files.csv_sampled_schema_inference,
    ):
        assert plan_of(query(spark, data_dir)).count("csv_lines.parquet") == 1


def test_large_highly_compressible_table_is_not_broadcast(spark, plan_of):
    wide_df = spark.range(1000).withColumn("text", F.lit("x" * 1000))
    hinted_df = joins.materialize_with_join_hint(wide_df, max_bytes=500_000)
    assert "Broadcast" not in plan_of(
        joins.skew_safe_join(spark.range(10**9), hinted_df, ["id"])
    )


@pytest.mark.parametrize("limit", [1, 100])
def test_offset_filter_returns_same_messages_with_or_without_broadcast(
    monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    messages_df = make_messages_df(
        message(offset, partition) for partition in range(3) for offset in (5, 6)
    )
    unconsumed_df = unseen(messages_df, progress((0, 5), (2, 6)))
    assert collect_sorted_rows(unconsumed_df, "partition_id", "msg_offset") == [
        (0, 6),
        (1, 5),
        (1, 6),
    ]


def test_skewed_partition_is_split_when_joining_to_own_aggregate(
    spark, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 5 = 0, id, 0) AS key", "id"
    )
    joined_df = joins.skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).selectExpr("_metadata.file_path").collect()
    assert all(path.startswith(str(checkpoint_root(spark))) for (path,) in files)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
