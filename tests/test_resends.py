"""Test digest-based deduplication of resent records and history merges. Failures are simulated."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import digest
from loadbay.sinks import merging
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.streaming import resends
from tests.builders import outage
from tests.compare import collect_sorted_rows


@pytest.fixture
def records(spark):
    def make_records(start: int, end: int) -> DataFrame:
        ids_df = spark.range(start, end, numPartitions=2)
        return ids_df.withColumn("digest", digest(F.col("id").cast("string")))

    return make_records


@pytest.fixture
def seen(folder, records, monkeypatch) -> resends.DigestStore:
    monkeypatch.setattr(merging, "BUCKET_BYTES", 5_000)
    return resends.DigestStore(folder, records(0, 0).schema, max_loads=2)


def test_small_batch_reads_only_matching_history_buckets(seen, records, monkeypatch):
    for batch_id in range(3):
        seen.add(
            records(1000 * batch_id, 1000 * (batch_id + 1)),
            IdempotencyKey("stream", str(batch_id)),
        )
    assert seen.has_load(IdempotencyKey("stream", "2"))
    assert (seen.recent.read().count(), seen.history.table.read().count()) == (0, 3000)
    assert 0 < seen.candidates(records(7, 8)).count() < 3000 / 4
    assert collect_sorted_rows(seen.unseen(records(0, 0))) == []

    batch_df = records(0, 3002).union(records(2990, 3002))
    assert collect_sorted_rows(seen.unseen(batch_df), "id") == [(3000,), (3001,)]
    monkeypatch.setattr(resends, "MAX_BROADCAST_DIGESTS", 0)
    assert collect_sorted_rows(seen.unseen(batch_df), "id") == [(3000,), (3001,)]


@pytest.mark.parametrize("failing", ["history", "recent"])
def test_failed_merge_into_history_does_not_lose_digests(
    seen, records, monkeypatch, failing
):
    seen.add(records(0, 10), IdempotencyKey("stream", "0"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="outage"):
        patch.setattr(
            seen.recent if failing == "recent" else seen.history.table,
            "replace",
            outage,
        )
        seen.add(records(10, 20), IdempotencyKey("stream", "1"))
    assert collect_sorted_rows(seen.unseen(records(0, 21)), "id") == [(20,)]
    seen.add(records(20, 21), IdempotencyKey("stream", "2"))
    assert (seen.recent.read().count(), seen.history.table.read().count()) == (0, 21)


def test_merge_combines_only_stored_rows_matching_batch_keys(
    spark, folder, monkeypatch
):
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    def validate_and_sum_by_key(df: DataFrame) -> DataFrame:
        guard_expr = "IF(key > 9, raise_error('a key that the batch lacks'), total)"
        return sum_by_key(df.withColumn("total", F.expr(guard_expr)))

    def make_batch(num_rows: int) -> DataFrame:
        return spark.range(num_rows).selectExpr("nullif(id, 0) AS key", "1L AS total")

    monkeypatch.setattr(merging, "BUCKET_BYTES", 5_000)
    table = FolderTable(folder)
    for _ in range(3):
        merging.MergingTable(table, sum_by_key, "key").merge(make_batch(3000))
    monkeypatch.setattr(merging, "BUCKET_BYTES", 2**20)
    merging.MergingTable(table, validate_and_sum_by_key, "key").merge(make_batch(10))
    expected = {key or None: 4 if key < 10 else 3 for key in range(3000)}
    assert table.read().count() == len(expected)
    assert dict(table.read().collect()) == expected
