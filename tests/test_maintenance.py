import pytest
from pyspark.sql import functions as F

from loadbay.jobs import maintenance
from loadbay.sinks.folder import FolderTable
from tests.builders import make_df, outage
from tests.compare import collect_sorted_rows


@pytest.fixture
def scattered(spark, namespace):
    """Create a table of twelve small files covering one high-volume and two low-volume days."""
    table = namespace.table("contacts")
    date_created = F.expr(
        "timestamp_seconds(IF(id < 20, id % 2 + 1, 0) * 86400) AS date_created"
    )
    table.append(
        spark.range(6000, numPartitions=12).select(
            "id", date_created, F.expr("md5(hex(id)) AS t")
        )
    )
    return table


def test_compaction_leaves_at_most_one_small_file_per_partition(scattered, namespace):
    original_rows = collect_sorted_rows(scattered.read())
    target_file_bytes = 50_000
    maintenance.compact_by_day(scattered, target_file_bytes)
    assert (
        collect_sorted_rows(namespace.read("contacts").drop("load_date"))
        == original_rows
    )
    files_df = scattered.read_partitioned().select("load_date", "_metadata.*")
    file_counts_df = (
        files_df.dropDuplicates(["file_path"])
        .groupBy("load_date")
        .agg(F.count("*"), F.count_if(F.col("file_size") < target_file_bytes / 2))
    )
    (_, file_count, small_file_count), *small_partitions = collect_sorted_rows(
        file_counts_df
    )
    assert file_count > 2 and small_file_count <= 1
    assert [partition[1] for partition in small_partitions] == [1, 1]


def test_appends_are_partitioned_and_only_changed_partitions_are_recompacted(
    spark, scattered, namespace
):
    def count_rows_by_day() -> list[tuple]:
        return collect_sorted_rows(
            namespace.read("contacts").groupBy(F.day("load_date")).count()
        )

    maintenance.compact_by_day(scattered)
    compacted_files = set(scattered.read().inputFiles())
    scattered.append(scattered.read().filter("id = 1").withColumn("id", F.lit(6000)))
    assert count_rows_by_day() == [(1, 5980), (2, 10), (3, 11)]
    for _ in range(2):
        maintenance.compact_by_day(scattered)
    assert count_rows_by_day() == [(1, 5980), (2, 10), (3, 11)]
    assert scattered.state().version == 2
    assert len(compacted_files & set(scattered.read().inputFiles())) == 2

    query = f"SELECT * FROM {scattered.identifier} WHERE load_date = DATE '1970-01-02'"
    assert (
        "PartitionFilters: [isnotnull(load_date"
        in spark.sql(f"EXPLAIN {query}").first()[0]
    )
    maintenance.deduplicate_table(scattered, ["t"], namespace.table("removed"))
    assert count_rows_by_day() == [(1, 5980), (2, 10), (3, 10)]


def test_compaction_is_not_committed_on_row_count_mismatch(scattered, monkeypatch):
    original_write = maintenance._write_days
    monkeypatch.setattr(
        maintenance,
        "_write_days",
        lambda df, *args: original_write(df.filter("id != 7"), *args),
    )
    with pytest.raises(RuntimeError, match="row counts changed"):
        maintenance.compact_by_day(scattered)
    assert scattered.read().count() == 6000


def test_retried_deduplication_logs_each_duplicate_once(folder, monkeypatch):
    table = FolderTable(folder / "table")
    audit_table = FolderTable(folder / "removed")
    table.append(
        make_df("id bigint, name string", enumerate([None, "", None, "a", "A", "a"], 1))
    )
    original_append = audit_table.append
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            audit_table, "append", lambda *args: outage(original_append(*args))
        )
        maintenance.deduplicate_table(table, ["name"], audit_table)
    assert table.read().count() == 6
    maintenance.deduplicate_table(table, ["name"], audit_table)
    assert maintenance.deduplicate_table(table, ["name"], audit_table) == 0
    assert collect_sorted_rows(table.read()) == [(1, None), (2, ""), (4, "a"), (5, "A")]
    assert collect_sorted_rows(audit_table.read()) == [(3, 1), (6, 4)]


def test_upsert_updates_only_when_version_is_strictly_newer(folder):
    table = FolderTable(folder)
    schema = "key int, version int, text string"
    existing = [(1, 5, "old"), (2, 5, "old"), (3, None, "old"), (4, 5, "old")]
    incoming = [
        (1, 5, "new"),
        (2, 6, None),
        (3, 0, "new"),
        (4, None, "new"),
        (5, None, "new"),
    ]
    for rows in (existing, incoming):
        maintenance.upsert(table, make_df(schema, rows), "key", "version")
    merged = collect_sorted_rows(table.read())
    assert merged == [
        (1, 5, "old", "kept"),
        (2, 6, None, "updated"),
        (3, 0, "new", "updated"),
        (4, 5, "old", "kept"),
        (5, None, "new", "inserted"),
    ]
    maintenance.upsert(table, make_df(schema, incoming), "key", "version")
    assert collect_sorted_rows(table.read()) == [(*row[:3], "kept") for row in merged]
