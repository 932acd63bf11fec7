"""Tests for Parquet tables: schemas, surrogate keys, catalog entries and partial write failures."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadbay.operators.conform import ColumnError, to_sink_types
from loadbay.sinks import merging
from loadbay.sinks.catalog import Namespace
from loadbay.sinks.folder import ConcurrentWriteError, FolderTable
from loadbay.sinks.merging import MergingTable
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import unique_name
from tests.builders import START, make_df
from tests.compare import collect_sorted_rows


def make_numbers_df(*values: int):
    return make_df("n bigint", zip(values))


def test_supported_sink_types_are_kept_and_others_become_strings(spark):
    source_df = spark.sql(
        """SELECT 1 AS i, 1.5F AS f, 2.5D AS d, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS t,
                  -3000000000 AS `l.1`, true AS b, DATE '2020-01-02' AS day, 1.50 AS exact,
                  array(1, 2) AS a, X'00FF' AS raw, bigint(NULL) AS nothing"""
    )
    conformed_df = to_sink_types(source_df)
    dtypes = [dtype for _, dtype in conformed_df.dtypes]
    assert dtypes == ["int", "float", "double", "timestamp", *7 * ["string"]]
    assert list(conformed_df.toArrow().to_pylist()[0].values()) == [
        *(1, 1.5, 2.5, datetime(2024, 3, 10, 2, 30, tzinfo=UTC)),
        *("-3000000000", "true", "2020-01-02", "1.50", "[1,2]", "00FF", None),
    ]
    assert to_sink_types(conformed_df).toArrow() == conformed_df.toArrow()


@pytest.mark.parametrize(
    "names", [("Name", "NAME"), ("ID", "x"), ("Date_Created", "x"), ("", "x")]
)
def test_invalid_column_names_are_rejected_before_table_creation(namespace, names):
    target = namespace.target("people")
    with pytest.raises(ColumnError):
        target.load(make_df("a int, b int", [(1, 2)]).toDF(*names))
    assert target.schema is None


def test_columns_are_matched_by_name(namespace):
    target = namespace.target("people")
    target.load(
        make_df("`First Name` string, `SELECT` int, `a.b` int", [("Ann", 1, 2)])
    )
    target.load(make_df("`select` int, `first name` string", [(3, "Bo")]))
    with pytest.raises(ColumnError, match="phone"):
        target.load(make_df("phone string", [("555",)]))
    stored_df = namespace.read("people")
    assert stored_df.columns == ["id", "date_created", "first name", "select", "a.b"]
    assert collect_sorted_rows(stored_df.drop("id", "date_created")) == [
        ("Ann", 1, 2),
        ("Bo", 3, None),
    ]

    target.load(make_df("phone string", [("555",)]), widen=True)
    assert collect_sorted_rows(namespace.read("people"), "phone") == [
        (None,),
        (None,),
        ("555",),
    ]


@pytest.mark.parametrize(
    ("kind", "fits", "misfit"), [("double", 2.0, 2.5), ("string", "2", "-")]
)
def test_lossy_or_invalid_cast_fails_load(namespace, kind, fits, misfit):
    target = namespace.target("t")
    target.load(make_df("n int", [(1,)]))
    target.load(make_df(f"n {kind}", [(fits,), (None,)]))
    with pytest.raises(PySparkException, match=f"n is int and cannot hold {misfit}"):
        target.load(make_df(f"n {kind}", [(fits,), (misfit,)]))
    assert collect_sorted_rows(target.read(), "n") == [(None,), (1,), (2,)]


def test_warehouse_path_supports_special_characters(folder):
    namespace = Namespace(folder / "it's 100% é", f"test_{unique_name()}")
    namespace.table("t").append(make_numbers_df(1))
    namespace.table("t").replace(make_numbers_df(2))
    assert collect_sorted_rows(namespace.read("t")) == [(2,)]


def test_repeated_load_appends_with_higher_surrogate_keys(spark, namespace):
    for _ in range(2):
        assert (
            namespace.target("t").load(spark.range(10, numPartitions=3).toDF("n")) == 10
        )
    rows = collect_sorted_rows(namespace.read("t"), "id", "date_created")
    assert len({key for key, _ in rows}) == 20
    assert rows[0][0] == 1
    assert rows[0][1] == rows[9][1] < rows[10][1] == rows[19][1]


def test_small_load_with_many_partitions_uses_compact_key_range(spark, namespace):
    target = namespace.target("t")
    target.load(spark.range(100_000, numPartitions=200).toDF("n"))
    assert target.read().select("id").distinct().count() == 100_000
    assert target.state().last_id < 300_000


def test_ordered_keys_are_contiguous_and_never_reused(namespace):
    target = namespace.target("t")
    target.load(make_numbers_df(2**50, -3, 70_000), load_time=START, order_by="n")
    target.replace(target.read().filter("id < 3"))
    target.load(make_numbers_df(9, 8), order_by="n")
    assert collect_sorted_rows(namespace.read("t"), "id", "n") == [
        (1, -3),
        (2, 70_000),
        (4, 8),
        (5, 9),
    ]


def test_latest_idempotency_key_per_writer_survives_replace(folder):
    table = FolderTable(folder)
    load_key = IdempotencyKey("mine", "1")
    assert table.append(make_numbers_df(1), load_key) == 1
    table.append(make_numbers_df(2), IdempotencyKey("other", "1"))
    table.replace(table.read(), IdempotencyKey("other", "2"))
    assert FolderTable(folder).append(make_numbers_df(1), load_key) == 0
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]
    assert len(table.state().load_keys) == 2


@pytest.mark.parametrize("change", [FolderTable.append, FolderTable.replace])
def test_failed_write_is_rolled_back(spark, folder, change):
    table = FolderTable(folder)
    table.append(make_numbers_df(1))
    before = table.state(), folder.file_count()
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('made-up failure'), id) AS n"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        change(table, failing_df.coalesce(1), IdempotencyKey("job", "1"))
    assert (table.state(), folder.file_count()) == before
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_rewrite_cannot_overwrite_concurrent_append(folder):
    table = FolderTable(folder)
    table.append(make_numbers_df(1))
    with pytest.raises(ConcurrentWriteError), table.rewrite() as rewrite:
        rewrite.rows.write.parquet(str(rewrite.folder))
        FolderTable(folder).append(make_numbers_df(2))
        rewrite.commit()
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_empty_load_creates_missing_table_and_is_otherwise_noop(folder):
    table = FolderTable(folder / "t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_numbers_df())
    initial_state = table.state()
    table.append(make_numbers_df())
    table.provision(make_df("other int", []).schema)
    assert table.state() == initial_state
    assert table.read().columns == ["n"]


def test_multiple_loads_are_compacted_into_one(folder):
    table = FolderTable(folder)
    for number in (3, 1, 2):
        table.append(make_numbers_df(number), IdempotencyKey("job", str(number)))
        table.consolidate(lambda df: df.orderBy("n"), max_loads=3)
    assert table.read_newest_load().collect() == [(1,), (2,), (3,)]
    assert table.has_load(IdempotencyKey("job", "2"))


def test_stored_tables_can_be_reregistered_in_catalog(spark, namespace):
    namespace.table("kept").append(make_numbers_df(1))
    spark.sql(f"DROP TABLE {namespace.name}.kept")
    namespace.register_stored_tables()
    assert namespace.table_names() == ["kept"]
    assert collect_sorted_rows(namespace.read("kept")) == [(1,)]


def test_table_stored_elsewhere_is_not_overwritten(spark, namespace):
    namespace.provision()
    make_numbers_df(1).write.saveAsTable(f"{namespace.name}.theirs")
    with pytest.raises(ValueError, match="not stored in"):
        namespace.table("theirs").replace(make_numbers_df(2))
    assert collect_sorted_rows(namespace.read("theirs")) == [(1,)]


@pytest.mark.parametrize("name", ["../up", "a b", "_hidden", "x`; DROP TABLE y"])
def test_unsafe_namespace_names_are_rejected(folder, name):
    with pytest.raises(ValueError):
        Namespace(folder, name)


def make_totals_table(table: FolderTable) -> MergingTable:
    agg_exprs = F.sum("total").alias("total"), F.max("text").alias("text")
    return MergingTable(table, lambda df: df.groupBy("key").agg(*agg_exprs), "key")


def entries(spark, *bounds: int):
    return spark.range(*bounds).selectExpr(
        "id AS key", "1L AS total", "sha2(hex(id), 256) AS text"
    )


def test_large_table_is_fully_merged_after_each_batch(spark, namespace):
    totals = make_totals_table(namespace.table("t"))
    totals.merge(entries(spark, 400_000))
    assert totals.table.root.size() > 16 * 2**20
    for batch_id in ("1", "1"):
        totals.merge(entries(spark, 500), IdempotencyKey("job", batch_id))
        for df in (namespace.read("t"), totals.table.read()):
            assert collect_sorted_rows(df.groupBy("total").count()) == [
                (1, 399_500),
                (2, 500),
            ]


def test_merge_rewrites_only_affected_buckets(spark, folder, monkeypatch):
    monkeypatch.setattr(merging, "BUCKET_BYTES", 50_000)
    namespace = Namespace(folder / "it's 100% é", f"test_{unique_name()}")
    table = namespace.table("t")
    for bounds in ((5000,), (0,), (1,), (1, 2), (5000, 5001), (1,)):
        make_totals_table(namespace.table("t")).merge(entries(spark, *bounds))
    buckets = table.versions.partition_folders(table.state())
    assert len(buckets) >= 8 and len(table.state().kept) == len(buckets) - 1
    assert table.versions.superseded() == []
    for df in (namespace.read("t"), table.read()):
        assert df.columns == ["key", "total", "text"]
        assert collect_sorted_rows(df.groupBy("total").count()) == [
            (1, 4999),
            (2, 1),
            (3, 1),
        ]
