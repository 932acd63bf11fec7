import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from loadbay.operators.conform import ColumnError
from loadbay.sinks.database import DatabaseTarget
from loadbay.sinks.jdbc import Database
from loadbay.sinks.target import IdempotencyKey
from loadbay.storage import SharedPath, unique_name
from tests.builders import at, make_df, outage
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory) -> Database:
    return Database.embedded(
        SharedPath(spark, tmp_path_factory.mktemp("derby") / "database")
    )


@pytest.fixture
def target(database) -> DatabaseTarget:
    return DatabaseTarget(database, f"mdm_{unique_name()}", "People")


def test_load_preserves_values_and_adds_surrogate_key_and_load_time(target):
    rows = [
        ("é😀" * 40_000, 1, 1.5, 2.5, at(0.000001)),
        (" ", *4 * [None]),
        (*5 * [None],),
    ]
    df = make_df("Name string, i int, f float, d double, t timestamp", rows)
    assert target.schema is None
    assert target.load(df) == 3
    stored_df = target.read()
    assert stored_df.columns == ["id", "date_created", "name", "i", "f", "d", "t"]
    assert collect_sorted_rows(
        stored_df.drop("id", "date_created")
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(stored_df.dropna(subset="date_created"), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_column_name_cannot_inject_sql(target):
    # Simulate a SQL injection attempt in a column header.
    column_name = 'x" int); drop table people; --'
    target.load(make_df("x int", [(1,)]).toDF(column_name))
    assert target.read().columns[2:] == [column_name]


def test_rejects_unknown_columns_and_unsupported_types(target):
    with pytest.raises(ColumnError, match="to_sink_types"):
        target.load(make_df("a array<int>", [([1],)]))
    target.load(make_df("a int, b int", [(1, 2)]))
    target.load(make_df("b int", [(3,)]))
    with pytest.raises(ColumnError, match="no columns named"):
        target.load(make_df("a int, c int", [(4, 5)]))
    assert collect_sorted_rows(target.read(), "a", "b") == [(None, 3), (1, 2)]


def test_load_with_same_key_is_idempotent(target):
    df = make_df("n int", [(1,)])
    key = IdempotencyKey("stream", "0")
    assert not target.has_load(key)
    assert [target.load(df, key) for _ in range(2)] == [1, 0]
    assert target.read().count() == 1


def test_load_is_atomic_on_task_failure(spark, target):
    failing_df = spark.range(8).selectExpr(
        "int(IF(id = 7, raise_error('made-up failure'), id)) AS n"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        target.load(failing_df, IdempotencyKey("stream", "0"))
    assert not target.has_load(IdempotencyKey("stream", "0"))
    assert target.read().count() == 0
    assert target.database.table_names(target.schema_name) == ["people", "people_loads"]


def test_repeated_task_commits_do_not_duplicate_rows(spark, target, monkeypatch):
    original_send = target._send
    send_counts = iter([2, 1])

    def send_with_duplicates(df, table):
        for _ in range(next(send_counts)):
            original_send(df, table)

    monkeypatch.setattr(target, "_send", send_with_duplicates)
    assert target.load(spark.range(100).toDF("n"), IdempotencyKey("stream", "0")) == 100
    assert collect_sorted_rows(target.read(), "n") == list(zip(range(100)))


def test_direct_load_skips_staging_table(spark, target, monkeypatch):
    direct_target = DatabaseTarget(
        target.database, target.schema_name, target.table_name, direct=True
    )
    monkeypatch.setattr(direct_target, "_staging_table", outage)
    assert direct_target.load(spark.range(100).toDF("n")) == 100
    assert collect_sorted_rows(target.read(), "n") == list(zip(range(100)))


def test_restored_table_reads_in_parallel_and_continues_id_sequence(target, caplog):
    target.restore(
        make_df("id bigint, n double", [(1, 1.0), (2, float("nan")), (2**40, 3.0)])
    )
    assert "1 values of n are NaN" in caplog.text
    target.load(make_df("n double", [(4.0,)]))
    stored_df = target.read()
    assert stored_df.rdd.getNumPartitions() == target.database.max_connections
    assert collect_sorted_rows(stored_df, "id", "n") == [
        (1, 1.0),
        (2, None),
        (2**40, 3.0),
        (2**40 + 1, 4.0),
    ]


def test_postgresql_create_table_statement(spark):
    # The password is a dummy value, and no connection is opened.
    database = Database(
        spark, "jdbc:postgresql://db.example/hr", {"password": "made-up"}
    )
    schema = StructType.fromDDL("i int, f float, d double, t timestamp, `a b` string")
    assert DatabaseTarget(database, "MDM", "emp_records").create_statement(schema) == (
        'CREATE TABLE "mdm"."emp_records" ('
        '"id" bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY, '
        '"date_created" timestamp DEFAULT CURRENT_TIMESTAMP, '
        '"i" integer, "f" real, "d" double precision, "t" timestamp, "a b" text)'
    )
    assert "made-up" not in repr(database)
