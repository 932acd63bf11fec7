"""End-to-end tests that chain CLI commands into typical user workflows."""

import pytest

from loadbay.cli import main
from loadbay.sinks.jdbc import Database
from loadbay.sources.topics import FolderTopic
from tests.builders import (
    REPAIRABLE_RECORD,
    deliver,
    make_df,
    message,
    make_record,
    write_lines,
)
from tests.compare import collect_sorted_rows

# Synthetic employee data.
EMPLOYEE_CSV_LINES = (
    "EMPLOYEE_ID,FIRST_NAME,LAST_NAME,HIRE_DATE,JOB_ID,MANAGER_ID",
    "11,Ilva,O'Marn,21-JUN-07,SH_CLERK,12",
    "12,Tovan,Brell,13-JAN-87,AD_PRES, - ",
)


@pytest.fixture
def run(spark, namespace, capsys):
    """Provide a function that runs a CLI command in the test namespace and returns its stdout."""

    def run_command(command: str) -> str:
        namespace_args = [
            "--warehouse",
            str(namespace.folder.parent),
            "--namespace",
            namespace.name,
        ]
        main([*command.split(), *namespace_args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("store", ["warehouse", "database"])
def test_load_csv_then_preview_and_export(spark, run, tmp_path, folder, store):
    target_args = (
        f"--jdbc-url {Database.embedded(folder / 'db').url}"
        if store == "database"
        else ""
    )
    csv_path = write_lines(tmp_path / "staff.csv", *EMPLOYEE_CSV_LINES)
    for _ in range(2):
        run(f"load-csv {csv_path} {target_args}")
    assert "emp_records" in run(f"tables {target_args}").split()
    output = run(
        f"preview --select first_name,last_name,hire_date,job_id --rows 3 {target_args}"
    )
    assert output.replace(" ", "").splitlines()[3:6] == [
        "|Ilva|O'Marn|21-JUN-07|SH_CLERK|",
        "|Tovan|Brell|13-JAN-87|AD_PRES|",
        "|Ilva|O'Marn|21-JUN-07|SH_CLERK|",
    ]
    run(f"export {tmp_path}/out --select employee_id,manager_id {target_args}")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == 2 * [
        (11, "12")
    ] + 2 * [(12, " - ")]


def test_mismatched_header_is_rejected_then_appended_with_widen(
    run, tmp_path, namespace
):
    write_lines(tmp_path / "in/a.csv", "A,B", "1,2")
    mismatched_path = write_lines(tmp_path / "in/b.csv", "c,b", "3,4")
    run(f"load-csv {tmp_path}/in --header a,b --columns a:int --load-time 2024-04-02")
    assert collect_sorted_rows(namespace.read("emp_records_refused"), "header") == [
        ("c,b",)
    ]
    run(f"append-csv {mismatched_path} --widen")
    assert collect_sorted_rows(namespace.read("emp_records"), *"abc") == [
        (None, "4", "3"),
        (1, "2", None),
    ]


def test_loads_watched_and_staged_files(run, tmp_path, namespace):
    write_lines(tmp_path / "csv/a.csv", "A,B", "1,2")
    write_lines(tmp_path / "once/a.txt", "3|4")
    write_lines(tmp_path / "watched/a.txt", "5;6")
    run(f"watch-csv {tmp_path}/csv --columns a:string,b:string --table t --drain")
    run(f"load-staged {tmp_path}/once --fields a,b --delimiter | --table t")
    run(f"watch-staged {tmp_path}/watched --fields a,b --table t --drain")
    run("compact --table t")
    assert collect_sorted_rows(namespace.read("t"), "a", "b") == [
        ("1", "2"),
        ("3", "4"),
        ("5", "6"),
    ]


def test_published_messages_are_loaded_into_tables(run, tmp_path, namespace):
    (tmp_path / "broker").mkdir()
    broker_args = f"--broker {tmp_path}/broker"
    run(f"load-topic {broker_args} --start latest")
    run(f"publish-invented {broker_args} --count 25")
    run(f"load-topic {broker_args} --start latest --staging {tmp_path}/staging")
    assert collect_sorted_rows(namespace.read("contact_records"), "msg_offset") == list(
        zip(range(20))
    )
    assert "|transactions|0|19|24|5|" in run(f"lag {broker_args}").replace(" ", "")
    run(f"stream-topic {broker_args} --table streamed --drain")
    assert namespace.read("streamed").count() == 25
    run(f"track-topic metrics {broker_args} --table counts --drain")
    assert collect_sorted_rows(namespace.read("counts"), "valid_count") == [(25,)]


def test_stream_resumes_from_batch_load_offsets(run, tmp_path, namespace):
    broker_args = f"--broker {tmp_path}/broker"
    run(f"publish-invented {broker_args} --count 50")
    for command in ("load-topic", "stream-topic --drain", "load-topic"):
        run(f"{command} {broker_args}")
    assert collect_sorted_rows(namespace.read("contact_records"), "msg_offset") == list(
        zip(range(50))
    )

    audit_args = f"{broker_args} --group audit --table audited"
    run(f"load-topic {audit_args} --after 44")
    run(f"stream-topic {audit_args} --after 0:39 --drain")
    assert collect_sorted_rows(namespace.read("audited"), "msg_offset") == list(
        zip(range(40, 50))
    )


@pytest.mark.parametrize(
    "command", ["load-csv", "watch-csv --columns status:string --drain"]
)
def test_drops_only_lines_matching_their_file_header(run, tmp_path, namespace, command):
    write_lines(
        tmp_path / "in/a.csv", "status", "open", "Status", "STATUS", "status", "closed"
    )
    write_lines(tmp_path / "in/b {1} 100%.csv", "STATUS", "status", "STATUS")
    run(f"{command} {tmp_path}/in")
    loaded_rows = collect_sorted_rows(namespace.read("emp_records"), "status")
    assert loaded_rows == list(zip(["STATUS", "Status", "closed", "open", "status"]))


def test_deduplicates_file_loaded_twice_with_reader_options(run, tmp_path, namespace):
    csv_path = write_lines(tmp_path / "a.csv", "a;b", "1;.25", "2;-")
    for _ in range(2):
        run(
            f"load-csv {csv_path} --option sep=; --option nullValue=- --option inferSchema=true"
        )
    run("dedup --table emp_records")
    stored_df = namespace.read("emp_records").drop("date_created")
    assert collect_sorted_rows(stored_df) == [(1, 1, 0.25), (2, 2, None)]
    assert collect_sorted_rows(namespace.read("emp_records_removed")) == [
        (3, 1),
        (4, 2),
    ]


def test_publishes_table_with_arbitrary_schema(run, tmp_path, folder):
    make_df("id int, city string", [(2, "Ost"), (1, "Ost")]).write.parquet(
        f"{tmp_path}/rows"
    )
    run(
        f"publish {tmp_path}/rows --broker {tmp_path}/b --topic a.b --fields id,city --key city"
    )
    published_df = FolderTopic(folder / "b", "a.b").read()
    assert collect_sorted_rows(published_df, "msg_offset", "msg_value") == [
        (0, b"1;Ost"),
        (1, b"2;Ost"),
    ]


def test_replay_repair_and_archive(spark, run, folder, namespace):
    topic = FolderTopic(folder / "broker", "transactions")
    deliver(topic, [message(0), message(1, value=REPAIRABLE_RECORD), message(86_400)])
    run(f"replay-topic --broker {topic.folder} --since 2024-03-04 --until 2024-03-05")
    run("repair-quarantine")
    assert collect_sorted_rows(namespace.read("contact_records"), "msg_offset") == [
        (0,),
        (1,),
    ]
    main(["archive-topic", f"{folder}/archive", "--broker", str(topic.folder)], spark)
    assert folder.count_matches("archive/msg_date=*") == 2


def test_backfill_and_erase(run, tmp_path, folder, namespace):
    topic = FolderTopic(folder / "broker", "transactions")
    deliver(
        topic,
        [
            message(0, key=b"k"),
            message(1),
            message(2),
            message(3, key=b"k", value=None),
        ],
    )
    write_lines(
        tmp_path / "staged/a.txt", make_record(0).decode(), make_record(1).decode()
    )
    run(f"load-staged {tmp_path}/staged")
    run(f"load-topic --broker {topic.folder} --after 3")
    run(f"backfill-positions --broker {topic.folder}")
    assert run(f"erase --broker {topic.folder}") == ""
    backfilled_rows = collect_sorted_rows(
        namespace.read("contact_records"), "msg_offset", "origin"
    )
    assert backfilled_rows == [(1, "paired"), (2, "restored")]
    assert collect_sorted_rows(namespace.read("erasure_log"), "row_id") == [(1,)]


def test_invalid_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="a staging area is a folder"):
        run(f"load-staged {write_lines(tmp_path / 'one.txt', ';;;')}")
    with pytest.raises(SystemExit, match="there is no table"):
        run("preview --table missing")
