"""Tests for lineage backfill, data erasure and storage cleanup. Failures are simulated."""

import pytest

from loadbay import storage
from loadbay.cli import main
from loadbay.jobs import backfill, reclaim
from loadbay.jobs.backfill import backfill_positions
from loadbay.jobs.erasure import ContactStore, apply_erasures, get_erasure_requests
from loadbay.sinks.folder import FolderTable
from loadbay.sinks.versions import VersionStore
from loadbay.sources.datasets import TABLE_SCHEMAS
from loadbay.storage import (
    SharedPath,
    materialize,
    delete_owned_path,
    temporary_results,
)
from tests.builders import (
    CONTACT_SCHEMA,
    at,
    make_df,
    message,
    make_messages_df,
    outage,
    progress,
    write_lines,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def next_run(monkeypatch):
    """Return a function that simulates a new process by resetting the set of owned directories."""
    return lambda: monkeypatch.setattr(storage, "_own_folders", set())


def test_backfill_matches_latest_rows_first_and_restores_missing_messages(
    namespace, monkeypatch
):
    target = namespace.target("contacts")
    for seconds, name in enumerate(["a", "a", "b"]):
        target.load(
            make_df(CONTACT_SCHEMA, [(name, None, "", "")]), load_time=at(seconds)
        )
    payloads = {10: b"a;;;", 11: b"b;;;", 12: b"b;;;", 13: b"broken"}
    messages_df = make_messages_df(
        2 * [message(offset, value=value) for offset, value in payloads.items()]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(target, "load", outage)
        backfill_positions(target, messages_df)
    assert [
        backfill_positions(target, messages_df),
        backfill_positions(target, messages_df),
    ] == [1, 0]
    rows = collect_sorted_rows(
        namespace.read("contacts"), "id", "name", "address", "msg_offset", "origin"
    )
    assert [row[1:] for row in rows] == [
        ("a", None, None, "unpaired"),
        ("a", None, 10, "paired"),
        ("b", None, 12, "paired"),
        ("b", "", 11, "restored"),
    ]


def test_backfill_scans_topic_once_and_rerun_skips_ranking(namespace, folder, scans_of):
    target = namespace.target("contacts")
    target.load(make_df(CONTACT_SCHEMA, [("a", "", "", ""), ("b", "", "", "")]))
    messages_df = materialize(
        make_messages_df([message(0, value=b"a;;;"), message(1)]), folder / "broker"
    )
    assert (backfill_positions(target, messages_df), scans_of(folder / "broker")) == (
        1,
        1,
    )
    assert (backfill_positions(target, messages_df), scans_of(target.root)) == (0, 1)


@pytest.mark.parametrize("max_uncut_rows", [2, 100])
def test_group_splitting_does_not_change_edge_case_matches(
    namespace, monkeypatch, max_uncut_rows
):
    monkeypatch.setattr(backfill, "MAX_UNCUT_ROWS", max_uncut_rows)
    id_name_pairs = [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (3, "a"),
        (4, "a"),
        (5, None),
        (None, "b"),
    ]
    existing_rows = [(key, at(0), name, None, "", "") for key, name in id_name_pairs]
    target = namespace.target("contacts")
    target.append(make_df(TABLE_SCHEMAS["contact_records"], existing_rows))
    payloads = [b"a;;;", b"a;;;", b"a;;;", b";;;", b";;;", b"b;;;", b"", None]
    messages_df = make_messages_df(
        2 * [message(offset, value=value) for offset, value in enumerate(payloads)]
    )
    assert [
        backfill_positions(target, messages_df),
        backfill_positions(target, messages_df),
    ] == [2, 0]
    result_df = target.read().fillna(-1)
    id_offset_pairs = collect_sorted_rows(
        result_df.filter("origin != 'restored'"), "id", "msg_offset"
    )
    assert id_offset_pairs == [
        (-1, -1),
        (1, -1),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 2),
        (5, 4),
    ]
    assert collect_sorted_rows(
        result_df.filter("origin = 'restored'"), "msg_offset", "name"
    ) == [(3, ""), (5, "b")]


def test_backfill_without_messages_marks_rows_unpaired(namespace):
    target = namespace.target("contacts")
    target.load(make_df(CONTACT_SCHEMA, [("a", "", "", "")]))
    assert backfill_positions(target, make_messages_df([])) == 0
    assert collect_sorted_rows(target.read(), "msg_offset", "origin") == [
        (None, "unpaired")
    ]


def test_erasure_request_covers_earlier_messages_with_same_key_and_partition():
    messages = [
        message(1, key=b"k", value=b";;; A@x "),
        message(2, key=b"k", value=b";;;noreply@example.com"),
        message(3, key=b"other", value=b";;;b@x"),
        message(4, partition=1, key=b"k", value=b";;;c@x"),
        message(5, key=b"k", value=None, seconds=9),
        message(6, key=b"k", value=None, seconds=8),
        message(7, key=b"k", value=b";;;d@x"),
        message(8, key=b"raw", value=b";;;e@x"),
        message(9, key=b"raw", value=None),
    ]
    requests = get_erasure_requests(make_messages_df(messages)).toArrow().to_pylist()
    assert requests == [{"email_key": "a@x", "requested_at": at(8)}]


def test_interrupted_erasure_resumes_without_data_loss_and_purges_old_files(
    folder, monkeypatch
):
    table = FolderTable(folder / "contacts")
    journal = FolderTable(folder / "journal")
    for write in (table.append, table.replace):
        write(make_df("id bigint, email string", [(1, "A@x"), (2, "b@x"), (3, None)]))
    requests_df = make_df("email_key string, requested_at timestamp", [("a@x", at(0))])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        original_append = journal.append
        patch.setattr(journal, "append", lambda *args: outage(original_append(*args)))
        apply_erasures(ContactStore(table), requests_df, journal)
    assert table.read().count() == 3
    assert [
        apply_erasures(ContactStore(table), requests_df, journal) for _ in range(2)
    ] == [[], []]
    assert collect_sorted_rows(table.read([table.root]), "id") == [(2,), (3,)]
    assert collect_sorted_rows(journal.read().drop("requested_at")) == [
        ("contacts", 1, 0)
    ]


def test_reclaim_deletes_owned_superseded_versions_and_lists_unowned(
    spark, folder, next_run, capsys
):
    table = FolderTable(folder / "t")
    table.replace(spark.range(1))
    next_run()
    table.append(spark.range(1))
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    with table.rewrite() as pending_rewrite:
        pending_rewrite.write(spark.range(9))
        assert reclaim.reclaim_versions(table) == [folder / "t/v00000001/00000001"]
        assert pending_rewrite.folder.exists()
    assert [version.name[-1] for version in table.root.glob("v*")] == ["1", "3", "4"]
    assert table.read().count() == 4
    main(["superseded", str(table.root)], spark)
    assert capsys.readouterr().out == f"{folder}/t/v00000001/00000001\n"


def test_reclaim_keeps_only_highest_committed_offset_per_partition(folder):
    offsets_table = FolderTable(folder)
    nested_table = FolderTable(folder / "_nested")
    nested_table.append(progress((9, 9)))
    offsets_table.append(progress((0, 5), (0, 5), (0, 2), (1, -1)))
    assert [reclaim.reclaim_progress(offsets_table) for _ in range(2)] == [[], []]
    assert collect_sorted_rows(
        offsets_table.read([folder]), "partition_id", "last_offset"
    ) == [(0, 5), (1, -1)]
    assert (offsets_table.state().version, nested_table.read().count()) == (1, 1)


def test_latest_version_is_resolved_without_listing_table_root(
    spark, folder, monkeypatch
):
    table = FolderTable(folder)
    for size in range(5):
        table.replace(spark.range(size))
    for hint in ("made-up damage", "77"):
        (folder / "_newest").write_text(hint, update=True)
        assert VersionStore(folder).state().version == 5
    (folder / "_newest").write_text("3", update=True)
    listed_paths = []
    last_match = SharedPath.last_match
    monkeypatch.setattr(
        SharedPath,
        "last_match",
        lambda *args: listed_paths.append(args[0]) or last_match(*args),
    )
    assert table.state().version == 5
    assert folder not in listed_paths


def test_only_paths_owned_by_current_run_can_be_deleted(spark, tmp_path, folder):
    write_lines(tmp_path / "theirs/a.txt", "kept")
    with pytest.raises(PermissionError):
        delete_owned_path(folder / "theirs")
    retained_df = materialize(spark.range(3))
    with temporary_results():
        temp_files = materialize(spark.range(3)).inputFiles()
    assert not SharedPath(spark, temp_files[0]).exists()
    assert retained_df.count() == 3
