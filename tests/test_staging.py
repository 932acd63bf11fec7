"""Tests for batch and streaming loads of staged text files. Failures are simulated."""

import pytest

from loadbay.jobs.staged_load import (
    LineLoader,
    export_lines,
    build_file_report,
    load_staged,
)
from loadbay.schemas import CONTACT_FIELDS
from loadbay.sources import staging
from loadbay.sources.staging import StagingArea
from tests.builders import CONTACT_SCHEMA, make_df, outage, write_lines
from tests.compare import collect_sorted_rows


@pytest.fixture
def area(folder) -> StagingArea:
    return StagingArea(folder / "staging")


@pytest.fixture
def loader(namespace) -> LineLoader:
    return LineLoader(
        namespace.target("contacts"), namespace.table("quarantine"), keep_origin=True
    )


@pytest.mark.parametrize("few_files", [0, 100])
def test_files_are_loaded_once_and_then_archived(
    tmp_path, area, loader, monkeypatch, few_files
):
    monkeypatch.setattr(staging, "FEW_FILES", few_files)
    assert load_staged(area, loader) == 0
    write_lines(tmp_path / "staging/a.txt", " a ;;c;d;cut;off", "", "a;b;c")
    in_progress_file = tmp_path / "staging/_b.txt"
    write_lines(in_progress_file, "still;being;written;out")
    assert [load_staged(area, loader), load_staged(area, loader)] == [1, 0]
    assert collect_sorted_rows(loader.target.read(), *CONTACT_FIELDS) == [
        (" a ", "", "c", "d")
    ]
    assert collect_sorted_rows(build_file_report(loader).drop("source_file")) == [
        (1, 1, 2, 5)
    ]
    assert area.is_empty() and in_progress_file.exists()
    assert area.archive.count_matches("*/a.txt") == 1


def test_crash_after_append_causes_no_data_loss_or_duplicates(tmp_path, area, loader):
    def load_then_fail(lines_df, load_key):
        write_lines(tmp_path / "staging/b.txt", "meanwhile;;;")
        loader(lines_df, load_key)
        outage()

    write_lines(tmp_path / "staging/a.txt", "first;;;", "short")
    with pytest.raises(ConnectionError):
        area.drain(load_then_fail)
    assert not area.archive.exists()
    load_staged(area, loader)
    assert collect_sorted_rows(loader.target.read(), "name") == [
        ("first",),
        ("meanwhile",),
    ]
    assert collect_sorted_rows(loader.quarantine.read(), "line_text") == [("short",)]


def test_exported_lines_can_be_reloaded(area, loader, namespace):
    contacts_df = make_df(
        CONTACT_SCHEMA, [('"Zoë"', "1 Way\nTown", None, " "), ("a;b", "", "", "")]
    )
    rejects = namespace.table("rejects")
    export_lines(contacts_df, area, rejects)
    load_staged(area, loader)
    assert collect_sorted_rows(loader.target.read(), *CONTACT_FIELDS) == [
        ('"Zoë"', "1 Way Town", "", " ")
    ]
    assert collect_sorted_rows(rejects.read(), "name", "reason") == [
        ("a;b", "delimiter_in_field")
    ]


@pytest.mark.parametrize("tasks", [1, 2, 7])
def test_byte_order_mark_is_preserved_regardless_of_partitioning(area, tasks):
    lines = sorted(zip(["\ufeff", "\ufeffa;;;", "\ufeffa;;;", "\ufeff\ufeffb"]))
    area.add(make_df("line_text string", lines).repartition(tasks))
    assert collect_sorted_rows(area.read(), "line_text") == lines
