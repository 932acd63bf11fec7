"""Offline tests for URL fetching, using local files and mocked HTTP responses."""

import io
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pytest

from loadbay.plans.csv_files import csv_live_url_fetch
from loadbay.sources.csv_files import read_csv
from loadbay.sources.datasets import TABLE_SCHEMAS, table_path
from loadbay.sources.urls import FetchPolicy, fetch_url, resolve_source_paths
from tests.builders import START, make_df, write_lines
from tests.compare import collect_sorted_rows

FILE_ONLY_POLICY = FetchPolicy(schemes=("file",))
URL = "https://hr.example/staff.csv"


@pytest.fixture
def fetch_with(monkeypatch, tmp_path):
    """Fetch using a sequence of mock responses: error statuses, or bodies with Content-Length 6."""

    def fetch(*responses: int | bytes) -> dict:
        response_iter = iter(responses)

        def urlopen(url, timeout):
            response = next(response_iter)
            if isinstance(response, int):
                raise urllib.error.HTTPError(url, response, "made up", {}, None)
            return addinfourl(io.BytesIO(response), {"Content-Length": "6"}, url, 200)

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return fetch_url(URL, str(tmp_path), FetchPolicy(first_pause_seconds=0))

    return fetch


def test_transient_errors_and_truncated_downloads_are_retried(fetch_with, tmp_path):
    result = fetch_with(503, b"a\n1", b"a\n1\n2\n")
    assert (result["http_status"], result["tries"], result["byte_count"]) == (200, 3, 6)
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"a\n1\n2\n"]


@pytest.mark.parametrize(("answers", "tries"), [([404], 1), ([500, 502, 503], 3)])
def test_failed_fetch_preserves_previous_download(fetch_with, tmp_path, answers, tries):
    previous_result = fetch_with(b"a\n1\n2\n")
    result = fetch_with(*answers)
    assert (result["http_status"], result["tries"]) == (answers[-1], tries)
    assert "file_name" not in result
    assert (tmp_path / previous_result["file_name"]).read_bytes() == b"a\n1\n2\n"


def test_fetched_files_can_be_loaded(spark, tmp_path):
    urls = [f"file://{write_lines(tmp_path / name, 'n', name)}" for name in "aab"]
    assert collect_sorted_rows(
        read_csv(spark, resolve_source_paths(spark, urls, FILE_ONLY_POLICY))
    ) == [("a",), ("b",)]
    with pytest.raises(OSError, match="could not fetch"):
        resolve_source_paths(
            spark, [*urls, f"file://{tmp_path}/missing"], FILE_ONLY_POLICY
        )


def test_urls_from_table_cannot_read_local_files(spark, tmp_path):
    uris = [f"file://{write_lines(tmp_path / 'private', 'text')}", "", "http://["]
    download_rows = [
        (download_id, uri, START, 200) for download_id, uri in enumerate(2 * uris)
    ]
    downloads_df = make_df(TABLE_SCHEMAS["csv_downloads"], download_rows)
    downloads_df.write.parquet(table_path(str(tmp_path), "csv_downloads"))
    rejected_df = csv_live_url_fetch(spark, str(tmp_path)).filter(
        "error LIKE 'ValueError%'"
    )
    assert collect_sorted_rows(rejected_df, "uri", "file_name") == [
        (uri, None) for uri in sorted(uris)
    ]
