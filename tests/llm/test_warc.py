import gzip
import hashlib
import io
import random
from base64 import b32encode
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from loadbay.llm.warc import (
    list_archives,
    extract_page_id,
    read_archives,
    write_archives,
)
from loadbay.llm.warc_format import CorruptArchiveError, compress_record, read_records
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, table

PAGE_SCHEMA = "page_id bigint, html string, url string"
# A hand-written synthetic record that mimics the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n http://a.example/\r\n"
    b"WARC-Block-Digest: sha256:"
    + hashlib.sha256(b"hello").hexdigest().encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


@given(
    st.lists(st.binary() | st.just(THIRD_PARTY_WARC * 500)),
    st.sampled_from([1, 7, 2**16]),
)
def test_blocks_round_trip_for_any_chunk_size(blocks, chunk_bytes):
    blocks = [block[: 300 * chunk_bytes] for block in blocks[:5]]
    members = [compress_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), chunk_bytes))
    assert [(record.block, record.damage()) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [0, *accumulate(map(len, members))][
        :-1
    ]
    assert all(
        gzip.decompress(member).startswith(b"WARC/1.1\r\n") for member in members
    )


# Each of these is corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(THIRD_PARTY_WARC)[:-3],
        gzip.compress(THIRD_PARTY_WARC)[:-8] + bytes(8),
        gzip.compress(THIRD_PARTY_WARC) + b"trailing bytes",
        gzip.compress(THIRD_PARTY_WARC + THIRD_PARTY_WARC),
        gzip.compress(THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: 4")),
        gzip.compress(THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: 6")),
        gzip.compress(THIRD_PARTY_WARC.replace(b"Length: 5", b"Length: x")),
        gzip.compress(b"no header"),
    ],
    ids=range(8),
)
def test_invalid_framing_raises_error(content):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(content)))


def test_reads_third_party_archives_and_verifies_digests(spark, folder, tmp_path):
    # The second record is corrupted on purpose.
    members = gzip.compress(THIRD_PARTY_WARC) + gzip.compress(
        THIRD_PARTY_WARC.replace(b"hello", b"jello")
    )
    (tmp_path / "a crawl.warc.gz").write_bytes(members)
    assert collect_sorted_rows(
        read_archives(list_archives(folder)), "payload", "url", "damage"
    ) == [
        (b"hello", "http://a.example/", None),
        (b"jello", "http://a.example/", "warc-block-digest does not match"),
    ]
    (tmp_path / "short.warc.gz").write_bytes(members[:-9])
    with pytest.raises(
        PythonException, match="short.warc.gz: the file ends inside a record"
    ):
        read_archives(list_archives(folder)).collect()


def test_non_strict_read_reports_truncated_file_and_continues(spark, folder, tmp_path):
    member = gzip.compress(THIRD_PARTY_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(member * 2)
    # This file is truncated on purpose.
    (tmp_path / "short.warc.gz").write_bytes(member + member[:-9])
    records_df = read_archives(list_archives(folder), strict=False)
    assert (
        collect_sorted_rows(records_df.filter("damage IS NULL"), "payload")
        == [(b"hello",)] * 3
    )
    (error_row,) = records_df.filter("damage IS NOT NULL").collect()
    assert error_row.file.endswith("/short.warc.gz")
    assert (error_row.damage, error_row.payload) == (
        "the file ends inside a record",
        None,
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, folder, min_revisit_bytes
):
    rng = random.Random(7)
    rows = [
        (n, f"<p>{rng.choice([0, n % 40, n])}</p>", f"http://a.example/{n}")
        for n in range(90)
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (95, THIRD_PARTY_WARC.decode(), "http://a.example/x y\r\nWARC-Type: é"),
    ]
    write_archives(
        table(spark, rows, PAGE_SCHEMA),
        folder / "crawl",
        min_revisit_bytes,
        file_bytes=4000,
    )
    files_df = list_archives(folder / "crawl")
    records_df = read_archives(files_df).select(
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
        "damage",
        "url",
    )
    pages = sorted((n, (html or "").encode()) for n, html, *_ in rows if n is not None)
    max_id_by_payload = {payload: page_id for page_id, payload in pages}
    expected = []
    for page_id, payload in pages:
        size_and_digest = (
            len(payload),
            "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if max_id_by_payload[payload] == page_id or len(payload) < min_revisit_bytes:
            expected.append(
                (page_id, "response", None, *size_and_digest, payload, None)
            )
        else:
            expected.append(
                (
                    page_id,
                    "revisit",
                    max_id_by_payload[payload],
                    *size_and_digest,
                    b"",
                    None,
                )
            )
    actual = collect_sorted_rows(records_df)
    assert [record[:-1] for record in actual] == expected
    urls = {record[0]: record[-1] for record in actual}
    assert (urls[95], urls[-3]) == (
        "http://a.example/x%20y%0D%0AWARC-Type:%20é",
        "about:blank",
    )
    assert files_df.count() > 8


def test_empty_input_writes_no_files(spark, folder):
    files_df = write_archives(table(spark, [], PAGE_SCHEMA), folder / "crawl")
    assert (
        collect_sorted_rows(files_df)
        == collect_sorted_rows(read_archives(files_df))
        == []
    )
