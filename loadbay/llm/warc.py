"""Write web pages to WARC archives and read archives into rows. Files are never split across tasks."""

import re
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.files import unique_attempt_name, new_file, open_file
from loadbay.llm.arrays import SLICE_BYTES, slice_batches
from loadbay.llm.documents import sanitize_text
from loadbay.llm.warc_format import (
    CorruptArchiveError,
    Record,
    compress_record,
    format_fields,
    labelled_digest,
    read_records,
)
from loadbay.operators.joins import skew_safe_join, materialize_with_join_hint
from loadbay.session import get_shuffle_partitions
from loadbay.storage import SharedPath, materialize, unique_name
from loadbay.tasks import Batches, Output, iter_rows, map_batches

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, url string, "
    "refers_to string, payload_digest string, payload_bytes bigint, damage string, payload binary"
)
# Nulls for the columns between ``file`` and ``damage``.
_NULL_RECORD = (None,) * 7


def write_archives(
    pages: DataFrame,
    folder: SharedPath,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the file manifest.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a
    response record, and the others as revisit records that refer to it. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and rows with a null id are dropped. Duplicate rows
    each get a record. Files roll over once they reach ``file_bytes``, but a page is never split
    across files. Empty input produces no archives.
    """
    captures = pages.filter(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to crafted collisions.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    dedup_candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
    content_hashes = materialize(dedup_candidates.select("page_id", "content"))
    responses = content_hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to")
    )
    revisits = (
        skew_safe_join(content_hashes, responses, ["content"])
        .filter("page_id < refers_to")
        .distinct()
    )
    captures_with_refs = captures.join(
        materialize_with_join_hint(revisits), ["page_id", "content"], "left"
    )

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    encode = partial(_encode_page, archive=unique_name(), date=date)
    write = partial(
        _write_files, folder=str(folder), encode=encode, file_bytes=file_bytes
    )
    records = captures_with_refs.select("page_id", "url", "payload", "refers_to")
    manifest = map_batches(
        records, write, "file string, records bigint, file_bytes bigint"
    )
    return materialize(manifest, folder / "manifest")


def list_archives(folder: SharedPath) -> DataFrame:
    """List archive paths as ``file``, from the manifest if present or else by recursive listing."""
    reader = folder.spark.read
    if (folder / "manifest").exists():
        return reader.parquet(str(folder / "manifest")).select("file")
    reader = reader.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.load(str(folder), "binaryFile")
    return files.select(F.col("path").alias("file"))


def read_archives(files: DataFrame, *, strict: bool = True) -> DataFrame:
    """Read each ``file`` into one row per record, reporting digest mismatches in ``damage``.

    A revisit record has an empty ``payload``, but the digest and size of the original. A truncated
    or malformed file fails the job with an error naming the file. With ``strict=False`` it yields
    the records before the corruption instead, plus one row with only ``file`` and ``damage`` set.
    """
    repartitioned = files.select("file").repartition(
        get_shuffle_partitions(files.sparkSession)
    )
    return map_batches(
        repartitioned, partial(_read_files, strict=strict), _RECORDS_SCHEMA
    )


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a ``record_id`` or ``refers_to`` written by ``write_archives``."""
    return F.regexp_extract(record_id, r"^<urn:loadbay:\w+:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def _encode_page(
    page_id: int,
    url: str,
    payload: bytes,
    refers_to: int | None,
    archive: str,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:loadbay:{archive}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00- \x7f]", lambda m: quote(m[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = format_fields("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        return compress_record(headers, http_head + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:loadbay:{archive}:{refers_to}>",
        "WARC-Truncated": "length",
    }
    return compress_record(headers, http_head)


def _write_files(
    batches: Batches, folder: str, encode: Callable[..., bytes], file_bytes: int
) -> Iterator[Output]:
    pages = iter_rows(slice_batches(batches, "payload"))
    members = (encode(*page) for page in pages)
    attempt = unique_attempt_name()
    for file_index, first_member in zip(count(), members):
        file = f"{folder}/{attempt}-{file_index:05d}.warc.gz"
        with new_file(file) as stream:
            num_records, size = 1, stream.write(first_member)
            while size < file_bytes and (member := next(members, None)):
                num_records, size = num_records + 1, size + stream.write(member)
        yield [(file, num_records, size)]


def _read_files(batches: Batches, strict: bool) -> Iterator[Output]:
    for (file,) in iter_rows(batches):
        rows, size = [], 0
        with open_file(file) as stream:
            try:
                for record in read_records(stream):
                    rows.append((file, *_record_to_row(record)))
                    size += len(record.block) + sum(map(len, record.headers.values()))
                    if size >= SLICE_BYTES:
                        yield rows
                        rows, size = [], 0
            except CorruptArchiveError as error:
                if strict:
                    raise CorruptArchiveError(f"{file}: {error}") from error
                rows.append((file, *_NULL_RECORD, str(error), None))
        yield rows


def _record_to_row(record: Record) -> tuple:
    get_header, (http_headers, payload) = record.headers.get, record.http_parts()
    size = len(payload)
    if get_header("warc-type") == "revisit":
        size = (
            int(content_length)
            if (content_length := http_headers.get("content-length", "")).isdecimal()
            else None
        )
    header_names = ("type", "record-id", "target-uri", "refers-to", "payload-digest")
    fields = (get_header(f"warc-{name}") for name in header_names)
    return record.offset, *fields, size, record.damage(), payload
