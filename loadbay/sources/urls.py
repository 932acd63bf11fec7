"""Download URLs to shared storage in parallel."""

import hashlib
import shutil
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, IncompleteRead
from socket import gaierror
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loadbay.session import get_shuffle_partitions
from loadbay.storage import SharedPath, materialize, new_run_folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("uri", pa.string()),
        ("http_status", pa.int32()),
        ("tries", pa.int32()),
        ("file_name", pa.string()),
        ("byte_count", pa.int64()),
        ("error", pa.string()),
    ]
)
_RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and concurrency settings. URLs are untrusted, so schemes are allowlisted."""

    timeout_seconds: float = 30.0
    tries: int = 3
    first_pause_seconds: float = 1.0
    requests_per_task: int = 16
    schemes: tuple[str, ...] = ("http", "https")


def fetch_urls(
    urls_df: DataFrame, folder: SharedPath, policy: FetchPolicy | None = None
) -> DataFrame:
    """Download each distinct ``uri`` into ``folder/files`` and return one result row per URI.

    A failed URL has an ``error`` and no file, and does not block the others. Results are
    materialized in ``folder/outcomes``, so rereading them does not repeat the downloads.
    """
    files_dir = folder / "files"
    files_dir.make_folder()
    fetch = partial(
        _fetch_batches, folder=str(files_dir), policy=policy or FetchPolicy()
    )
    # Repartition explicitly: the URL list is small, so Spark would otherwise use a single task.
    num_partitions = get_shuffle_partitions(folder.spark)
    repartitioned_df = (
        urls_df.select("uri").distinct().repartition(num_partitions, F.xxhash64("uri"))
    )
    return materialize(
        repartitioned_df.mapInArrow(fetch, from_arrow_schema(_FETCH_RESULT_SCHEMA)),
        folder / "outcomes",
    )


def resolve_source_paths(
    spark: SparkSession, sources: Sequence[str], policy: FetchPolicy | None = None
) -> list[SharedPath]:
    """Return paths that Spark can read, downloading any URLs first. Raise if a download fails."""
    policy = policy or FetchPolicy()
    urls = [source for source in sources if urlsplit(source).scheme in policy.schemes]
    paths = [SharedPath(spark, source) for source in sources if source not in urls]
    if not urls:
        return paths
    folder = new_run_folder(spark, "downloads")
    urls_df = spark.range(1).select(F.explode(F.lit(urls)).alias("uri"))
    if failure := fetch_urls(urls_df, folder, policy).dropna(subset="error").first():
        raise OSError(f"could not fetch {failure.uri}: {failure.error}")
    return [*paths, folder / "files"]


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], folder: str, policy: FetchPolicy
) -> Iterator[pa.RecordBatch]:
    # Install a shared opener first, or every thread would build its own and load the certificates.
    urllib.request.install_opener(urllib.request.build_opener())
    with ThreadPoolExecutor(policy.requests_per_task) as pool:
        for batch in batches:
            fetch = partial(fetch_url, folder=folder, policy=policy)
            results = pool.map(fetch, batch["uri"].to_pylist())
            yield pa.RecordBatch.from_pylist(list(results), _FETCH_RESULT_SCHEMA)


def fetch_url(uri: str, folder: str, policy: FetchPolicy) -> dict:
    """Download one URL, retrying transient failures with exponential backoff."""
    for attempt in range(1, policy.tries + 1):
        result = {"uri": uri, "tries": attempt}
        try:
            return result | _download(uri, folder, policy)
        except urllib.error.HTTPError as error:
            result |= {"http_status": error.code, "error": str(error)}
            is_retryable = error.code in _RETRYABLE_STATUS_CODES
        except (OSError, HTTPException, ValueError) as error:
            cause = getattr(error, "reason", error)
            result["error"] = f"{type(cause).__name__}: {cause}"
            is_retryable = not isinstance(
                cause, (ValueError, gaierror, FileNotFoundError)
            )
        if not is_retryable or attempt == policy.tries:
            return result
        time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
    raise ValueError("a policy must allow at least one try")


def _download(uri: str, folder: str, policy: FetchPolicy) -> dict:
    if urlsplit(uri or "").scheme not in policy.schemes:
        raise ValueError(f"only {', '.join(policy.schemes)} addresses are fetched")
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder.removeprefix("file:"))
    file_name = hashlib.sha256(uri.encode()).hexdigest() + ".csv"
    # Spark ignores file names that start with '_', so loads never see a partial download.
    temp_path = f"{path}/_{uuid4().hex}"
    with urllib.request.urlopen(uri, timeout=policy.timeout_seconds) as response:
        with filesystem.open_output_stream(temp_path) as output:
            shutil.copyfileobj(response, output)
            size = output.tell()
        expected_size = int(response.headers.get("Content-Length", size))
        if size < expected_size:
            raise IncompleteRead(b"", expected_size - size)
        filesystem.move(temp_path, f"{path}/{file_name}")
        return {
            "http_status": response.status,
            "file_name": file_name,
            "byte_count": size,
        }
