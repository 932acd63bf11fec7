"""File I/O on shared storage for Spark tasks. Paths are URIs that Arrow can open."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext

from loadbay.storage import unique_name


def unique_attempt_name() -> str:
    """Return a file name that is unique across tasks and task attempts.

    A job lists its output files in a manifest that Spark commits. Orphan files from failed
    attempts are not in any manifest, so they are never read.
    """
    return f"{TaskContext.get().partitionId():06d}-{unique_name()}"


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``uri`` on success."""
    fs, path = _resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{unique_name()}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def write_file(uri: str, content: bytes) -> None:
    with new_file(uri) as stream:
        stream.write(content)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def read_file(uri: str, offset: int = 0, size: int | None = None) -> bytes:
    with open_file(uri) as stream:
        stream.seek(offset)
        return stream.read(size)


def list_visible_names(dir_uri: str) -> list[str]:
    """List a directory's entries, excluding those that Spark treats as hidden."""
    fs, path = _resolve_uri(dir_uri)
    names = (entry.base_name for entry in fs.get_file_info(FileSelector(path)))
    return [name for name in names if not name.startswith(("_", "."))]


def move_file(uri: str, target_uri: str) -> None:
    """Rename a file or directory unless the target exists, so task retries are idempotent."""
    (fs, path), (_, target_path) = _resolve_uri(uri), _resolve_uri(target_uri)
    if fs.get_file_info(target_path).type == FileType.NotFound:
        fs.move(path, target_path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for ``uri``.

    Spark does not percent-encode paths, so only the scheme and host are parsed as a URI.
    """
    scheme, host = urlsplit(uri)[:2]
    path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{host}")
    if scheme in ("", "file"):
        return LocalFileSystem(), path
    fs, root = _get_filesystem(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
    return fs, root.rstrip("/") + path


@cache
def _get_filesystem(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(root)
