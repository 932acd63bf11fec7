"""Extendible hash index of texts (Fagin et al., 1979) for one key range, on shared storage.

A directory maps the low bits of a key to a bucket. An overflowing bucket is split on its next bit,
doubling the directory first if the local depth equals the global depth. Key collisions are resolved
by chaining and comparing text bytes. Texts are streamed to segment files so that only the entries
stay in memory. The ``.index`` file stores the global depth, the directory and the bucket pages.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import zstandard

from loadbay.files import open_file, read_file, write_file

SEGMENT_BYTES = 16 * 2**20

# Python object overhead per cached text, in addition to its payload.
_CACHE_ENTRY_OVERHEAD_BYTES = 256
_DEPTH_STRUCT = struct.Struct("<Q")
_SLOT_STRUCT = struct.Struct("<QQ")
_ENTRY_STRUCT = struct.Struct("<QIIIqq32s")


@dataclass(slots=True)
class IndexEntry:
    """Key, storage location and duplicate group metadata for one distinct text."""

    key: int
    segment: int
    offset: int
    size: int
    keep_id: int
    group_size: int
    digest: bytes

    def to_bytes(self) -> bytes:
        return _ENTRY_STRUCT.pack(*(getattr(self, name) for name in self.__slots__))


@dataclass(eq=False, slots=True)
class _Bucket:
    depth: int
    chains: dict[int, list[IndexEntry]] = field(default_factory=dict)


class _SegmentedTextStore:
    """Stores individually compressed texts in numbered segments, buffering the last in memory.

    Reads are cached up to the size of one segment, since frequent texts are compared repeatedly.
    """

    def __init__(self, path: str, open_segment: int | None):
        self._path = path
        self._open_segment = open_segment
        self._pending = bytearray()
        self._fetched: dict[tuple[int, int], bytes] = {}
        self._fetched_bytes = 0
        self._compress = zstandard.ZstdCompressor(level=1).compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def append(self, text: bytes) -> tuple[int, int, int]:
        if len(self._pending) >= SEGMENT_BYTES:
            self.flush()
        offset = len(self._pending)
        self._pending += self._compress(text)
        return self._open_segment, offset, len(self._pending) - offset

    def flush(self) -> None:
        write_file(f"{self._path}.{self._open_segment}.texts", self._pending)
        self._open_segment, self._pending = self._open_segment + 1, bytearray()

    def match(self, chain: Iterable[IndexEntry], text: bytes) -> IndexEntry | None:
        return next((entry for entry in chain if self._read(entry) == text), None)

    def _read(self, entry: IndexEntry) -> bytes:
        if entry.segment == self._open_segment:
            return self._decompress(
                self._pending[entry.offset : entry.offset + entry.size]
            )
        if (cache_key := (entry.segment, entry.offset)) not in self._fetched:
            if self._fetched_bytes >= SEGMENT_BYTES:
                self._fetched, self._fetched_bytes = {}, 0
            segment_path = f"{self._path}.{entry.segment}.texts"
            self._fetched[cache_key] = read_file(segment_path, entry.offset, entry.size)
            self._fetched_bytes += entry.size + _CACHE_ENTRY_OVERHEAD_BYTES
        return self._decompress(self._fetched[cache_key])


class IndexWriter:
    """Builds index files with the prefix ``path`` and up to ``bucket_keys`` chains per bucket."""

    def __init__(self, path: str, bucket_keys: int):
        self._path, self._bucket_keys = path, bucket_keys
        self._texts = _SegmentedTextStore(path, open_segment=0)
        self._directory = [_Bucket(depth=0)]

    @property
    def depth(self) -> int:
        return len(self._directory).bit_length() - 1

    def add(
        self, key: int, digest: bytes, text: bytes, keep_id: int, copies: int
    ) -> None:
        """Upsert a text, adding ``copies`` to its count and keeping the highest ``keep_id``."""
        chain = self._bucket(key).chains.setdefault(key, [])
        if entry := self._texts.match(chain, text):
            entry.keep_id = max(entry.keep_id, keep_id)
            entry.group_size += copies
            return
        chain.append(
            IndexEntry(key, *self._texts.append(text), keep_id, copies, digest)
        )
        while len(self._bucket(key).chains) > self._bucket_keys:
            self._split(key)

    def entries(self) -> Iterator[IndexEntry]:
        for bucket in dict.fromkeys(self._directory):
            for chain in bucket.chains.values():
                yield from chain

    def save(self) -> None:
        self._texts.flush()
        pages, slots = [], {}
        offset = _DEPTH_STRUCT.size + len(self._directory) * _SLOT_STRUCT.size
        for bucket in dict.fromkeys(self._directory):
            page = b"".join(
                e.to_bytes() for chain in bucket.chains.values() for e in chain
            )
            pages.append(page)
            slots[bucket] = _SLOT_STRUCT.pack(offset, len(page))
            offset += len(page)
        directory = map(slots.get, self._directory)
        write_file(
            f"{self._path}.index",
            b"".join([_DEPTH_STRUCT.pack(self.depth), *directory, *pages]),
        )

    def _bucket(self, key: int) -> _Bucket:
        return self._directory[key % len(self._directory)]

    def _split(self, key: int) -> None:
        bucket = self._bucket(key)
        if bucket.depth == self.depth:
            self._directory *= 2
        new_buckets = _Bucket(bucket.depth + 1), _Bucket(bucket.depth + 1)
        for chain_key, chain in bucket.chains.items():
            new_buckets[chain_key >> bucket.depth & 1].chains[chain_key] = chain
        stride = 1 << bucket.depth
        for slot in range(key % stride, len(self._directory), stride):
            self._directory[slot] = new_buckets[slot >> bucket.depth & 1]


class IndexReader:
    """Looks up a text in a saved index by reading one slot, one page and one chain's texts."""

    def __init__(self, path: str):
        self._file = open_file(f"{path}.index")
        self._texts = _SegmentedTextStore(path, open_segment=None)
        (self.depth,) = _DEPTH_STRUCT.unpack(self._file.read_at(_DEPTH_STRUCT.size, 0))

    def find(self, key: int, text: bytes) -> IndexEntry | None:
        slot_offset = _DEPTH_STRUCT.size + key % (1 << self.depth) * _SLOT_STRUCT.size
        offset, size = _SLOT_STRUCT.unpack(
            self._file.read_at(_SLOT_STRUCT.size, slot_offset)
        )
        page = _ENTRY_STRUCT.iter_unpack(self._file.read_at(size, offset))
        return self._texts.match(
            (IndexEntry(*fields) for fields in page if fields[0] == key), text
        )

    def close(self) -> None:
        self._file.close()
