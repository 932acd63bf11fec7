"""Exact deduplication using an extendible hash index on shared storage.

Texts are compared byte for byte after ASCII lowercasing and keyed by a prefix of their SHA-256
digest. Keys are partitioned into equal ranges, and one task owns each range and its files.
Duplicates in each input slice are pre-aggregated before the shuffle to avoid skew from hot keys.
"""

import hashlib
import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.files import unique_attempt_name
from loadbay.llm.arrays import slice_batches
from loadbay.llm.documents import (
    select_kept_documents,
    select_texts_with_hash,
    select_texts,
)
from loadbay.llm.extendible_hash import IndexReader, IndexWriter
from loadbay.operators.joins import skew_safe_join
from loadbay.session import get_shuffle_partitions
from loadbay.storage import SharedPath, materialize, new_run_folder
from loadbay.tasks import Batches, Output, iter_rows, map_batches, iter_batch_rows

# Each shard's task uses about 0.5 KB of memory per distinct text.
DOCUMENTS_PER_SHARD = 500_000

_ROUTED_SCHEMA = (
    "owner int, key bigint, digest binary, text binary, keep_id bigint, copies bigint"
)
_DUPLICATE_GROUPS_SCHEMA = "digest binary, keep_id bigint, group_size bigint"
_ROWS_PER_OUTPUT = 10_000


@dataclass(frozen=True)
class TextIndex:
    """Index of a corpus's distinct texts in ``folder``, with one row per text in ``classes``."""

    folder: SharedPath
    owners: int
    key_bits: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: SharedPath,
        bucket_keys: int = 64,
        key_bits: int = 63,
    ) -> "TextIndex":
        """Index all documents in a new folder. Fewer ``key_bits`` only lengthen collision chains."""
        min_shards = math.ceil(documents.count() / DOCUMENTS_PER_SHARD)
        index = cls(
            folder, max(min_shards, get_shuffle_partitions(folder.spark)), key_bits
        )
        insert = partial(_insert, folder=str(folder), bucket_keys=bucket_keys)
        schema = f"{_DUPLICATE_GROUPS_SCHEMA}, owner int, file string"
        groups = map_batches(index._route(documents), insert, schema)
        materialize(groups, folder / "classes")
        (folder / "layout").write_text(f"{index.owners} {key_bits}")
        return index

    @classmethod
    def open(cls, folder: SharedPath) -> "TextIndex":
        return cls(folder, *map(int, (folder / "layout").read_text().split()))

    def classes(self) -> DataFrame:
        return self.folder.spark.read.parquet(str(self.folder / "classes"))

    def find(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose text is already indexed, with the matching ``keep_id``."""
        files = dict(self.classes().select("owner", "file").distinct().collect())
        paths = {shard: f"{self.folder}/{file}" for shard, file in files.items()}
        matches = map_batches(
            self._route(documents),
            partial(_probe_index, paths=paths),
            _DUPLICATE_GROUPS_SCHEMA,
        )
        return skew_safe_join(
            _compute_digests(documents), matches.distinct(), ["digest"]
        ).drop("digest")

    def _route(self, documents: DataFrame) -> DataFrame:
        preaggregate = partial(
            _preaggregate_duplicates, owners=self.owners, key_bits=self.key_bits
        )
        routed = map_batches(select_texts(documents), preaggregate, _ROUTED_SCHEMA)
        return routed.repartitionById(self.owners, "owner").drop("owner")


def find_exact_duplicates(
    documents: DataFrame, index: TextIndex | None = None
) -> DataFrame:
    """Return one row per document with the ``keep_id`` and ``group_size`` of its duplicate group.

    ``keep_id`` is the group's highest ``doc_id``, and ``kept`` flags the rows with that ID. Pass
    ``index`` to reuse an index already built from the same documents.

    Texts are compared in full. Null and empty texts form one group, and duplicate rows each count.
    Rows with a null ``doc_id`` and extra columns are ignored. Empty input yields no rows.
    """
    index = index or TextIndex.build(
        documents, new_run_folder(documents.sparkSession, "texts")
    )
    duplicates = (
        index.classes()
        .filter("group_size > 1")
        .select("digest", "keep_id", "group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_safe_join(
        _compute_digests(documents), duplicates, ["digest"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one full row with the highest ``doc_id`` per group."""
    return select_kept_documents(documents, find_exact_duplicates(documents))


def _normalize_texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(batch["text"]).cast(pa.large_binary()).to_pylist()


def _compute_digests(documents: DataFrame) -> DataFrame:
    def hash_texts(batches: Batches) -> Iterator[Output]:
        for batch in slice_batches(batches):
            digests = [
                hashlib.sha256(text).digest() for text in _normalize_texts(batch)
            ]
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": digests,
            }

    schema = "doc_id bigint, text_hash bigint, digest binary"
    return map_batches(select_texts_with_hash(documents), hash_texts, schema)


def _preaggregate_duplicates(
    batches: Batches, owners: int, key_bits: int
) -> Iterator[Output]:
    for batch in slice_batches(batches):
        doc_ids_by_text: dict[bytes, list[int]] = {}
        for text, doc_id in zip(_normalize_texts(batch), batch["doc_id"].to_pylist()):
            doc_ids_by_text.setdefault(text, []).append(doc_id)
        rows = []
        for text, doc_ids in doc_ids_by_text.items():
            digest = hashlib.sha256(text).digest()
            key = int.from_bytes(digest[:8]) >> (64 - key_bits)
            rows.append(
                (
                    key * owners >> key_bits,
                    key,
                    digest,
                    text,
                    max(doc_ids),
                    len(doc_ids),
                )
            )
        yield rows


def _insert(batches: Batches, folder: str, bucket_keys: int) -> Iterator[Output]:
    shard = TaskContext.get().partitionId()
    file = unique_attempt_name()
    index = IndexWriter(f"{folder}/{file}", bucket_keys)
    for row in iter_rows(slice_batches(batches)):
        index.add(*row)
    if any(index.entries()):
        index.save()
    rows = ((e.digest, e.keep_id, e.group_size, shard, file) for e in index.entries())
    while output := list(islice(rows, _ROWS_PER_OUTPUT)):
        yield output


def _probe_index(batches: Batches, paths: dict[int, str]) -> Iterator[Output]:
    if path := paths.get(TaskContext.get().partitionId()):
        with closing(IndexReader(path)) as index:
            for batch in slice_batches(batches):
                matches = (
                    index.find(*row)
                    for row in iter_batch_rows(batch.select(["key", "text"]))
                )
                yield [
                    (entry.digest, entry.keep_id, entry.group_size)
                    for entry in matches
                    if entry
                ]
