"""Store a tokenized corpus as wavelet matrices, with one compressed file per document shard.

Each file contains magic bytes followed by packed arrays: document ids, document lengths, the
alphabet and the bit planes. The ``manifest`` table lists the files and their start offsets in the
corpus. Range reads, token counts and occurrence lookups all run against these same files.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.files import unique_attempt_name, read_file, write_file
from loadbay.llm.arrays import SLICE_BYTES, lengths_to_offsets, slice_batches
from loadbay.llm.documents import select_texts
from loadbay.llm.packed import pack, unpack
from loadbay.llm.tokenizing import Encoding
from loadbay.llm.wavelet import BitPlane, WaveletMatrix
from loadbay.operators.ordering import Ordering, sum_before, with_running_aggregates
from loadbay.session import get_shuffle_partitions
from loadbay.storage import SharedPath, materialize
from loadbay.tasks import Batches, Output, map_batches, iter_batch_rows

MAGIC_BYTES = b"LBWM0001"

_SHARDS_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, file_bytes bigint"


@dataclass(frozen=True)
class TokenShard:
    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        planes = (plane.content for plane in self.tokens.planes)
        return MAGIC_BYTES + pack(
            self.doc_ids, self.lengths, self.tokens.alphabet, *planes
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenShard":
        if not content.startswith(MAGIC_BYTES):
            raise ValueError("not a token shard")
        doc_ids, lengths, alphabet, *planes = unpack(content.removeprefix(MAGIC_BYTES))
        n_tokens = int(lengths.sum())
        return cls(
            doc_ids,
            lengths,
            WaveletMatrix(alphabet, [BitPlane(p, n_tokens) for p in planes]),
        )


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``. Positions are 0-based, corpus-wide token offsets."""

    folder: SharedPath

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: SharedPath,
        encoding: Encoding,
        shard_text_bytes: int = SLICE_BYTES,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new folder, sorted by ``doc_id``, then text.

        Documents are never split across shards, regardless of length. A null or empty text is
        stored as just the end-of-text token, and duplicate rows are preserved. Rows with a null id
        are skipped, other columns are ignored, and empty input produces a store with no shards.
        """
        sort_columns = ("doc_id", "text")
        sorted_documents = (
            select_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions(*sort_columns)
        )
        write_partition = partial(
            _write_shards, folder=str(folder), encoding=encoding, size=shard_text_bytes
        )
        shards = materialize(
            map_batches(sorted_documents, write_partition, _SHARDS_SCHEMA)
        )
        partition_id = F.substring_index("file", "-", 1).cast("bigint")
        manifest = with_running_aggregates(
            shards, Ordering((), ("file",), partition_id), start=sum_before("n_tokens")
        )
        materialize(manifest, folder / "manifest")
        return cls(folder)

    def manifest(self) -> DataFrame:
        return self.folder.spark.read.parquet(str(self.folder / "manifest"))

    def documents(self) -> DataFrame:
        """Return each document's ``start`` offset and ``token_ids`` (little-endian uint32 bytes)."""

        def decode(shard: TokenShard, shard_start: int) -> Output:
            offsets = lengths_to_offsets(shard.lengths)
            tokens_per_doc = np.split(
                shard.tokens.decode().astype("<u4", copy=False), offsets[1:-1]
            )
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": shard.lengths,
                "token_ids": [token_ids.tobytes() for token_ids in tokens_per_doc],
            }

        return self._ask(
            decode, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the token id at each position in ``[start, end)``, reading only overlapping shards."""

        def read_range(shard: TokenShard, shard_start: int) -> Output:
            local_positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.tokens))
            )
            return {
                "position": shard_start + local_positions,
                "token_id": shard.tokens.access(local_positions),
            }

        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._ask(read_range, "position bigint, token_id bigint", overlaps_range)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the occurrences of each given token id in the corpus."""

        def count_tokens(shard: TokenShard, _: int) -> Output:
            return [
                (token_id, shard.tokens.count(token_id)) for token_id in set(token_ids)
            ]

        shard_counts = self._ask(count_tokens, "token_id bigint, occurrences bigint")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and ``offset`` in that document."""

        def locate(shard: TokenShard, shard_start: int) -> Output:
            local_positions = shard.tokens.positions(token_id)
            offsets = lengths_to_offsets(shard.lengths)
            doc_indices = np.searchsorted(offsets, local_positions, side="right") - 1
            return {
                "position": shard_start + local_positions,
                "doc_id": shard.doc_ids[doc_indices],
                "offset": local_positions - offsets[doc_indices],
            }

        return self._ask(locate, "position bigint, doc_id bigint, offset bigint")

    def _ask(
        self,
        query_fn: Callable[[TokenShard, int], Output],
        schema: str,
        shard_filter: Column | str = "true",
    ) -> DataFrame:
        folder = str(self.folder)

        def query_shards(batches: Batches) -> Iterator[Output]:
            for batch in batches:
                for filename, shard_start in iter_batch_rows(batch):
                    yield query_fn(
                        TokenShard.from_bytes(read_file(f"{folder}/{filename}")),
                        shard_start,
                    )

        shards = self.manifest().filter(shard_filter).select("file", "start")
        repartitioned = shards.repartition(get_shuffle_partitions(self.folder.spark))
        return map_batches(repartitioned, query_shards, schema)


def _write_shards(
    batches: Batches, folder: str, encoding: Encoding, size: int
) -> Iterator[Output]:
    attempt_name = unique_attempt_name()
    for shard_index, batch in enumerate(slice_batches(batches, size=size)):
        content, n_tokens = _encode_shard(batch, encoding)
        filename = f"{attempt_name}-{shard_index:08d}.wavelet"
        doc_ids = batch["doc_id"]
        write_file(f"{folder}/{filename}", content)
        yield [
            (filename, doc_ids[0].as_py(), doc_ids[-1].as_py(), n_tokens, len(content))
        ]


def _encode_shard(batch: pa.RecordBatch, encoding: Encoding) -> tuple[bytes, int]:
    token_ids, offsets = encoding.encode(batch["text"])
    shard = TokenShard(
        batch["doc_id"].to_numpy(), np.diff(offsets), WaveletMatrix.of(token_ids)
    )
    return shard.to_bytes(), len(token_ids)
