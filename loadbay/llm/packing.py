"""Pack documents into training sequences by shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
built only from the histogram of piece lengths, so its size depends on the sequence length rather
than the corpus size. Each piece is assigned a slot by its rank among pieces of the same length.
"""

import math
import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import lengths_to_offsets, slice_batches
from loadbay.llm.documents import select_texts
from loadbay.llm.tokenizing import Encoding
from loadbay.operators.ordering import Ordering, count_before, with_running_aggregates
from loadbay.session import default_settings
from loadbay.storage import materialize
from loadbay.tasks import Batches, Output, map_batches

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
# Spark's default codec only compresses repeated byte sequences, which are rare in token ids.
_TOKEN_IDS_SPARK_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_SLOT_COLUMNS = (
    "taken length skipped first_rank end_rank first_sequence first_offset repeats"
).split()
_MAX_BROADCAST_SLOTS = 1_000_000


class PackSegment(NamedTuple):
    """``length`` tokens at offset ``skipped`` in same-length pieces, starting at ``first_rank``."""

    length: int
    piece_length: int
    skipped: int = 0
    first_rank: int = 0


PackingPlan = list[tuple[tuple[PackSegment, ...], int]]


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = 1024,
    max_padding: float = 0.005,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Documents are split every ``capacity`` tokens, and further only where the padding ratio would
    otherwise exceed ``max_padding``. A piece covers ``length`` of the document's ``doc_tokens``
    tokens, beginning at ``start``, and stores them in ``token_ids`` as the encoding's ``id_type``.
    Sequence ids are consecutive from 0.

    An empty or null text contains only the end token, and duplicate rows are packed separately.
    Ties in length are broken by hash, so the result is independent of input order. Rows with a
    null id and extra columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    tokenize = partial(_tokenize_and_split, encoding=encoding, capacity=capacity)
    with default_settings(spark, _TOKEN_IDS_SPARK_CONF):
        pieces = materialize(
            map_batches(select_texts(documents), tokenize, _PIECES_SCHEMA)
        )
    histogram = dict(pieces.groupBy("length").count().collect())

    # Lengths can be heavily skewed. Using sqrt(n) blocks keeps both block size and count small.
    num_blocks = math.isqrt(max(histogram.values(), default=0)) + 1
    block = F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_blocks))
    order = Ordering(("length",), ("doc_id", "start", "doc_tokens", "token_ids"), block)
    ranked = with_running_aggregates(pieces, order, rank=count_before())

    plan = shortest_pack_first(histogram, capacity, max_padding)
    slot_rows = np.array(list(_iter_slots(plan)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = spark.createDataFrame(pa.table(list(slot_rows.T), names=_SLOT_COLUMNS))
    slots = slots.hint(
        "broadcast" if len(slot_rows) <= _MAX_BROADCAST_SLOTS else "merge"
    )
    width = encoding.id_bytes
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            "doc_tokens",
            f"substring(token_ids, int(skipped * {width} + 1), int(taken * {width})) AS token_ids",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * taken AS offset",
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan of segment patterns, each with its sequence count.

    Segments are placed longest first, always into the packs with the most free space. Segments
    that do not fit open new packs while ``max_padding`` allows it. After that they are split to
    fit, and the remainders are requeued with the shorter lengths.
    """
    full_packs = sum(length * count for length, count in histogram.items()) / capacity
    pack_budget = max(
        math.ceil(full_packs), int(full_packs / max(1 - max_padding, 1 / capacity))
    )
    queue = sorted(
        (PackSegment(length, length), count) for length, count in histogram.items()
    )
    packs: dict[int, PackingPlan] = defaultdict(list)
    while queue:
        segment, num_pending = queue.pop()
        num_unsplit = num_pending
        while num_pending:
            free_space = max(packs, default=0)
            if free_space < segment.length and pack_budget:
                repeats = min(capacity // segment.length, num_pending)
                num_opened = min(num_pending // repeats, pack_budget)
                packs[capacity - repeats * segment.length].append(
                    ((segment,) * repeats, num_opened)
                )
                num_pending = num_pending - repeats * num_opened
                pack_budget = pack_budget - num_opened
                continue
            pattern, num_extended = _pop_packs(packs, free_space, num_pending)
            placed = segment
            num_pending = num_pending - num_extended
            if free_space < segment.length:
                num_unsplit -= num_extended
                placed = segment._replace(
                    length=free_space, first_rank=segment.first_rank + num_unsplit
                )
                remainder = placed._replace(
                    length=segment.length - free_space,
                    skipped=segment.skipped + free_space,
                )
                insort(queue, (remainder, num_extended))
            packs[free_space - placed.length].append(((*pattern, placed), num_extended))
    return [pack for free_space in sorted(packs) for pack in packs[free_space]]


def with_checksums(pieces: DataFrame, encoding: Encoding) -> DataFrame:
    """Add ``ids_crc32``, computed over the token ids as 32-bit integers regardless of stored type."""

    def add_checksums(batches: Batches) -> Iterator[Output]:
        for batch in slice_batches(batches, "token_ids"):
            buffers = batch["token_ids"].to_pylist()
            id_arrays = (np.frombuffer(buffer, encoding.id_type) for buffer in buffers)
            checksums = [zlib.crc32(ids.astype("<u4")) for ids in id_arrays]
            yield {
                **dict(zip(batch.column_names, batch.columns)),
                "ids_crc32": checksums,
            }

    checksummed = map_batches(
        pieces, add_checksums, f"{pieces.schema.toDDL()}, ids_crc32 bigint"
    )
    return checksummed.select(*pieces.columns[:3], "ids_crc32", *pieces.columns[3:])


def assemble_sequences(
    pieces: DataFrame, encoding: Encoding, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and its pieces' ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, encoding.id_type).tobytes())
    padded = F.rpad(concatenated, capacity * encoding.id_bytes, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("token_ids"),
    )


def _tokenize_and_split(
    batches: Batches, encoding: Encoding, capacity: int
) -> Iterator[Output]:
    for batch in slice_batches(batches):
        ids, offsets = encoding.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        start = (
            np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
        ) * capacity
        bounds = np.append(offsets[doc_idx] + start, len(ids))
        buffers = [
            None,
            pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_idx],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }


def _pop_packs(
    packs: dict[int, PackingPlan], free_space: int, max_count: int
) -> tuple[tuple[PackSegment, ...], int]:
    """Pop up to ``max_count`` packs of a single pattern with ``free_space`` tokens left."""
    pattern, count = packs[free_space].pop()
    if count > max_count:
        packs[free_space].append((pattern, count - max_count))
    elif not packs[free_space]:
        del packs[free_space]
    return pattern, min(count, max_count)


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each run of identical segments in a pattern, with its piece rank range."""
    ranks_used: dict[PackSegment, int] = defaultdict(int)
    first_sequence = 0
    for pattern, count in plan:
        offset = 0
        for segment, run in groupby(pattern):
            repeats = len(list(run))
            first_rank = segment.first_rank + ranks_used[segment]
            yield *segment[
                :3
            ], first_rank, first_rank + repeats * count, first_sequence, offset, repeats
            ranks_used[segment] += repeats * count
            offset += repeats * segment.length
        first_sequence += count
