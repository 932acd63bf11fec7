"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

The top levels of each tree partition the distinct fingerprints into shards. A fingerprint is a
member of one shard and is also sent as a query (a "visitor") to other shards whose boundary it is
near. One task per shard builds the rest of the tree, queries it with the members and visitors, and
keeps only the edges needed to preserve connectivity.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.llm.arrays import lengths_to_offsets, slice_batches
from loadbay.llm.documents import select_kept_documents, select_texts_with_hash
from loadbay.llm.vantage_tree import VantagePointTree, forest_bounds
from loadbay.operators.components import (
    connected_components,
    union_find_roots,
    relabel_nodes,
)
from loadbay.operators.joins import skew_safe_join
from loadbay.storage import materialize, materialize_with_metric
from loadbay.tasks import Batches, Output, iter_rows, map_batches

HASH_SEED = 42
# Routing trees are built from a sample, which affects shard balance but never the results.
SAMPLE_PER_SHARD = 64
MAX_SAMPLE = 2**20

_LEAF_SIZE = 64
_POINTS_PER_ROUTING = 2**18
_QUERIES_PER_SEARCH = 2**15
_MAX_BUFFERED_EDGES = 2**20
_SHINGLES_PER_COUNT = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hash_iter = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    hashes = np.fromiter(hash_iter, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_COUNT].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's ``simhash`` as a ``fingerprint`` column."""

    def fingerprint_batches(batches: Batches) -> Iterator[Output]:
        for batch in slice_batches(batches):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            fingerprints = [simhash(text, shingle_words) for text in texts]
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "fingerprint": fingerprints,
            }

    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return map_batches(select_texts_with_hash(documents), fingerprint_batches, schema)


def group_fingerprints(
    df: DataFrame, max_bits: int = 4, shard_size: int = 2**15
) -> DataFrame:
    """Add ``component_id``, the lowest ``doc_id`` in each row's connected component.

    Fingerprints within Hamming distance ``max_bits`` are connected. They are deduplicated before
    the search. A shard holds about ``shard_size`` distinct fingerprints, or more if the routing
    tree sample would exceed ``MAX_SAMPLE``.
    """
    df = materialize(df)
    min_doc_ids = df.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    distinct_fingerprints, n_fingerprints = materialize_with_metric(
        min_doc_ids, F.count("*")
    )
    routing_trees = _build_routing_trees(
        distinct_fingerprints, n_fingerprints, shard_size, max_bits
    )
    route = partial(
        _route_to_shards, tops=df.sparkSession.sparkContext.broadcast(routing_trees)
    )
    schema = "shard int, tree int, is_visitor boolean, points binary"
    shards = (
        map_batches(distinct_fingerprints.select("fingerprint"), route, schema)
        .repartitionById(sum(len(tree.leaves) for tree in routing_trees), "shard")
        .sortWithinPartitions("is_visitor")
    )
    search = partial(_search_shard, max_bits=max_bits)
    edges = map_batches(shards.drop("shard"), search, "left bigint, right bigint")

    singleton_groups = distinct_fingerprints.withColumn("group", F.col("fingerprint"))
    grouped = relabel_nodes(singleton_groups, "group", connected_components(edges))
    component_ids = grouped.groupBy("group").agg(
        F.min("component_id").alias("component_id")
    )
    component_lookup = skew_safe_join(
        grouped.drop("component_id"), component_ids, ["group"]
    ).drop("group")
    return skew_safe_join(df, component_lookup, ["fingerprint"])


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id`` (its group's lowest ``doc_id``).

    Each text is hashed in full, and a tied SimHash bit is 0. Null and blank texts have fingerprint
    0, which is matched like any other. Duplicate rows are preserved. Rows with a null id are
    skipped, other columns are ignored, and empty input produces empty output.
    """
    return group_fingerprints(compute_fingerprints(documents, shingle_words), max_bits)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one copy of the document with the lowest ``doc_id`` in each near-duplicate group.

    If several texts in a group share that id, the lowest text hash breaks the tie.
    """
    groups = find_near_duplicates(documents, shingle_words, max_bits)
    document_key = F.struct("doc_id", "text_hash")
    representatives = groups.groupBy("component_id").agg(
        F.min(document_key).alias("first")
    )
    joined = skew_safe_join(groups, representatives, ["component_id"])
    return select_kept_documents(
        documents, joined.withColumn("kept", document_key == F.col("first"))
    )


def _build_routing_trees(
    fingerprints: DataFrame, count: int, shard_size: int, max_bits: int
) -> list[VantagePointTree]:
    sample_size = min(math.ceil(count / shard_size) * SAMPLE_PER_SHARD, MAX_SAMPLE)
    sample_key = F.xxhash64("fingerprint") / 2.0**64 + 0.5
    sample_df = (
        fingerprints.select("fingerprint")
        .filter(sample_key * count <= 2 * sample_size)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    sample = sample_df.toArrow()[0].to_numpy().view(np.uint64)
    leaf_size = SAMPLE_PER_SHARD * 3 // 2
    return [
        VantagePointTree(sample, bounds, leaf_size)
        for bounds in forest_bounds(max_bits)
    ]


def _route_to_shards(batches: Batches, tops: Broadcast) -> Iterator[Output]:
    shard_offsets = lengths_to_offsets(
        [len(tree.leaves) for tree in tops.value]
    ).tolist()
    arrays = (batch[0].to_numpy().view(np.uint64) for batch in batches)
    for points in _iter_blocks(arrays, _POINTS_PER_ROUTING):
        for tree_index, (tree, shard_offset) in enumerate(
            zip(tops.value, shard_offsets)
        ):
            primary_leaf = np.empty(len(points), np.int64)
            members, visitor_rows = list(tree.route(points, overlap=False)), []
            for leaf, positions in members:
                primary_leaf[positions] = leaf
            yield [
                (shard_offset + leaf, tree_index, False, points[indices].tobytes())
                for leaf, indices in members
            ]
            # A cross-shard edge can be found from either side, so only query the later shard.
            for leaf, positions in tree.route(points, overlap=True):
                if len(visitors := points[positions[primary_leaf[positions] < leaf]]):
                    visitor_rows.append(
                        (shard_offset + leaf, tree_index, True, visitors.tobytes())
                    )
            yield visitor_rows


def _search_shard(batches: Batches, max_bits: int) -> Iterator[Output]:
    """Find near-duplicate edges in one shard.

    Members must arrive first and are indexed in memory. Visitors are streamed in blocks.
    """
    for (tree_index, is_visitor), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        arrays = (np.frombuffer(points, np.uint64) for *_, points in rows)
        if not is_visitor:
            members = np.concatenate(list(arrays))
            tree = VantagePointTree(
                members, forest_bounds(max_bits)[tree_index], _LEAF_SIZE
            )
            arrays = tree.leaves
        for queries in _iter_blocks(arrays, _QUERIES_PER_SEARCH):
            left, right = _reduce_to_spanning_edges(tree.neighbours(queries)).view(
                np.int64
            )
            yield {"left": left, "right": right}


def _iter_blocks(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Rechunk the arrays into blocks of at most ``2 * size`` points."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            yield from np.array_split(np.concatenate(buffer), n_buffered // size)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _reduce_to_spanning_edges(edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce any number of edges to a forest with the same connected components."""
    buffer = [np.empty((2, 0), np.uint64)]
    n_buffered = 0
    for edges in edge_batches:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered > _MAX_BUFFERED_EDGES:
            buffer = [_to_star_edges(np.hstack(buffer))]
            n_buffered = 0
    return _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    endpoints = pa.array(edges.ravel()).dictionary_encode()
    nodes = endpoints.dictionary.to_numpy()
    roots = nodes[
        union_find_roots(*endpoints.indices.to_numpy().reshape(2, -1), len(nodes))
    ]
    return np.stack([nodes[nodes != roots], roots[nodes != roots]])
