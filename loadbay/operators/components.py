"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a pseudorandom rank and merges it into the lowest-ranked node it
is known to be connected to. The graph shrinks by a constant factor regardless of topology, so long
chains converge in few iterations and the total work is linear.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import skew_safe_join
from loadbay.storage import materialize, materialize_with_metric, new_run_folder

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 100_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` with an edge to another node to its ``component``, a representative node.

    Edges are given by the ``left`` and ``right`` columns. They are processed in arbitrary chunks
    of bounded size, never grouped by node, so high-degree nodes do not cause task skew.
    """
    run_folder = new_run_folder(edges.sparkSession, "components")
    mappings = []
    while True:
        step_folder = run_folder / f"{len(mappings)}"
        edges, edge_count = materialize_with_metric(
            _normalize_edges(edges), F.count("*"), step_folder / "edges"
        )
        chunks = edges.coalesce(max(1, math.ceil(edge_count / edges_per_chunk)))
        mapping = materialize(
            _contract_nodes(chunks, len(mappings), edges_per_chunk),
            step_folder / "merger",
        )
        if edge_count <= edges_per_chunk:
            break
        edges = relabel_nodes(relabel_nodes(edges, "left", mapping), "right", mapping)
        mappings.append(mapping)
    # The last iteration fit in one chunk. Propagate its labels back through the earlier mappings.
    components = mapping
    while mappings:
        composed = relabel_nodes(mappings.pop(), "component", components)
        components = materialize(composed, run_folder / f"{len(mappings)}/components")
    return components


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = skew_safe_join(df, labels, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()


def _contract_nodes(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield from _find_local_components(chunk).to_batches()

    node_type = dict(edges.dtypes)["left"]
    ranks = [
        F.xxhash64(F.lit(seed), side).alias(f"{side}_rank")
        for side in ("left", "right")
    ]
    candidates = edges.select("left", "right", *ranks).mapInArrow(
        label_partition, f"node {node_type}, component {node_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", "rank").alias("component")
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node reachable using only this chunk's edges."""
    endpoints = pa.concat_arrays(
        edges["left"].chunks + edges["right"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    indices = endpoints.indices.to_numpy()
    rank = np.empty(len(nodes), dtype=np.int64)
    rank[indices] = np.concatenate(
        [edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    positions = np.argsort(rank_order)
    roots = rank_order[
        union_find_roots(*positions[indices].reshape(2, -1), len(nodes))[positions]
    ]
    return pa.table(
        {"node": nodes, "component": nodes.take(roots), "rank": rank[roots]}
    )


def union_find_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Run vectorized union-find: link each edge's higher root to the lower, then compress paths."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
