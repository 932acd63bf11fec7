import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.llm import simhash
from loadbay.llm.vantage_tree import VantagePointTree, forest_bounds
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_words,
    documents,
    documents_with_ids,
    generate_text,
    table,
)


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def reference_simhash(text: str) -> int:
    words = ascii_words(text)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    rows: list[tuple[int, int]], max_bits: int
) -> list[tuple[int, int, int]]:
    points = np.array([fingerprint for _, fingerprint in rows], np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_bits
    labels = np.array([doc_id for doc_id, _ in rows])
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return sorted(
        (doc_id, to_signed_int64(f), label)
        for (doc_id, f), label in zip(rows, labels.tolist())
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprint chains that flip up to six bits per step, plus one dense cluster."""
    rng, points = random.Random(4), [0, 2**64 - 1]
    while len(points) < count:
        start = rng.choice([rng.getrandbits(64), points[-1], points[-1], points[1]])
        points.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return points


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4, 5])
def test_trees_find_all_near_pairs_without_exhaustive_search(max_bits):
    points = np.unique(np.array(generate_clustered_fingerprints(3000), np.uint64))
    actual_pairs, comparisons = set(), 0
    for bounds in forest_bounds(max_bits):
        tree = VantagePointTree(points, bounds, leaf_size=4)
        actual_pairs |= {
            tuple(pair)
            for pairs in tree.neighbours(points)
            for pair in pairs.T.tolist()
        }
        routed = tree.route(points, overlap=True)
        comparisons += sum(
            len(queries) * len(tree.leaves[leaf]) for leaf, queries in routed
        )
    expected_indices = np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_bits
    )
    assert actual_pairs == set(map(tuple, points[expected_indices].tolist()))
    assert comparisons < len(points) ** 2 / 4


def test_tree_splits_points_with_identical_masked_bits():
    bounds = forest_bounds(4)[0]
    points = np.array(generate_clustered_fingerprints(500), np.uint64) | bounds[0].mask
    assert max(map(len, VantagePointTree(points, bounds, leaf_size=4).leaves)) <= 4


@pytest.mark.parametrize("max_bits", [1, 4])
def test_groups_near_duplicates_across_shards(spark, max_bits):
    rows = list(enumerate(generate_clustered_fingerprints(1500)))
    fingerprints_df = table(
        spark,
        [(n, to_signed_int64(f)) for n, f in rows],
        "doc_id bigint, fingerprint bigint",
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df.select("doc_id", "fingerprint"), max_bits, 150
    )
    assert collect_sorted_rows(groups_df) == reference_groups(rows, max_bits)


def test_document_fingerprints_and_groups_match_reference(spark):
    rng = random.Random(5)
    base_text = generate_text(rng, 900)
    rows = [
        (
            n,
            (
                f"{base_text} {generate_text(rng, 2)}"
                if n % 3
                else generate_text(rng, n + 1)
            ),
        )
        for n in range(30)
    ]
    rows += [*EDGE_CASE_DOCUMENTS, (1, f"{base_text} under a used id")]
    corpus_df = documents(spark, rows)
    expected = reference_groups(
        [(n, reference_simhash(text)) for n, text in documents_with_ids(rows)], 4
    )
    assert (
        collect_sorted_rows(simhash.find_near_duplicates(corpus_df).drop("text_hash"))
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(group,) for *_, group in expected}
    )
    assert len({group for *_, group in expected}) < 20


def test_shingle_hash_matches_spark_xxhash64(spark):
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("two wörds"))).first()[0]
    assert simhash.simhash(" Two\twörds\n".encode(), 4) == spark_hash


def test_drop_near_duplicates_handles_empty_corpus(spark):
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents(spark, []))) == []
