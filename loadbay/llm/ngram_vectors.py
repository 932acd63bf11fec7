"""Sparse TF-IDF vectors of hashed character n-grams, and spherical k-means clustering."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3

_CHARACTERS_PER_STEP = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 8


class Vector(NamedTuple):
    features: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vector":
        """Convert counts to L2-normalised sublinear TF-IDF weights."""
        weights = (1 + np.log(self.values)) * idf[self.features]
        return Vector(self.features, weights / np.linalg.norm(weights))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each column of ``centroids``."""
        return self.values @ centroids.take(self.features, axis=0)


def count_ngrams(text: str) -> Vector:
    """Count the hashed character n-grams of lowercased words delimited by single spaces.

    Returns an empty vector if the text has no letters.
    """
    if not any(map(str.isalpha, text)):
        return Vector(np.empty(0, np.uint32), np.empty(0, np.float32))
    chunk_starts = range(0, len(text), _CHARACTERS_PER_STEP)
    hashed_chunks = (
        _hash_ngrams(text[start : start + _CHARACTERS_PER_STEP])
        for start in chunk_starts
    )
    if len(text) * MAX_NGRAM_LENGTH < NUM_FEATURES:
        features, counts = np.unique(next(hashed_chunks), return_counts=True)
    else:
        totals = sum(
            np.bincount(chunk, minlength=NUM_FEATURES) for chunk in hashed_chunks
        )
        features = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return Vector(features, counts.astype(np.float32))


def fit_spherical_kmeans(vectors: Sequence[Vector], clusters: int) -> np.ndarray:
    """Fit spherical k-means with k-means++ seeding and return centroids as unit-norm columns."""
    rng = np.random.default_rng(0)
    centroids = _compute_unit_centroids(vectors, np.zeros(len(vectors), int))
    # Weight by feature count, as short texts are far from every centroid and make poor seeds.
    feature_counts = np.array([len(vector.features) for vector in vectors])
    for _ in range(min(clusters, len(vectors)) - 1):
        weights = (
            feature_counts
            * np.array([1 - v.cosines(centroids).max() for v in vectors]) ** 2
            + 1e-12
        )
        seed = vectors[rng.choice(len(vectors), p=weights / weights.sum())]
        centroids = np.hstack(
            [centroids, _compute_unit_centroids([seed], np.zeros(1, int))]
        )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = [vector.cosines(centroids).argmax() for vector in vectors]
        centroids = _compute_unit_centroids(
            vectors, np.unique(assignments, return_inverse=True)[1]
        )
    return centroids


def _compute_unit_centroids(
    vectors: Sequence[Vector], assignments: np.ndarray
) -> np.ndarray:
    sums = np.zeros((NUM_FEATURES, assignments.max() + 1), np.float32)
    for vector, cluster_id in zip(vectors, assignments):
        sums[vector.features, cluster_id] += vector.values
    return sums / np.linalg.norm(sums, axis=0)


def _hash_ngrams(text: str) -> np.ndarray:
    code_points = _build_letter_lookup().take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    is_letter = code_points != ord(" ")
    code_points = code_points.compress(is_letter | np.append(True, is_letter[:-1]))
    ngrams = [code_points * _HASH_MULTIPLIER]
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngrams[-1][:-1]
        ngrams.append(
            ((prefixes ^ prefixes >> 15) + code_points[prefix_length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(ngrams) >> (32 - FEATURE_BITS)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that keeps letters and marks and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = map(unicodedata.category, map(chr, range(len(code_points))))
    return np.where(
        [category[0] in "LM" for category in categories], code_points, ord(" ")
    )
