"""Extract (context, token) bigrams from texts and assign them to shards."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loadbay.llm.arrays import slice_batches, split_words
from loadbay.session import get_shuffle_partitions
from loadbay.storage import materialize_with_metric
from loadbay.tasks import Batches, Output, map_batches

# Minimum fraction of all tokens for a word to be frequent, so at most 2 ** 22 words qualify.
FREQUENT_WORD_THRESHOLD = 2**-22
# The end-of-text token, also used as the context of a text's first token.
BOUNDARY_KEY = 0

_HASHED_FLAG = np.uint64(1 << 63)
_MIN_TOKENS_PER_SHARD = 50_000
_CONTEXTS_PER_SHARD = 16


def fibonacci_hash(keys: np.ndarray, modulus: np.ndarray | int) -> np.ndarray:
    """Distribute keys evenly over ``[0, modulus)`` using Fibonacci hashing."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return mixed.view(np.int64) % modulus


@dataclass(frozen=True)
class Bigrams:
    """Flattened bigrams of a batch of texts. ``context`` and ``word`` are indices into ``keys``."""

    keys: np.ndarray
    context: np.ndarray
    word: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ShardLayout:
    """Maps each word to a 64-bit key and each bigram to a shard.

    Rare words are keyed by hash and frequent words by rank, which compresses better. Bigrams are
    sharded by context, except that hot contexts are salted across ``ways`` shards.
    """

    shards: int
    hashes: np.ndarray
    ranks: np.ndarray
    ways: np.ndarray

    @classmethod
    def measure(cls, texts: DataFrame, tokens_per_shard: int) -> "ShardLayout":
        partial_counts = map_batches(
            texts.select("text"), _count_words, "hash bigint, tokens bigint"
        )
        word_counts = partial_counts.groupBy("hash").agg(
            F.sum("tokens").alias("tokens")
        )
        word_counts, total_tokens = materialize_with_metric(
            word_counts, F.sum("tokens")
        )
        parallelism = min(
            get_shuffle_partitions(texts.sparkSession),
            total_tokens // _MIN_TOKENS_PER_SHARD,
        )
        num_shards = max(1, parallelism, math.ceil(total_tokens / tokens_per_shard))

        is_frequent = (F.col("tokens") >= total_tokens * FREQUENT_WORD_THRESHOLD) | (
            F.col("hash") == BOUNDARY_KEY
        )
        frequent = word_counts.dropna().filter(is_frequent).toArrow()
        hashes = frequent["hash"].to_numpy().view(np.uint64)
        counts = frequent["tokens"].to_numpy()
        rank_order = np.lexsort((hashes, -counts, hashes != BOUNDARY_KEY))
        hashes = hashes[rank_order]
        counts = counts[rank_order]
        salt_counts = np.ceil(
            counts / max(total_tokens, 1) * num_shards * _CONTEXTS_PER_SHARD
        ).clip(1, num_shards)
        ranks = np.argsort(hashes).astype(np.uint32)
        return cls(
            num_shards, hashes[ranks], ranks, np.append(salt_counts, 1).astype(np.int32)
        )

    def read(self, texts: pa.Array) -> Bigrams:
        hashes, indices, offsets = _hash_words(texts)
        lookup_indices = np.searchsorted(self.hashes, hashes).clip(
            max=len(self.hashes) - 1
        )
        keys = np.where(
            self.hashes[lookup_indices] == hashes, self.ranks[lookup_indices], hashes
        )
        word_indices = np.insert(indices, offsets[1:], len(keys))
        keys = np.append(keys, np.uint64(BOUNDARY_KEY))
        return Bigrams(
            keys, np.roll(word_indices, 1), word_indices, np.diff(offsets) + 1
        )

    def ways_of(self, keys: np.ndarray) -> np.ndarray:
        return self.ways[np.minimum(keys, len(self.ways) - 1)]

    def shard_of(
        self, keys: np.ndarray, context: np.ndarray, word: np.ndarray
    ) -> np.ndarray:
        mixed = fibonacci_hash(keys, 2**30).astype(np.int32)
        return (
            mixed[context] + mixed[word] % self.ways_of(keys)[context]
        ) % self.shards


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return hashes | _HASHED_FLAG, words.indices.to_numpy(), offsets


def _count_words(batches: Batches) -> Iterator[Output]:
    """Count words per slice. Singletons are treated as rare and aggregated under a null hash."""
    for batch in slice_batches(batches):
        hashes, indices, _ = _hash_words(batch["text"])
        counts = np.bincount(indices)
        yield {"hash": hashes[counts > 1].view(np.int64), "tokens": counts[counts > 1]}
        yield [(BOUNDARY_KEY, len(batch)), (None, int((counts == 1).sum()))]
