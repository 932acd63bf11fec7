"""A Bloom filter of 64-bit hashes, built with Spark and small enough to broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.storage import materialize_with_metric
from loadbay.tasks import Batches, Output, map_batches

# 32 MiB. Exceeding capacity raises the false positive rate but never causes false negatives.
MAX_BITS = 2**28

_MIN_BITS = 2**20
_BITS_PER_KEY = 64
_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build a filter from a DataFrame with a single column of hashes."""
        keys, num_keys = materialize_with_metric(keys.distinct(), F.count("*"))
        num_bits = min(
            max(1 << (num_keys * _BITS_PER_KEY).bit_length(), _MIN_BITS), MAX_BITS
        )

        def compute_masks(batches: Batches) -> Iterator[Output]:
            for batch in batches:
                for probe in range(_NUM_HASHES):
                    positions = _bit_positions(batch[0].to_numpy(), probe, num_bits)
                    yield {"word": positions >> 6, "mask": 1 << (positions & 63)}

        partial_masks = map_batches(keys, compute_masks, "word bigint, mask bigint")
        word_indices, masks = (
            partial_masks.groupBy("word").agg(F.bit_or("mask")).toArrow().columns
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[word_indices.to_numpy()] = masks.to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        might_contain = self._is_set(keys, 0)
        for probe in range(1, _NUM_HASHES):
            might_contain[might_contain] = self._is_set(keys[might_contain], probe)
        return might_contain

    def _is_set(self, keys: np.ndarray, probe: int) -> np.ndarray:
        positions = _bit_positions(keys, probe, 64 * len(self.words))
        return (self.words.take(positions >> 6) >> (positions & 63) & 1).astype(bool)


def _bit_positions(keys: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return ((keys >> 32) + probe * (keys | 1)) & (num_bits - 1)
