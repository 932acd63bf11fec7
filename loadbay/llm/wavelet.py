"""NumPy implementation of the wavelet matrix of Claude, Navarro and Ordóñez (2015).

A sequence of ids is stored as one bit plane per code bit. Between planes, positions are stably
partitioned so that those with a 0 bit come first. Rank and select queries can then map a position
to its id, and an id to its positions, without decoding the whole sequence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loadbay.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector with rank and select. Its prefix counts are built lazily and not persisted."""

    def __init__(self, content: np.ndarray, size: int):
        self.content, self.size = content, size

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.content, count=self.size, bitorder="little").view(
            bool
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.content[positions >> 3] >> (positions & 7) & 1).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = np.unpackbits(
            self._words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        running_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return word_indices * 64 + (
            running_counts > (ranks - prefix_counts[word_indices])[:, None]
        ).argmax(axis=1)

    def down(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bit`` to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bit, self._zeros + ones, positions - ones)

    def up(self, bit: bool, positions: np.ndarray) -> np.ndarray:
        """Map positions in the next plane back to this one, inverting ``down``."""
        return self.select(bit, positions - self._zeros if bit else positions)

    @cached_property
    def _words(self) -> np.ndarray:
        return np.pad(self.content, (0, 8 - len(self.content) % 8 + 8)).view("<u8")

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    @property
    def _zeros(self) -> int:
        return self.size - int(self._ones_before[-1])


@dataclass(frozen=True)
class WaveletMatrix:
    """Encodes each id as its index in ``alphabet``, which is sorted by descending frequency.

    This uses only as many planes as the distinct ids require, and keeps the high-order planes
    compressible.
    """

    alphabet: np.ndarray
    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        alphabet = distinct_ids[
            np.argsort(-counts[distinct_ids], kind="stable")
        ].astype(np.uint32)
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane(np.packbits(bits, bitorder="little"), len(ids)))
            if level:
                codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet, planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def decode(self) -> np.ndarray:
        """Decode all ids by reversing the stable partitions, starting from the last plane."""
        dtype = np.min_scalar_type(2 ** len(self.planes) - 1)
        codes = self.planes[-1].bits().astype(dtype)
        for level, plane in enumerate(reversed(self.planes[:-1]), start=1):
            bits, partitioned_codes = plane.bits(), codes
            zero_positions = np.flatnonzero(~bits)
            codes = np.empty_like(partitioned_codes)
            codes[zero_positions] = partitioned_codes[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = partitioned_codes[len(zero_positions) :] | (
                1 << level
            )
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes * 2 + bits
            positions = plane.down(bits, positions)
        return self.alphabet[codes]

    def count(self, token_id: int, end: int | None = None) -> int:
        """Count the occurrences of an id, optionally only those before position ``end``."""
        return len(self._last_range(self._code_bits(token_id), end))

    def positions(self, token_id: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        bits = self._code_bits(token_id)
        positions = np.array(self._last_range(bits), dtype=np.int64)
        for plane, bit in reversed(list(zip(self.planes, bits))):
            positions = plane.up(bit, positions)
        return positions

    def _code_bits(self, token_id: int) -> list[bool]:
        """Return an id's code bits, most significant first, or an empty list if it is absent."""
        codes = np.flatnonzero(self.alphabet == token_id)
        levels = range(len(self.planes) - 1, -1, -1)
        return [bool(code >> level & 1) for code in codes for level in levels]

    def _last_range(self, bits: list[bool], end: int | None = None) -> range:
        """Return the contiguous range that a code's occurrences occupy after the last plane."""
        bounds = np.array([0, len(self) if end is None else end])
        for plane, bit in zip(self.planes, bits):
            bounds = plane.down(bit, bounds)
        return range(*bounds) if bits else range(0)
