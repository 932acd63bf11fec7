"""Helpers for vectorized processing of size-bounded batch slices."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadbay.tasks import Batches

# Vectorized processing needs working memory of about 20 times the input text size.
SLICE_BYTES = 8 * 2**20


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes of ``column`` and at least one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        total_bytes = int(lengths.sum(dtype=np.int64))
        bytes_per_slice = total_bytes // (total_bytes // size + 1) + 1
        for start, end in find_runs(
            (np.cumsum(lengths, dtype=np.int64) - lengths) // bytes_per_slice
        ):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return (
        list(zip([0, *boundaries], [*boundaries, len(values)])) if len(values) else []
    )


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key and its indices, both ascending. Keys are small non-negative ints."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in find_runs(keys[order]):
        yield int(keys[order[start]]), order[start:end]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    blanks_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    words = word_lists.values if is_word.all() else word_lists.values.filter(is_word)
    return words.dictionary_encode(), offsets - blanks_before
