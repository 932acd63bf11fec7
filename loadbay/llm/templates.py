"""Normalize texts into templates, replacing numbers, names and units with typed placeholders.

Templates ignore case, punctuation and whitespace. A word is classified as a name if it never
appears in lowercase in the benchmark and is capitalised in either the benchmark or the input text.
A benchmark word therefore has the same kind in every text, regardless of its case there.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest

from loadbay.llm.arrays import lengths_to_offsets, split_words
from loadbay.llm.bloom import BloomFilter

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed and currency, plus percentages and degrees.
UNITS = """
    mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees
    % percent ° degree degrees
""".split()
# Words that commonly start a sentence or question and are never treated as names.
SENTENCE_STARTERS = """
    a after an and as at before but calculate compute each every find for from given he her his how
    i if in it let on she suppose that the their then there these they this to we what when where
    which who why with you
""".split()

# Scripts written without spaces are tokenized one character at a time.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN_PATTERN = regex.compile(
    rf"\n|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|\p{{N}}+(?:[.,]\p{{N}}+)*|[{_UNSPACED_SCRIPTS}$€£¥%°]",
    regex.V1,
)
# Base of the polynomial rolling hash over tokens. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Tokens:
    """The concatenated word, number and symbol tokens of a batch of texts.

    Tokens are dictionary-encoded: ``places`` holds indices into the ``atoms`` vocabulary.
    """

    atoms: pa.StringArray
    hashes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        # Run the regex once over the distinct whitespace-delimited chunks, not the full texts.
        chunks, chunk_offsets = split_words(texts)
        lines = "\n".join([*chunks.dictionary.to_numpy(zero_copy_only=False), ""])
        matches = pa.array(_TOKEN_PATTERN.findall(lines), pa.string())
        is_separator = pc.equal(matches, "\n").to_numpy(zero_copy_only=False)
        chunk_ends = np.flatnonzero(is_separator)
        encoded_tokens = matches.filter(~is_separator).dictionary_encode()
        chunk_bounds = np.append(0, chunk_ends - np.arange(len(chunk_ends))).astype(
            np.int32
        )
        token_indices = pa.ListArray.from_arrays(
            chunk_bounds, encoded_tokens.indices
        ).take(chunks.indices)
        hashes = _hash_words(encoded_tokens.dictionary.to_numpy(zero_copy_only=False))
        offsets = token_indices.offsets.to_numpy()[chunk_offsets]
        return cls(
            encoded_tokens.dictionary, hashes, token_indices.values.to_numpy(), offsets
        )

    def is_capitalised(self) -> np.ndarray:
        return pc.utf8_is_upper(self._initials()).to_numpy(zero_copy_only=False)

    def is_numeral(self) -> np.ndarray:
        return pc.utf8_is_numeric(self._initials()).to_numpy(zero_copy_only=False)

    def _initials(self) -> pa.StringArray:
        return pc.utf8_slice_codeunits(self.atoms, 0, 1)


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` tokens at ``positions``, keyed by a hash of the span ``[firsts, ends)``."""

    size: int
    positions: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def held_by(self, bloom_filter: BloomFilter) -> "Windows":
        hits = np.flatnonzero(bloom_filter.may_hold(self.keys))
        columns = self.positions, self.firsts, self.ends, self.keys
        return Windows(self.size, *(column[hits] for column in columns))


@dataclass(frozen=True)
class Template:
    """A token sequence stored as each token's kind (``kinds``) and text hash (``values``)."""

    kinds: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, lexicon: BloomFilter) -> "Template":
        """Build a template from ``tokens``. ``lexicon`` holds the benchmark's ``lexicon_keys``."""
        hashes = tokens.hashes
        is_common_word = lexicon.may_hold(hashes) | np.isin(
            hashes, _hash_words(SENTENCE_STARTERS)
        )
        kind_masks = {
            NUMBER: tokens.is_numeral() | np.isin(hashes, _hash_words(NUMBER_WORDS)),
            UNIT: np.isin(hashes, _hash_words(UNITS)),
            NAME: ~is_common_word
            & (tokens.is_capitalised() | lexicon.may_hold(~hashes)),
        }
        kinds = np.select(list(kind_masks.values()), list(kind_masks), WORD).astype(
            np.uint8
        )
        return cls(kinds.take(tokens.places), hashes.take(tokens.places))

    def __len__(self) -> int:
        return len(self.kinds)

    def __getitem__(self, index: slice) -> "Template":
        return Template(self.kinds[index], self.values[index])

    def is_searched_whole(self, size: int) -> bool:
        """Return whether the template must be matched in full rather than by window.

        True if it is non-empty and shorter than a window, or has plain words but too few for one.
        """
        n_words = int(np.count_nonzero(self.kinds == WORD))
        return 0 < len(self) < size or 0 < n_words < _min_required_words(size)

    def windows(
        self, size: int, full_match_lengths: Iterable[int]
    ) -> Iterator[Windows]:
        """Yield every sliding window of ``size`` tokens with each of its hash keys.

        Placeholders are hashed by kind. A window of mostly placeholders would match almost any list
        of numbers or names, so its key span is extended until it contains half a window of plain
        words. It gets one key for each way to split that context between its left and right sides,
        plus a key of its literal values that matches in any context.

        Also yields windows of ``full_match_lengths`` where they could match a text for which
        ``is_searched_whole`` is true. Those with no plain words are hashed by literal value.
        """
        is_word = self.kinds == WORD
        min_words = _min_required_words(size)
        word_positions = np.flatnonzero(is_word)
        words_before = lengths_to_offsets(is_word)
        kind_hashes = _compute_prefix_hashes(np.where(is_word, self.values, self.kinds))
        value_hashes = _compute_prefix_hashes(self.values)
        inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(self))

        def build_windows(
            prefix_hashes: np.ndarray,
            positions: np.ndarray,
            length: int,
            key_spans=None,
        ) -> Windows:
            key_starts, key_ends = key_spans or (positions, positions + length)
            keys = (
                prefix_hashes[key_ends] - prefix_hashes[key_starts]
            ) * inverse_powers[positions]
            return Windows(length, positions, key_starts, key_ends, keys)

        needs_context = words_before[size:] - words_before[:-size] < min_words
        ambiguous_starts = np.flatnonzero(needs_context)
        yield build_windows(kind_hashes, np.flatnonzero(~needs_context), size)
        yield build_windows(value_hashes, ambiguous_starts, size)
        for n_left_words in range(min_words + 1):
            left = words_before[ambiguous_starts] - n_left_words
            right = left + min_words
            is_valid = (
                (left >= 0)
                & (words_before[ambiguous_starts + size] <= right)
                & (right <= len(word_positions))
            )
            starts = ambiguous_starts[is_valid]
            first_words = word_positions[left[is_valid]]
            last_words = word_positions[right[is_valid] - 1]
            key_spans = np.minimum(starts, first_words), np.maximum(
                starts + size, last_words + 1
            )
            yield build_windows(kind_hashes, starts, size, key_spans)
        for length in full_match_lengths:
            starts = np.arange(len(self)) if length < size else ambiguous_starts
            starts = starts[starts + length <= len(self)]
            has_words = words_before[starts + length] > words_before[starts]
            yield build_windows(kind_hashes, starts[has_words], length)
            if length < size:
                yield build_windows(value_hashes, starts[~has_words], length)


def lexicon_keys(tokens: Tokens) -> np.ndarray:
    """Return the hash of each distinct token, bitwise inverted if the token is capitalised."""
    return np.where(tokens.is_capitalised(), ~tokens.hashes, tokens.hashes)


def _min_required_words(size: int) -> int:
    return (size + 1) // 2


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64)).view(np.int64)


def _compute_prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Compute polynomial prefix hashes, so any span can be hashed with a single subtraction."""
    return lengths_to_offsets(symbols * _powers(_HASH_BASE, len(symbols)))


def _hash_words(words: list[str] | np.ndarray) -> np.ndarray:
    casefolded = map(str.encode, map(str.casefold, words))
    return np.fromiter(map(xxh3_64_intdigest, casefolded), np.uint64, len(words)).view(
        np.int64
    )
