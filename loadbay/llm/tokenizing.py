"""Token ids from a ``tokenizers`` file, with each distinct word encoded only once."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.arrays import lengths_to_offsets

MAX_CACHE_BYTES = 64 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 4096
_PROBE_TEXT = (
    "It's 12.5 km, Émile said.  Déjà vu!\n\n  x,y... e.g. ΟΔΟΣ да.\r\n\tend \n"
)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's definition, which travels to the tasks, and the id that ends each document.

    Ids are stored as unsigned little-endian integers of ``id_bytes``. With ``specials_as_text``, a
    text that spells a special token gets the ids of its characters, and not that token's.
    """

    definition: str
    end_id: int
    id_bytes: int = 4
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, *, specials_as_text: bool = False
    ) -> "Encoding":
        """A relative path is looked up in the folder that ``TOKENIZER_DIR`` names."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        definition = file.read_text(encoding="utf-8")
        highest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, 2 if highest_id < 2**16 else 4, specials_as_text)

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``end_id``, and the texts' offsets.

        They are the ids that the tokenizer gives for whole texts without adding special tokens.
        """
        ids, offsets = _get_encoder(self.definition, self.specials_as_text).encode(
            texts
        )
        ended = np.insert(ids.astype(self.id_type), offsets[1:], self.end_id)
        return ended, offsets + np.arange(len(offsets))


class _CachingEncoder:
    """Encodes texts word by word, unless a probe shows that the tokenizer looks across words."""

    def __init__(self, definition: str, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [_PROBE_TEXT, *(f"a {token}  {token} b\n{token}, c" for token in added)]
        )
        by_word = self._tokenize(_pretokenize(probe)[0])
        self._by_word = by_word.flatten() == self._tokenize(probe).flatten()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, first_words = _pretokenize(texts)
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_words]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # The hash table is built on the words of the slice, which are fewer than the cached ones.
        wanted_at = pc.index_in(self._words, words)
        place = np.full(len(words), -1)
        place[wanted_at.drop_null().to_numpy()] = np.flatnonzero(wanted_at.is_valid())
        unseen = words.filter(place < 0)
        place[place < 0] = len(self._words) + np.arange(len(unseen))
        self._ids = pa.concat_arrays([self._ids, self._tokenize(unseen)])
        self._words = pa.concat_arrays([self._words, unseen])
        return self._ids.take(place)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for first in range(0, len(texts), _WORDS_PER_CALL):
            some = texts.slice(first, _WORDS_PER_CALL).to_pylist()
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            parts.append(
                pa.array([encoding.ids for encoding in encoded], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> _CachingEncoder:
    # A task has one core, and threads beyond it would only take time from other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition, specials_as_text)


def _pretokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Parts that make up the texts without loss, and the number of each text's first part.

    A part begins where white space follows a visible character, or punctuation follows a letter.
    """
    encoded: Sequence[bytes] = texts.cast(pa.large_binary()).to_pylist()
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    content = np.frombuffer(b"".join([*encoded, b"  "]), np.uint8)
    is_cut = np.zeros(len(content) - 1, dtype=bool)
    for marks, may_precede in zip((b" \n", b",.!"), _build_character_class_tables()):
        places = np.flatnonzero(
            np.logical_or.reduce([content[:-1] == mark for mark in marks])
        )
        is_cut[places] = may_precede[content[places - 2], content[places - 1]]
    is_cut[text_offsets] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(content)
    )
    return words, np.searchsorted(cuts, text_offsets)


@cache
def _build_character_class_tables() -> tuple[np.ndarray, np.ndarray]:
    """By its last two bytes, whether text surely ends in a visible character, and in a letter."""
    is_visible, is_letter = np.zeros((2, 256, 256), dtype=bool)
    for character in map(chr, range(0x800)):
        place = (
            (slice(None), ord(character))
            if character.isascii()
            else tuple(character.encode())
        )
        is_visible[place] = character.isprintable() and not character.isspace()
        is_letter[place] = character.isalpha() and (
            character.isascii() or character.islower()
        )
    return is_visible, is_letter
