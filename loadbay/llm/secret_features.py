"""Find candidate secrets and extract classifier features from their values and context."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import ahocorasick

CONTEXT_CHARS = 60
NEIGHBOURS = 3

# Matches a long run of base64-like characters, or a shorter value in an assignment.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])([A-Za-z0-9_+/-]{16,}+={0,2})(?!\w)"
    r"|[=:] ?[\"']([^\s\"']{6,}+)[\"']"
    r"|= ?([^\s\"'=,;]{8,}+={0,2})"
)
# The password in ``scheme://user:password@host``.
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s/:\"]*+:([^\s/\"]+)@")
# A colon followed by an unquoted value. The value excludes closing delimiters and field separators.
_COLON_PATTERN = re.compile(r":(?<!::)(?![:=]|//)[ \t]*+")
_UNQUOTED_VALUE_PATTERN = re.compile(
    r"(?:\{\w*+\}|[^\s\"',;}]|[,;}]++(?![\s\"']|$|[\w-]++[:=]))++"
)

# Keywords that typically precede a credential or a benign identifier, respectively.
SECRET_KEYWORDS = frozenset(
    "access api apikey auth authorization bearer credential credentials key pass passphrase passwd "
    "password private pwd secret token".split()
)
BENIGN_KEYWORDS = frozenset(
    "build checksum commit digest dummy etag example fake hash id md placeholder request revision "
    "sample sha trace uuid version".split()
)
# Path keywords that indicate each file category.
PATH_KINDS = {
    "test": frozenset("fixture fixtures mock mocks spec test testdata tests".split()),
    "documentation": frozenset(
        "doc docs example examples md readme rst sample tutorial".split()
    ),
    "settings": frozenset(
        "cfg conf config deploy env ini prod settings toml yaml yml".split()
    ),
    "generated": frozenset("build dist lock log logs min sum vendor".split()),
}

_CHARACTER_CLASSES = ("lower", "upper", "digit", "other")
_NEIGHBOUR_BUCKETS = 16
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

FEATURE_NAMES = (
    "length",
    "entropy",
    "repeats",
    *(
        f"{first}_to_{second}"
        for first, second in product(_CHARACTER_CLASSES, repeat=2)
    ),
    "dictionary_coverage",
    *(f"{kind}_path" for kind in PATH_KINDS),
    "is_assigned",
    "secret_cues",
    "harmless_cues",
    *(f"neighbours_{bucket}" for bucket in range(_NEIGHBOUR_BUCKETS)),
)


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Return sorted, distinct candidate spans. Spans may nest, e.g. a password in an assigned URL."""
    end_by_start = dict(_find_keyword_value_spans(text)) | dict(
        match.span(1) for match in _URL_PASSWORD_PATTERN.finditer(text)
    )
    spans = {match.span(match.lastindex) for match in _CANDIDATE_PATTERN.finditer(text)}
    return iter(sorted(spans.union(end_by_start.items())))


class Dictionary:
    """Aho-Corasick matcher that finds dictionary words in a string without spaces."""

    def __init__(self, words: Iterable[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            self._automaton.add_word(word)
        self._automaton.make_automaton()

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, ignoring case."""
        covered = bytearray(len(lowercased := value.lower()))
        for last_index, length in (
            self._automaton.iter(lowercased) if len(self._automaton) else ()
        ):
            covered[last_index + 1 - length : last_index + 1] = b"\1" * length
        return sum(covered) / max(len(covered), 1)


def extract_features(
    value: str, before: str, after: str, path: str, dictionary: Dictionary
) -> list[float]:
    """Return a candidate's feature vector, in ``FEATURE_NAMES`` order."""
    n_transitions = max(len(value) - 1, 1)
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    transitions = Counter(pairwise(map(_character_class, value)))
    path_words = set(_words(path))
    preceding_words = _words(before)[-NEIGHBOURS:]
    neighbours = [*preceding_words, *_words(after)[:NEIGHBOURS]]
    bucket_counts = Counter(
        zlib.crc32(word.encode()) % _NEIGHBOUR_BUCKETS for word in neighbours
    )
    return [
        len(value),
        -sum(p * math.log2(p) for p in char_probabilities),
        sum(first == second for first, second in pairwise(value)) / n_transitions,
        *(
            transitions[pair] / n_transitions
            for pair in product(_CHARACTER_CLASSES, repeat=2)
        ),
        dictionary.coverage(value),
        *(len(path_words & keywords) for keywords in PATH_KINDS.values()),
        int(before.rstrip(" \"'").endswith(("=", ":"))),
        _keyword_proximity(preceding_words, SECRET_KEYWORDS),
        _keyword_proximity(preceding_words, BENIGN_KEYWORDS),
        *(bucket_counts[bucket] for bucket in range(_NEIGHBOUR_BUCKETS)),
    ]


def _find_keyword_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of unquoted values whose colon closely follows a secret keyword on its line."""
    keywords, previous_end = tuple(SECRET_KEYWORDS), 0
    for colon in _COLON_PATTERN.finditer(text):
        line_prefix = text[
            max(colon.start() - CONTEXT_CHARS, previous_end) : colon.start()
        ].rpartition("\n")[2]
        has_keyword = any(
            word.endswith(keywords) for word in _words(line_prefix)[-NEIGHBOURS:]
        )
        if has_keyword and (
            value_match := _UNQUOTED_VALUE_PATTERN.match(text, colon.end())
        ):
            previous_end = value_match.end()
            yield value_match.span()


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "other"


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _keyword_proximity(preceding_words: list[str], keywords: frozenset[str]) -> float:
    return sum(
        1 / distance
        for distance, word in enumerate(reversed(preceding_words), start=1)
        if word in keywords
    )
