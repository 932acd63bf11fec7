"""Helpers for identifiers and string columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown through the ``select`` that computes it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push the filter below a generator, so an expensive split runs only once.
    """
    return F.explode(F.array(value))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains a non-space character. Never returns null."""
    return F.isnotnull(null_if_empty(F.trim(text)))


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string. ``$`` would allow a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Compare case-insensitively. Unlike lowercasing, this short-circuits on the first mismatch."""
    return matches_fully(text, f"(?iu){re.escape(expected)}")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse whitespace runs to single spaces and trim. Return null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(text, r"[ \t\r\n\xA0]+", " ")))


def utf8_length(columns: Sequence[str]) -> Column:
    """Return the total byte length of the given string columns, counting nulls as 0."""
    return F.octet_length(F.concat_ws("", *columns))


def digest(value: ColumnOrName) -> Column:
    """Hash a string or binary value to 16 bytes for cheaper comparisons and shuffles."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
