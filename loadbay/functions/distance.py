"""Bounded edit distance for near-identical strings."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import quoted

MAX_EDITS = 2

# Spark's levenshtein takes quadratic time even with a threshold: seconds for 50 KB.
_LONG_TEXT_THRESHOLD = 200

# Binary search for the common prefix length of the strings in `two`, then strip that prefix
# and reverse both remainders.
_REVERSED_REMAINDERS_SQL = """aggregate(
    sequence(30, 0), 0,
    (known, bit) -> IF(
        known + shiftleft(1, bit) <= length(two[0])
            AND startswith(two[1], left(two[0], known + shiftleft(1, bit))),
        known + shiftleft(1, bit), known),
    common -> transform(two, text -> reverse(substr(text, common + 1))))"""

# Characters consumed from the (left, right) strings by a substitution, deletion and insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))


def bounded_edit_distance(left: str, right: str) -> Column:
    """Return the edit distance between two columns in code points, capped at 3.

    For long strings, the common prefix and suffix are stripped first. If the distance is at most
    2, the edits can then only be at the ends of the remainders.
    """

    def build_substring_sql(
        side: int, start_edit: tuple[int, int], end_edit: tuple[int, int]
    ) -> str:
        text = f"rest[{side}]"
        return f"substr({text}, {start_edit[side] + 1}, length({text}) - {start_edit[side] + end_edit[side]})"

    left, right = quoted(left), quoted(right)
    two_edits_sql = " OR ".join(
        f"{build_substring_sql(0, *edits)} = {build_substring_sql(1, *edits)}"
        for edits in product(_EDITS, repeat=2)
    )
    long_text_sql = f"""aggregate(
        array('start', 'end'), array({left}, {right}),
        (two, side) -> {_REVERSED_REMAINDERS_SQL},
        rest -> CASE WHEN greatest(length(rest[0]), length(rest[1])) = 1 THEN 1
                     WHEN {two_edits_sql} THEN 2 ELSE 3 END)"""
    # levenshtein returns -1 above its threshold, which pmod maps to 3.
    return F.expr(f"""CASE WHEN {left} = {right} THEN 0
                 WHEN abs(length({left}) - length({right})) > 2 THEN 3
                 WHEN length({left}) > {_LONG_TEXT_THRESHOLD} AND length({right}) > {_LONG_TEXT_THRESHOLD}
                 THEN {long_text_sql}
                 ELSE pmod(levenshtein({left}, {right}, 2), 4) END""")
