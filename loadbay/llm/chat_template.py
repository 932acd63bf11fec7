"""A reversible chat template that delimits every turn with control strings.

Control strings in message text are escaped by inserting a backslash after their first character,
and existing backslashes are doubled. Message text therefore cannot open or close a turn, and the
escaping is lossless.
"""

import re
from collections.abc import Iterable

BEGIN = "<s>"
# Opening and closing markers for each standard role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Markers that delimit the role name and message text for any other role.
OTHER_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

Turn = tuple[str, str]

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ROLE_BY_MARKERS = {markers: role for role, markers in MARKERS.items()}


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def render(
    turns: Iterable[Turn], *, continues: bool = False
) -> tuple[str, list[tuple[int, int]]]:
    """Return the rendered conversation and the (start, length) span of each assistant message.

    The spans form the loss mask and use zero-based code point offsets. Set ``continues`` to omit
    the ``BEGIN`` marker when the text continues an earlier part of the conversation.
    """
    prefix = "" if continues else BEGIN
    parts = [prefix]
    position = len(prefix)
    loss_spans = []
    for role, text in turns:
        before_name, after_name, after_text = OTHER_ROLE_MARKERS
        fallback_markers = before_name + escape(role) + after_name, after_text
        opening, closing = MARKERS.get(role, fallback_markers)
        content = escape(text)
        if role == "assistant":
            loss_spans.append((position + len(opening), len(content)))
        parts.append(opening + content + closing)
        position += len(parts[-1])
    return "".join(parts), loss_spans


def parse(formatted: str, *, continues: bool = False) -> list[Turn]:
    """Parse text produced by ``render`` back into its original turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    markers = parts[1::2]
    contents = [unescape(part) for part in parts[2::2]]
    turns, index = [], 0 if continues else 1
    while index < len(markers):
        if role := _ROLE_BY_MARKERS.get(tuple(markers[index : index + 2])):
            turns.append((role, contents[index]))
            index += 2
        elif tuple(markers[index : index + 3]) == OTHER_ROLE_MARKERS:
            turns.append((contents[index], contents[index + 1]))
            index += 3
        else:
            break
    if render(turns, continues=continues)[0] != formatted:
        raise ValueError("the text is not a conversation in this template")
    return turns


def extract_loss_text(formatted: str, loss_spans: Iterable[tuple[int, int]]) -> str:
    """Return the unescaped, concatenated text covered by the loss mask."""
    return "".join(
        unescape(formatted[start : start + length]) for start, length in loss_spans
    )
