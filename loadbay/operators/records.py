"""Serialize rows to delimited text lines or message values, and parse them back.

The format has no quoting or escaping. Both directions therefore add a ``reason`` column, which is
null for valid rows, and leave it to the caller to route invalid ones. Both work on batch and
streaming DataFrames.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnOrName, pushdown_barrier, quoted
from loadbay.schemas import CONTACT_FIELDS, POSITION_COLUMNS


@dataclass(frozen=True)
class RecordFormat:
    """A record's field order and delimiter. Line feeds in ``flattened`` fields become spaces."""

    fields: tuple[str, ...]
    delimiter: str = ";"
    flattened: tuple[str, ...] = ()

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter in " \r\n":
            raise ValueError(
                "the delimiter must be one character, and no space or line break"
            )

    def sent_value(self, field: str) -> Column:
        """Serialize a field. Null becomes an empty string, so that later fields do not shift."""
        value = F.concat_ws("", quoted(field))
        return (
            F.replace(value, F.lit("\n"), F.lit(" "))
            if field in self.flattened
            else value
        )

    def line(self) -> Column:
        return F.concat_ws(self.delimiter, *map(self.sent_value, self.fields))


CONTACT_FORMAT = RecordFormat(CONTACT_FIELDS, flattened=("address",))


def has_line_break(text: ColumnOrName) -> Column:
    return F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r"))


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, and drop that column."""
    return df.filter("reason IS NULL").drop("reason")


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``, the complement of ``filter_valid``."""
    return df.filter("reason IS NOT NULL")


def require_valid(df: DataFrame, *position_columns: str) -> DataFrame:
    """Like ``filter_valid``, but fail the job on a rejected row, with its reason and position."""
    message = F.concat_ws(
        " ", F.lit("malformed record:"), "reason", F.lit("at"), *position_columns
    )
    # Assert in a filter, because the optimizer would prune an unused column.
    return df.filter(F.isnull(F.assert_true(F.isnull("reason"), message))).drop(
        "reason"
    )


def encode_records(
    df: DataFrame, record_format: RecordFormat = CONTACT_FORMAT
) -> DataFrame:
    """Serialize each row to ``line_text``, with a ``reason`` if it could not be parsed back."""
    content = F.concat_ws("", *map(quoted, record_format.fields))
    reason = F.when(
        F.contains(content, F.lit(record_format.delimiter)), "delimiter_in_field"
    )
    reason = reason.when(has_line_break("line_text"), "line_break_in_field")
    lines = df.withColumn("line_text", pushdown_barrier(record_format.line()))
    return lines.withColumn("reason", reason)


def find_unencodable_fields(
    df: DataFrame, key: str, record_format: RecordFormat = CONTACT_FORMAT
) -> DataFrame:
    """Return one row for each field that makes ``encode_records`` reject its record."""

    def check_field(field: str) -> Column:
        serialized = record_format.sent_value(field)
        return F.struct(
            F.lit(field).alias("field_name"),
            F.col(quoted(field)).cast("string").alias("field_value"),
            F.contains(serialized, F.lit(record_format.delimiter)).alias(
                "has_delimiter"
            ),
            has_line_break(serialized).alias("has_line_break"),
        )

    field_checks = F.inline(F.array(*map(check_field, record_format.fields)))
    rejects = rejected(encode_records(df, record_format))
    return rejects.select(key, field_checks).filter("has_delimiter OR has_line_break")


def parse_lines(
    lines: DataFrame,
    record_format: RecordFormat = CONTACT_FORMAT,
    *,
    strict: bool = True,
) -> DataFrame:
    """Split ``line_text`` into the format's fields, and add ``field_count`` and ``reason``.

    Splits on every delimiter, without trimming, and preserves empty fields. Rows with too few
    fields are always rejected. Extra fields cause a rejection if ``strict``, and are otherwise kept
    in ``dropped_text``.
    """
    expected_count = len(record_format.fields)
    field_count = F.array_size("_fields")
    reason = F.when(F.isnull("_fields"), "null_value").when(
        field_count < expected_count, "too_few_fields"
    )
    columns = {name: F.get("_fields", i) for i, name in enumerate(record_format.fields)}
    if strict:
        reason = reason.when(field_count > expected_count, "too_many_fields")
    else:
        extra_text = F.array_join(
            F.slice("_fields", expected_count + 1, field_count), record_format.delimiter
        )
        columns["dropped_text"] = F.when(field_count > expected_count, extra_text)
    fields = F.split("line_text", re.escape(record_format.delimiter))
    return (
        lines.withColumn("_fields", pushdown_barrier(fields))
        .withColumns({**columns, "field_count": field_count, "reason": reason})
        .drop("_fields")
    )


def decode_messages(
    messages: DataFrame,
    record_format: RecordFormat = CONTACT_FORMAT,
    *,
    strict: bool = True,
) -> DataFrame:
    """Parse message values with ``parse_lines``, also rejecting those that are not valid UTF-8."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parsed = parse_lines(
        messages.withColumn("line_text", text), record_format, strict=strict
    )
    reason = "IF(field_count IS NULL AND msg_value IS NOT NULL, 'invalid_utf8', reason)"
    return parsed.withColumn("reason", F.expr(reason))


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns needed to locate and repair them."""
    return rejected(decoded).select(
        *POSITION_COLUMNS, "msg_value", "reason", "field_count"
    )


def cast_messages_to_text(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8. Invalid bytes raise an error."""
    text_columns = [
        F.decode(f"msg_{part}", "UTF-8").alias(f"{part}_text")
        for part in ("key", "value")
    ]
    return messages.select(*POSITION_COLUMNS, *text_columns)
