"""Repair contact records that are malformed because the format has no escaping.

A record is repaired only if every resulting field matches its pattern and no address fragment
could also be a standalone field. All other records stay in quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import pushdown_barrier, matches_fully
from loadbay.operators.records import parse_lines
from loadbay.schemas import CONTACT_FIELDS

# Each pattern must match the entire field. An address starts with a house number.
NAME_PATTERN = r"[^0-9@]+"
ADDRESS_PATTERN = r" *[0-9]+[A-Za-z]? +[^0-9 @][^@]*"
PHONE_PATTERN = r" *\+?(?:[ ().-]*[0-9]){7,15} *(?:[xX] *[0-9]+ *)?"
EMAIL_PATTERN = r" *[^ @]+@[^ @]+ *"


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Return the recoverable messages with their parsed fields and the ``repair`` applied."""
    text = F.col("_text")
    quoted_name = F.regexp_extract(text, r'\A"([^"]*)";', 1)
    remaining_parts = F.split(F.substr(text, F.length(quoted_name) + 4), ";")
    strategies = {
        "trailing_delimiter": F.when(
            text.endswith(";"), F.split(F.rtrim(text, F.lit(";")), ";")
        ),
        "quoted_name": F.when(
            quoted_name != "", F.array_prepend(remaining_parts, quoted_name)
        ),
        "delimiter_in_address": F.when(quoted_name == "", F.split(text, ";")),
        "comma_delimited": F.when(~text.rlike('[;"]'), F.split(text, ",")),
    }
    candidates = (
        F.struct(parts.alias("parts"), F.lit(name).alias("repair"))
        for name, parts in strategies.items()
    )
    valid_candidates = F.filter(
        F.array(*candidates), lambda candidate: _is_contact(candidate["parts"])
    )
    parts = F.col("_readings")[0]["parts"]
    repair = F.col("_readings")[0]["repair"]
    address_parts = F.slice(parts, 2, F.size(parts) - 3)
    address = F.when(repair == "comma_delimited", F.array_join(address_parts, ","))
    fields = (
        parts[0],
        address.otherwise(F.array_join(address_parts, ";")),
        *_last_two(parts),
    )
    return (
        quarantined.withColumn(
            "_text", F.try_validate_utf8(F.col("msg_value").cast("string"))
        )
        .withColumn("_readings", pushdown_barrier(valid_candidates))
        .filter(F.size("_readings") == 1)
        .select(
            *quarantined.columns,
            *(
                value.alias(name)
                for value, name in zip(fields, CONTACT_FIELDS, strict=True)
            ),
            repair.alias("repair"),
        )
    )


def rejoin_split_records(lines: DataFrame) -> DataFrame:
    """Reassemble records split by a line break in the address, keeping their first ``line_no``.

    Such a record appears as a two-field line directly followed by a three-field line in the same
    file. The second must not start with a name, or it could be another record with a missing field.
    Only these candidate lines are shuffled, each with its own join key.
    """
    parsed = parse_lines(lines)
    heads = parsed.filter("field_count = 2").selectExpr(
        "file_id", "line_no", "line_text AS head"
    )
    is_tail = (F.col("field_count") == 3) & ~matches_fully("name", NAME_PATTERN)
    tails = parsed.filter(is_tail).selectExpr(
        "file_id", "line_no - 1 AS line_no", "line_text AS tail"
    )
    rejoined = (
        heads.join(tails, ["file_id", "line_no"])
        .filter(_is_contact(F.split(F.concat_ws(";", "head", "tail"), ";")))
        .withColumn("line_text", F.concat_ws(" ", "head", "tail"))
    )
    return parse_lines(rejoined).select("file_id", "line_no", *CONTACT_FIELDS)


def _is_contact(parts: Column) -> Column:
    """Check that the parts are a name, one or more address fragments, a phone and an email.

    Either the phone or the email may be empty, but not both.
    """
    phone, email = _last_two(parts)
    extra_address_parts = F.slice(parts, 3, F.greatest(F.size(parts) - 4, F.lit(0)))
    standalone_pattern = rf"{ADDRESS_PATTERN}|{PHONE_PATTERN}|[^@]*@[\s\S]*| *"
    return (
        (F.size(parts) >= len(CONTACT_FIELDS))
        & matches_fully(F.get(parts, 0), NAME_PATTERN)
        & matches_fully(F.get(parts, 1), ADDRESS_PATTERN)
        & matches_fully(phone, f"{PHONE_PATTERN}|")
        & matches_fully(email, f"{EMAIL_PATTERN}|")
        & (F.concat(phone, email) != "")
        & ~F.exists(
            extra_address_parts, lambda part: matches_fully(part, standalone_pattern)
        )
    )


def _last_two(parts: Column) -> tuple[Column, Column]:
    return F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1))
