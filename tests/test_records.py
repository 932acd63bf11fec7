"""Test wire format encoding, decoding and repair. All malformed records are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from loadbay.operators.records import (
    RecordFormat,
    filter_valid,
    decode_messages,
    encode_records,
    parse_lines,
    require_valid,
)
from loadbay.operators.repairs import rejoin_split_records, repair_messages
from loadbay.schemas import CONTACT_FIELDS
from loadbay.sources.datasets import TABLE_SCHEMAS
from tests.builders import CONTACT_SCHEMA, REPAIRABLE_RECORD, make_df
from tests.compare import collect_sorted_rows

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def collect_parse_results(values, **decode_options) -> list:
    """Decode each value and return its fields, or its rejection reason if it is invalid."""
    decoded_df = decode_messages(
        make_df("msg_value binary", zip(values)), **decode_options
    )
    return [
        row.reason or [row[name] for name in CONTACT_FIELDS]
        for row in decoded_df.collect()
    ]


def test_strict_decoding():
    cases = {
        b"a ; b;;": ["a ", " b", "", ""],
        "Zoë;東京;\n;d".encode(): ["Zoë", "東京", "\n", "d"],
        b'"a;b";c;d;e': "too_many_fields",
        b"a;b;c": "too_few_fields",
        b"": "too_few_fields",
        b"a\xff;b;c;d": "invalid_utf8",
        None: "null_value",
    }
    assert collect_parse_results(cases) == list(cases.values())


def test_lenient_decoding_drops_extra_fields_only():
    decoded = collect_parse_results([b'"a;b";c;d;e', b"a;b;c"], strict=False)
    assert decoded == [['"a', 'b"', "c", "d"], "too_few_fields"]


@few_examples
@given(
    st.lists(st.lists(st.binary(max_size=3), max_size=5).map(b";".join), min_size=20)
)
def test_decoding_matches_python_reference(values):
    def reference_decode(value: bytes):
        try:
            fields = value.decode().split(";")
        except UnicodeDecodeError:
            return "invalid_utf8"
        if len(fields) == 4:
            return fields
        return "too_few_fields" if len(fields) < 4 else "too_many_fields"

    assert collect_parse_results(values) == [
        reference_decode(value) for value in values
    ]


field_values = st.none() | st.text('abcdef é😀"\\,\t;\r\n', max_size=3)


@few_examples
@given(st.lists(st.tuples(*4 * [field_values]), min_size=20))
def test_valid_records_round_trip(contacts):
    normalized = [
        [name or "", (address or "").replace("\n", " "), phone or "", email or ""]
        for name, address, phone, email in contacts
    ]
    lines = filter_valid(encode_records(make_df(CONTACT_SCHEMA, contacts))).collect()
    decoded = collect_parse_results([row.line_text.encode() for row in lines])
    assert decoded == [
        fields for fields in normalized if not set(";\r\n") & set("".join(fields))
    ]


def test_custom_record_format():
    lines_df = make_df("line_text string", [("a;b|c",)])
    assert collect_sorted_rows(
        parse_lines(lines_df, RecordFormat(("x", "y"), "|")), "x", "y"
    ) == [("a;b", "c")]
    with pytest.raises(ValueError):
        RecordFormat(("x",), "\n")


def test_require_valid_fails_even_if_no_column_is_read():
    parsed_df = parse_lines(make_df("line_no int, line_text string", [(7, "a;b")]))
    with pytest.raises(PySparkException, match="too_few_fields at 7"):
        require_valid(parsed_df, "line_no").count()


def test_only_unambiguous_messages_are_repaired():
    phone, email = "555-010-0200", "a@example.com"
    repairable = {
        f"Ann;1 Way;{phone};{email};;": (
            "trailing_delimiter",
            "Ann",
            "1 Way",
            phone,
            email,
        ),
        f'"Ann;jr";1 Way;{phone};': ("quoted_name", "Ann;jr", "1 Way", phone, ""),
        f"Ann;1 Way; O;{phone};{email}": (
            "delimiter_in_address",
            "Ann",
            "1 Way; O",
            phone,
            email,
        ),
        f"Ann,1 Way, Ost,{phone},{email}": (
            "comma_delimited",
            "Ann",
            "1 Way, Ost",
            phone,
            email,
        ),
    }
    unrepairable = [
        f"Lee; Ann;1 Way;{phone};{email}",
        f"Lee; Ann;1 Way;{email};",
        f"Ann Lee, Jr.,1 Way,{phone},{email}",
        f"Ann;1 Way;555-010-0300;{phone};{email}",
        f"Ann;3 Sisters Inc;1 Way;{phone};{email}",
        f"Ann;1 Way;{phone};{email};extra",
        f"Ann;1 Way;{phone};{email};{email}",
        f"Ann;1 Way;{phone}",
        f"Ann,{phone},{email}",
        "a;b;c;d;e",
        "",
    ]
    values = [
        *(text.encode() for text in [*repairable, *unrepairable]),
        b"\xff" + REPAIRABLE_RECORD,
        None,
    ]
    repaired_df = repair_messages(make_df("msg_value binary", zip(values)))
    assert collect_sorted_rows(repaired_df, "repair", *CONTACT_FIELDS) == sorted(
        repairable.values()
    )


def test_split_records_are_rejoined_only_from_consecutive_lines():
    head = "Ann;1 Way"
    tail = "Ost, XY 01234;555-010-0200;a@b"
    lines = [
        (1, 1, head),
        (1, 2, tail),
        (1, 3, tail),
        (1, 4, head),
        (1, 6, tail),
        (2, 5, tail),
    ]
    rejoined_df = rejoin_split_records(make_df(TABLE_SCHEMAS["staged_lines"], lines))
    assert collect_sorted_rows(rejoined_df) == [
        (1, 1, "Ann", "1 Way Ost, XY 01234", "555-010-0200", "a@b")
    ]


@pytest.mark.parametrize(
    "other",
    ["Bo Yu;9 Road;555-010-0300", "Bo Yu;555-010-0300;b@c", "9 Road;555-010-0300;b@c"],
)
def test_fragments_of_different_records_are_not_joined(other):
    lines_df = make_df(
        TABLE_SCHEMAS["staged_lines"], [(1, 1, "Ann Lee;1 Way"), (1, 2, other)]
    )
    assert collect_sorted_rows(rejoin_split_records(lines_df)) == []
