from datetime import date

import pytest
from pyspark.sql import functions as F

from loadbay.functions.contacts import (
    clean_email,
    email_key,
    phone_key,
    extract_postal_code,
)
from loadbay.functions.dates import parse_short_date
from loadbay.functions.text import equals_ignore_case, normalize_whitespace
from tests.builders import evaluate


def assert_maps(expression, cases: dict):
    assert dict(zip(cases, evaluate(expression, cases))) == cases


def test_equals_ignore_case_matches_literally():
    cases = {"Ä.B (C)": True, "äxb (c)": False, "ä.b (c)\n": False, None: None}
    assert_maps(equals_ignore_case("text", "ä.b (c)"), cases)


def test_parse_short_date_never_exceeds_max_year():
    cases = {
        "09-MAR-87": date(1987, 3, 9),
        "31-dec-24": date(2024, 12, 31),
        "01-JAN-25": date(1925, 1, 1),
        "29-Feb-00": date(2000, 2, 29),
        None: None,
    }
    malformed = [
        "29-FEB-23",
        "00-JAN-01",
        "1-JAN-01",
        "01/JAN/01",
        "01-ANF-01",
        "01-JAN-01\n",
    ]
    assert_maps(parse_short_date("text", F.lit(2024)), cases | dict.fromkeys(malformed))


def test_normalize_whitespace():
    assert_maps(
        normalize_whitespace("text"),
        {" a\t\r\n\xa0b ": "a b", "\xa0": None, "a\u2003b": "a\u2003b"},
    )


def test_phone_key():
    invalid_phones = ["000-000-0000", "555-0100x1234567", "x5550100200", "", None]
    cases = {"+1 (555) 010-0200 X77": "5550100200", "555\n010.0200": "5550100200"}
    assert_maps(phone_key("text"), cases | dict.fromkeys(invalid_phones))


def test_email_normalization():
    assert_maps(
        email_key("text"), {" A@B ": "a@b", "\tA": "\ta", " NoReply@example.com": None}
    )
    assert_maps(
        clean_email("text"),
        {"\tA@B\n": "a@b", "a b@c": None, "a@b@c": None, "@b": None},
    )


def test_extract_postal_code():
    cases = {
        "Town, XA 01234": "01234",
        "01234": "01234",
        "XA 012345": None,
        "XA01234": None,
    }
    assert_maps(extract_postal_code("text"), cases)
