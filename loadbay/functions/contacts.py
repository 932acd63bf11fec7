"""Normalize contact details for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import ColumnOrName, null_if_empty, normalize_whitespace

# Placeholders that senders use for missing values. They do not identify a contact.
PLACEHOLDER_EMAIL = "noreply@example.com"
PLACEHOLDER_PHONE = "0000000000"


def email_key(email: ColumnOrName) -> Column:
    """Return the trimmed, lowercased email, or null if it is empty or the placeholder."""
    return F.nullif(null_if_empty(F.lower(F.trim(email))), F.lit(PLACEHOLDER_EMAIL))


def strict_email_key(email: ColumnOrName) -> Column:
    """Return ``email_key`` if the value contains an '@', otherwise null."""
    return F.when(F.contains(email, F.lit("@")), email_key(email))


def clean_email(email: ColumnOrName) -> Column:
    """Return the normalized, lowercased email, or null if it is invalid or the placeholder.

    A valid email has no internal spaces and exactly one '@', with text on both sides.
    """
    address = F.regexp_extract(
        F.lower(normalize_whitespace(email)), r"\A[^ @]+@[^ @]+\z", 0
    )
    return F.nullif(null_if_empty(address), F.lit(PLACEHOLDER_EMAIL))


def phone_key(phone: ColumnOrName) -> Column:
    """Return the last ten digits before any extension, or null if too short or all zeros."""
    digits = F.regexp_replace(phone, r"(?s)[xX].*|[^0-9xX]+", "")
    last_ten = F.regexp_extract(F.substr(digits, F.lit(-10)), "[0-9]{10}", 0)
    return F.nullif(null_if_empty(last_ten), F.lit(PLACEHOLDER_PHONE))


def extract_postal_code(normalized_address: ColumnOrName) -> Column:
    """Return the last token of a normalized address if it is five digits, otherwise null."""
    suffix = F.substr(normalized_address, F.lit(-6))
    return null_if_empty(F.regexp_extract(suffix, r"\A ?([0-9]{5})\z", 1))
