"""Expressions for cleaning text and deriving names and match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    when,
)

# ASCII replacements for the three Norwegian letters, used in the local part of email addresses.
TRANSLITERATIONS = {"æ": "ae", "ø": "o", "å": "a"}

PLACEHOLDER_DOMAIN_SUFFIX = ".invalid"
MIN_PHONE_DIGITS = 8


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty. Other whitespace is preserved."""
    return null_if_empty(trim(text))


def concat_trimmed(*parts: Column | str) -> Column:
    """Concatenate the trimmed parts with single spaces, skipping null and empty parts."""
    return concat_ws(" ", *(trim_to_null(part) for part in parts))


def slugify(name: Column | str) -> Column:
    """Lowercase a name, transliterate Norwegian letters and strip non-alphanumeric characters."""
    text = lower(name)
    for letter, replacement in TRANSLITERATIONS.items():
        text = replace(text, lit(letter), lit(replacement))
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def website(name: Column | str) -> Column:
    """Build the website URL for a new club from its name."""
    return concat(lit("https://"), replace(lower(name), lit(" ")), lit(".example"))


def email_key(email: Column | str) -> Column:
    """Normalize an email address for matching; return null if it lacks "@" or is a placeholder."""
    key = lower(trim(email))
    return when(key.contains("@") & ~key.endswith(PLACEHOLDER_DOMAIN_SUFFIX), key)


def phone_key(phone: Column | str) -> Column:
    """Normalize a phone number to its digits; return null if there are too few."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
