"""Edge-case tests for column expressions."""

import hashlib
import math
from datetime import date, datetime, time

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from varve.functions import dates, draws, ingest, keys, text, values

CLOCK = datetime(2025, 3, 3, 23, 59)


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression for each value of a column `a`, or each pair of `a` and `b`."""

    def run(expression, schema, *inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return run


def test_trim_to_null_strips_only_surrounding_spaces(evaluate):
    unchanged = ["x\t", "\N{NO-BREAK SPACE}x"]
    cleaned = evaluate(
        text.trim_to_null("a"), "a string", "  x ", "", "   ", None, *unchanged
    )
    assert cleaned == ["x", None, None, None, *unchanged]


def test_slugify_keeps_letters_and_numbers_without_normalising(evaluate):
    names = (" BJØRN-Åge ", "Sæther 2", "René", "Rene\N{COMBINING ACUTE ACCENT}", "'")
    slugs = evaluate(text.slugify("a"), "a string", *names)
    assert slugs == ["bjornage", "saether2", "rené", "rene", ""]


def test_contact_keys_are_null_for_invalid_or_placeholder_values(evaluate):
    # Synthetic contact details.
    emails = evaluate(
        text.email_key("a"), "a string", " A@Example.org ", "none@x.INVALID", "no"
    )
    assert emails == ["a@example.org", None, None]
    assert evaluate(text.phone_key("a"), "a string", "+00 00-00 01", "1234567") == [
        "00000001",
        None,
    ]


def test_surrogate_key_is_xxh64_regardless_of_integer_type(evaluate):
    unsigned = xxhash.xxh64_intdigest((-5).to_bytes(8, "little", signed=True), seed=42)
    expected = int.from_bytes(unsigned.to_bytes(8), signed=True)
    assert evaluate(keys.foreign_key("a"), "a int", -5, None) == [expected, None]
    assert evaluate(keys.surrogate_key("a"), "a bigint", -5) == [expected]


def test_composite_key_is_order_sensitive(evaluate):
    assert (
        len(set(evaluate(keys.surrogate_key("a", "b"), "a int, b int", (1, 2), (2, 1))))
        == 2
    )


def test_derived_ids_are_exact_or_null_on_overflow(evaluate):
    ids = evaluate(
        keys.dated_id("a", date(2025, 3, 3)), "a bigint", 7, 92233720368, 92233720369
    )
    assert ids == [720250303, 9223372036820250303, None]
    assert evaluate(keys.attempt_id("a", lit(2)), "a bigint", 7, 2**62) == [72, None]


def test_station_id_is_padded_but_never_truncated(evaluate):
    assert evaluate(keys.station_id("a"), "a bigint", 42, 1234567890) == [
        "ST-00000042",
        "ST-1234567890",
    ]


def test_seeded_uniform_is_derived_from_md5_prefix(evaluate):
    expected = int(hashlib.md5(b"2025-03-03:7").hexdigest()[:8], 16) / 2**32
    assert evaluate(draws.seeded_uniform(date(2025, 3, 3), "a"), "a bigint", 7) == [
        expected
    ]


def test_seeded_index_is_null_for_empty_range(evaluate):
    assert evaluate(draws.seeded_index(col("a"), 1, "a"), "a bigint", 0, 1) == [None, 0]


def test_age_rounds_down_even_when_negative(evaluate):
    births = (date(2006, 3, 3), date(2006, 3, 4), date(2025, 3, 4), None)
    assert evaluate(dates.age_on(date(2025, 3, 3), "a"), "a date", *births) == [
        19,
        18,
        -1,
        None,
    ]


def test_finite_or_null_replaces_nan_and_infinity(evaluate):
    assert evaluate(
        values.finite_or_null("a"), "a double", -1.5, math.nan, -math.inf
    ) == [-1.5, None, None]


def test_ingest_time_is_backdated_only_for_past_drops(evaluate):
    ingested_at = ingest.ingest_time(ingest.parse_folder_date(col("a")), CLOCK)
    folders = (
        "2025-01-19/",
        "2025-01-19/clubs/",
        "2025-03-03/",
        "2026-01-01/",
        "",
        "2025-13-45/",
    )
    paths = (f"{folder}part.parquet" for folder in (*folders, "2020/"))
    past, same_day, *others = evaluate(ingested_at, "a string", *paths)
    assert past == same_day and past.date() == date(2025, 1, 19)
    assert time(10, 30) <= past.time() <= time(11, 36, 59)
    assert others == [CLOCK] * 5
