"""Tests for text cleaning. The malformed strings are synthetic."""

import string
import unicodedata

from tallymill.functions import text
from tests.support import evaluate, make_df, values


def test_strip_symbols_keeps_only_alphanumerics_whitespace_and_ascii_punctuation(spark):
    # Use characters whose category is unchanged since Unicode 3.2, so all JVM versions agree.
    characters = [
        character
        for character in map(chr, range(0x20000))
        if unicodedata.ucd_3_2_0.category(character) == unicodedata.category(character)
        and unicodedata.category(character) not in ("Cn", "Cs")
    ]
    expected = [
        c for c in characters if c.isalnum() or c.isspace() or c in string.punctuation
    ]
    assert evaluate(spark, text.strip_symbols, "string", ["".join(characters)]) == [
        "".join(expected)
    ]


def test_whitespace_list_is_complete():
    assert set(text.WHITESPACE) == {c for c in map(chr, range(0x110000)) if c.isspace()}


def test_trim_preserves_inner_whitespace_and_replaces_blanks_with_placeholder(spark):
    inputs = [f"{text.WHITESPACE}a \t b{text.WHITESPACE}", text.WHITESPACE, "", None]
    assert evaluate(spark, text.trim_or_placeholder, "string", inputs) == [
        "a \t b",
        "-",
        "-",
        "-",
    ]


def test_fill_missing_matches_null_markers_exactly(spark):
    inputs = [None, "", "NA", "N/A", "None", "null", "na", " NA", "NULL"]
    assert (
        evaluate(spark, text.fill_missing, "string", inputs) == ["-"] * 6 + inputs[6:]
    )


def test_full_name_is_null_when_a_part_is_null(spark):
    names_df = make_df(
        spark, "first string, last string", [("A", "B"), ("", "B"), (None, "B")]
    )
    assert values(names_df.select(text.full_name("first", "last"))) == [
        "A B",
        " B",
        None,
    ]
