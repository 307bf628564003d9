"""Expressions for cleaning free text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column

PLACEHOLDER = "-"

# Strings that represent missing values in exported data.
NULL_MARKERS = ("NA", "N/A", "None", "null")

# The pandas default NA values, which also cover spreadsheet, database and C library output.
ALL_NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whitespace: separator control characters, followed by Unicode category Z.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    " \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches anything except printable ASCII, letters, numbers and whitespace.
_SYMBOLS_PATTERN = r"[^ -~\p{L}\p{N}\p{Z}\t-\r\x1c-\x1f\x85]+"


def has_text(text: ColumnOrName) -> Column:
    """Build a filter for strings that are neither null nor empty."""
    return as_column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(has_text(text), as_column(text))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def is_missing(
    text: ColumnOrName, missing_words: Sequence[str] = NULL_MARKERS
) -> Column:
    """Check whether the text is null, empty or an exact match for one of ``missing_words``."""
    return F.coalesce(text, F.lit("")).isin("", *missing_words)


def fill_missing(
    text: ColumnOrName,
    missing_words: Sequence[str] = NULL_MARKERS,
    placeholder: str = PLACEHOLDER,
) -> Column:
    """Replace missing values, as defined by ``is_missing``, with ``placeholder``."""
    return F.when(is_missing(text, missing_words), placeholder).otherwise(
        as_column(text)
    )


def strip_symbols(text: ColumnOrName) -> Column:
    """Keep only letters and numbers of any script, ASCII punctuation and whitespace.

    This removes emoji and curly quotes. It also removes combining marks, which corrupts scripts
    that rely on them, such as Devanagari.
    """
    return F.regexp_replace(text, _SYMBOLS_PATTERN, "")


def trim_or_placeholder(text: ColumnOrName, placeholder: str = PLACEHOLDER) -> Column:
    """Trim Unicode whitespace, returning ``placeholder`` if the result is empty or null."""
    trimmed = F.btrim(as_column(text), F.lit(WHITESPACE))
    # A conditional would reference the expression twice, so Spark would evaluate it twice.
    filled = F.regexp_replace(trimmed, r"\A\z", re.escape(placeholder))
    return F.coalesce(filled, F.lit(placeholder))
