"""Strict parsing of manually entered dates.

Spark's parser throws and catches an exception on every mismatch, which is very slow when most
rows are tried against several formats. Each format is therefore guarded by a regular expression,
so the parser only receives strings that already match it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragment for each supported Spark datetime pattern symbol.
_SYMBOL_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "m": "[0-5]?[0-9]",
    "s": "[0-5]?[0-9]",
    "[": "(?:",
    "]": ")?",
}


def date_format_to_regex(date_format: str) -> str:
    """Convert ``date_format`` to a Java regular expression anchored at both ends."""

    def symbol_to_regex(match: re.Match[str]) -> str:
        symbol = match.group()
        if symbol in _SYMBOL_PATTERNS:
            return _SYMBOL_PATTERNS[symbol]
        if symbol.isalpha():
            raise ValueError(
                f"unsupported symbol {symbol!r} in date format {date_format!r}"
            )
        return re.escape(symbol)

    return r"\A" + re.sub(r"([A-Za-z])\1*|.", symbol_to_regex, date_format) + r"\z"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse the entire string with ``date_format``. Invalid values return null, never an error."""
    return F.when(
        text.rlike(date_format_to_regex(date_format)), F.try_to_date(text, date_format)
    )


def parse_date_with_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first format that yields a valid date, or return null."""
    return F.coalesce(*[parse_date(text, date_format) for date_format in formats])


def find_matching_format_index(text: Column, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format that ``parse_date_with_formats`` uses, or null."""
    return F.coalesce(
        *[
            F.when(parse_date(text, date_format).isNotNull(), index)
            for index, date_format in enumerate(formats, start=1)
        ]
    )
