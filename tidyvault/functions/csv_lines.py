"""Strict parsing of CSV lines.

Spark's CSV reader repairs stray quotes and does not distinguish a missing value from a quoted
empty string. Neither is acceptable in the raw layer, so lines are validated and split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyvault.functions.text import empty_to_null, replace

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep the regex engine from recursing on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether a line consists of exactly ``count`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def split_line(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), replace(unquoted, '""', '"')).otherwise(
        empty_to_null(field)
    )
