"""Text expressions that are independent of the JVM locale.

Turkish has four forms of the letter i (I, İ, ı, i), and how ``lower`` and ``upper`` map them
depends on the locale. These expressions handle those letters explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal."""
    return F.replace(text, F.lit(old), F.lit(new))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def lower_case(text: Column) -> Column:
    """Convert to lowercase, mapping both I and İ to ASCII i."""
    return F.lower(replace(replace(text, "İ", "i"), "I", "i"))


def fold_case(text: Column) -> Column:
    """Build a trimmed, case-insensitive comparison key that treats I, İ, ı and i as equal."""
    return replace(F.upper(F.trim(text)), "İ", "I")


def to_ascii_lower(text: Column) -> Column:
    """Transliterate Turkish letters to ASCII and convert to lowercase.

    Transliteration runs first because Spark lowercases ASCII text much faster than non-ASCII text.
    """
    for letter, ascii_letter in zip("çğıöşüÇĞÖŞÜ", "cgiosucgosu"):
        text = replace(text, letter, ascii_letter)
    return lower_case(text)


def shape(text: Column) -> Column:
    """Return a value's format mask: each ASCII digit becomes 9 and each ASCII letter A."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "A")


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small, static mapping, returning null if it is missing."""
    entries = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(entries.cast("map<string,string>"), key)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated and in the order given."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
