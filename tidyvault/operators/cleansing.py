"""Data cleansing and standardization operators.

Each replaces column values and can be chained with ``DataFrame.transform``. They are pure
projections, so a whole chain runs in a single stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import PHONE_PUNCTUATION, standardize_email
from tidyvault.functions.dates import parse_date_with_formats
from tidyvault.functions.text import fold_case, look_up, replace, trim_to_null


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim surrounding spaces and convert empty strings to null. Case is preserved."""
    return df.withColumns({column: trim_to_null(F.col(column)) for column in columns})


def fill_missing(df: DataFrame, column: str, default: str) -> DataFrame:
    """Trim surrounding spaces and replace null or blank values with ``default``."""
    return df.withColumn(
        column, F.coalesce(trim_to_null(F.col(column)), F.lit(default))
    )


def normalize_email(df: DataFrame, column: str) -> DataFrame:
    """Trim and lowercase email addresses; blank values become null."""
    return df.withColumn(column, standardize_email(F.col(column)))


def strip_phone(
    df: DataFrame, column: str, chars: str = PHONE_PUNCTUATION
) -> DataFrame:
    """Remove only the given ``chars`` from phone numbers; null becomes an empty string."""
    phone = F.coalesce(F.col(column), F.lit(""))
    for char in chars:
        phone = replace(phone, char, "")
    return df.withColumn(column, phone)


def prefix_phone(
    df: DataFrame,
    column: str,
    length: int = 10,
    prefix: str = "0",
    flag: str | None = None,
) -> DataFrame:
    """Prepend ``prefix`` to values of exactly ``length`` ASCII digits.

    If ``flag`` is given, add a boolean column with that name indicating which rows were changed.
    """
    phone = F.col(column)
    needs_prefix = phone.rlike(rf"\A[0-9]{{{length}}}\z")
    prefixed = F.when(needs_prefix, F.concat(F.lit(prefix), phone)).otherwise(phone)
    return df.withColumns({column: prefixed} | ({flag: needs_prefix} if flag else {}))


def parse_dates(
    df: DataFrame, column: str, formats: Sequence[str], blank_as: date | None = None
) -> DataFrame:
    """Parse strings as dates using the first matching format; unparseable values become null.

    Empty and space-only strings become ``blank_as``; null stays null.
    """
    text = F.trim(F.col(column))
    parsed = parse_date_with_formats(text, formats)
    if blank_as is not None:
        parsed = F.when(text == "", F.lit(blank_as.isoformat()).cast("date")).otherwise(
            parsed
        )
    return df.withColumn(column, parsed)


def canonicalize_values(
    df: DataFrame, column: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Map values to their canonical form, ignoring case, padding and dotted versus dotless i.

    Values that are not in ``mapping`` are only trimmed. The mapping is inlined in the query plan,
    so keep it small; for a large mapping, join a lookup table instead.
    """
    case_folded = {
        key.strip(" ").upper().replace("İ", "I"): value
        for key, value in mapping.items()
    }
    value = F.col(column)
    return df.withColumn(
        column, F.coalesce(look_up(fold_case(value), case_folded), F.trim(value))
    )


def decode_codes(
    df: DataFrame, column: str, mapping: Mapping[str, str], into: str | None = None
) -> DataFrame:
    """Map exact codes to labels, in place or ``into`` a new column; unmapped values are kept."""
    code = F.col(column)
    return df.withColumn(into or column, F.coalesce(look_up(code, mapping), code))
