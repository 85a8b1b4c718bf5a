"""Standardization of raw customer records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.dates import (
    parse_date_with_formats,
    find_matching_format_index,
)
from tidyvault.operators import cleansing
from tidyvault.sources.schemas import CUSTOMER_FIELDS

UNKNOWN_LAST_NAME = "Unknown"

# Accepted birth date formats. Order matters: 05/06/1977 is parsed as 5 June.
BIRTH_DATE_FORMATS = (
    "yyyy-M-d[ H:m:s]",
    "d.M.yyyy",
    "d/M/yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "M/d/yyyy",
    "MMM d yyyy",
)

# Canonical spellings of the known cities.
KNOWN_CITIES = (
    "Ankara",
    "İstanbul",
    "İzmir",
    "Bursa",
    "Antalya",
    "Adana",
    "Konya",
    "Mersin",
)


@dataclass(frozen=True)
class StandardizationConfig:
    """Configuration options for standardization."""

    unknown_last_name: str = UNKNOWN_LAST_NAME
    birth_date_formats: Sequence[str] = BIRTH_DATE_FORMATS
    blank_birth_date_as: date | None = None
    cities: Sequence[str] = KNOWN_CITIES


DEFAULT_STANDARDIZATION_CONFIG = StandardizationConfig()


def with_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Copy the six raw fields into the ``received`` struct, which staging does not modify."""
    return raw_df.withColumn("received", F.struct(*CUSTOMER_FIELDS))


def standardize_text_fields(
    df: DataFrame,
    config: StandardizationConfig = DEFAULT_STANDARDIZATION_CONFIG,
    phone_flag_column: str | None = None,
) -> DataFrame:
    """Standardize names, email, phone and city, leaving all other columns unchanged.

    If ``phone_flag_column`` is given, add it to flag phone numbers that gained a leading zero.
    """
    return (
        df.transform(cleansing.blank_to_null, ["first_name"])
        .transform(cleansing.fill_missing, "last_name", config.unknown_last_name)
        .transform(cleansing.normalize_email, "email")
        .transform(cleansing.strip_phone, "phone")
        .transform(cleansing.prefix_phone, "phone", flag=phone_flag_column)
        .transform(
            cleansing.canonicalize_values,
            "city",
            {city: city for city in config.cities},
        )
    )


def stage(
    raw_df: DataFrame,
    config: StandardizationConfig = DEFAULT_STANDARDIZATION_CONFIG,
    phone_flag_column: str | None = None,
) -> DataFrame:
    """Standardize all six fields. Rows are processed independently and none are dropped."""
    return standardize_text_fields(raw_df, config, phone_flag_column).transform(
        cleansing.parse_dates,
        "birth_date",
        config.birth_date_formats,
        config.blank_birth_date_as,
    )


def detect_birth_date_formats(
    raw_df: DataFrame, formats: Sequence[str] = BIRTH_DATE_FORMATS
) -> DataFrame:
    """Return each record's parsed birth date and the matching format's index as ``form_no``."""
    trimmed_date = F.trim("birth_date")
    return raw_df.select(
        "raw_id",
        parse_date_with_formats(trimmed_date, formats).alias("birth_date"),
        find_matching_format_index(trimmed_date, formats).alias("form_no"),
    )
