"""Expressions for email addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyvault.functions.text import lower_case, trim_to_null

# Number of digits in a complete phone number, and the separators commonly used between them.
PHONE_LENGTH = 11
PHONE_PUNCTUATION = "()- ."

# Matches text@text.text. Using the first eligible "@" and "." never misses a match, so the
# quantifiers can be possessive, which keeps matching linear in the length of the input.
EMAIL_PATTERN = r"(?s)\A.[^@]*+@.[^.]*+\.."


def standardize_email(email: Column) -> Column:
    """Trim and lowercase an email for storage and comparison. Blank values become null."""
    return lower_case(trim_to_null(email))


def matches_email_pattern(email: Column) -> Column:
    """Check for the format text@text.text. Intentionally permissive; null for null input."""
    return email.rlike(EMAIL_PATTERN)


def is_valid_email(email: Column) -> Column:
    """Check whether a standardized email is non-null and well formed."""
    return email.isNotNull() & matches_email_pattern(email)


def is_valid_phone(phone: Column) -> Column:
    """Check whether a standardized phone number is exactly ``PHONE_LENGTH`` ASCII digits."""
    return F.coalesce(phone.rlike(rf"\A[0-9]{{{PHONE_LENGTH}}}\z"), F.lit(False))


def mail_domain(email: Column) -> Column:
    """Extract the domain after the last "@", or return null if there is no "@"."""
    return F.when(email.contains("@"), F.substring_index(email, "@", -1))
