"""Validation rules, reject reasons and routing of invalid rows.

The rules defined here are independent: a missing value fails only the rule that requires it.
The same list of rules can therefore report either the first failure or all failures.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import matches_email_pattern

REASON = "reject_reason"


@dataclass(frozen=True, eq=False)
class Rule:
    """A reject reason code and its failure condition. A null condition counts as a pass."""

    code: str
    broken: Column


def check_required(column: str, code: str) -> Rule:
    """Return a rule that rejects nulls and empty strings."""
    return Rule(code, F.coalesce(F.col(column), F.lit("")) == "")


def check_email_shape(column: str, code: str) -> Rule:
    """Return a rule that rejects values not matching the pattern text@text.text."""
    return Rule(code, ~matches_email_pattern(F.col(column)))


def check_digits_only(column: str, code: str) -> Rule:
    """Return a rule that rejects values containing anything other than ASCII digits."""
    return Rule(code, F.col(column).rlike("[^0-9]"))


def check_length(column: str, length: int, code: str) -> Rule:
    """Return a rule that rejects non-empty strings that are not ``length`` code points long."""
    return Rule(code, ~F.length(column).isin(0, length))


def check_date_parsed(column: str, code: str) -> Rule:
    """Return a rule that rejects dates that were missing or could not be parsed."""
    return Rule(code, F.col(column).isNull())


def flag_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a boolean failure column per rule, named after its lowercased code."""
    return df.withColumns(
        {rule.code.lower(): F.coalesce(rule.broken, F.lit(False)) for rule in rules}
    )


def add_reject_reason(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``reject_reason`` to the code of the first failed rule, or null if all pass.

    An existing reject reason is preserved, so rules can be applied in several steps.
    """
    existing_reason = [F.col(REASON)] if REASON in df.columns else []
    reasons = [F.when(rule.broken, rule.code) for rule in rules]
    return df.withColumn(REASON, F.coalesce(*existing_reason, *reasons))


def filter_by_validity(df: DataFrame, *, valid: bool) -> DataFrame:
    """Return the rows with no reject reason if ``valid``, otherwise all remaining rows."""
    return df.filter(F.col(REASON).isNull() if valid else F.col(REASON).isNotNull())


def build_reject_rows(
    raw: DataFrame, validated: DataFrame, id_column: str
) -> DataFrame:
    """Join each invalid row's reject reason to its original raw values."""
    return raw.join(
        filter_by_validity(validated, valid=False).select(id_column, REASON), id_column
    )
