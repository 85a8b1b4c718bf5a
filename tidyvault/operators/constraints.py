"""Column defaults and constraints, which Parquet tables accept in a schema but do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (constraint type, column name or comma-separated column names)
ConstraintName = tuple[str, str]


@dataclass(frozen=True)
class Constraints:
    """Primary key, not-null, unique and width constraints of a table. Widths are in code points."""

    primary_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    def without_keys(self) -> Constraints:
        """Return only the row-level constraints (not-null and width)."""
        return Constraints(required=self.required, widths=self.widths)

    def keys(self) -> dict[ConstraintName, tuple[str, ...]]:
        """Map each primary key or unique constraint to its columns."""
        declared = [
            ("PRIMARY_KEY", self.primary_key),
            *[("UNIQUE", (c,)) for c in self.unique],
        ]
        return {(kind, ",".join(key)): key for kind, key in declared if key}

    def width_breaches(self) -> dict[str, Column]:
        """Map each width-limited column to a condition that is true if its value is too long."""
        return {
            column: F.length(column) > width for column, width in self.widths.items()
        }

    def too_wide(self) -> Column:
        """Return a condition that is true if any value in the row exceeds its column width."""
        return F.coalesce(
            reduce(or_, self.width_breaches().values(), F.lit(False)), F.lit(False)
        )

    def row_breaches(self) -> dict[ConstraintName, Column]:
        """Map each row-level constraint to its violation condition."""
        null_checks = {
            ("NOT_NULL", column): F.col(column).isNull() for column in self.required
        }
        return null_checks | {
            ("WIDTH", column): check for column, check in self.width_breaches().items()
        }

    def breached_by(self, row: Mapping[str, Any]) -> list[ConstraintName]:
        """Return the row-level constraints that a single row violates, evaluated in Python."""
        null_violations = [
            ("NOT_NULL", column) for column in self.required if row.get(column) is None
        ]
        oversized_columns = [
            c for c, width in self.widths.items() if len(row.get(c) or "") > width
        ]
        return null_violations + [("WIDTH", column) for column in oversized_columns]


class ConstraintViolation(Exception):
    """Raised when an entire write is rejected because some rows violate the table's constraints."""

    def __init__(
        self,
        table: str,
        violations: Mapping[ConstraintName, int],
        input_row_count: int,
        oversized_row_count: int = 0,
    ):
        self.breaches = dict(violations)
        self.offered_rows = input_row_count
        self.too_wide_rows = oversized_row_count
        details = ", ".join(
            f"{kind} on {name}: {n}" for (kind, name), n in violations.items()
        )
        super().__init__(f"write to {table} refused; rows in breach of {details}")


def apply_column_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their defaults. Existing columns are unchanged, including nulls."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def count_violations(
    df: DataFrame, constraints: Constraints, existing: DataFrame | None = None
) -> DataFrame:
    """Count the rows of ``df`` that would violate each constraint if appended to ``existing``.

    Returns ``constraint_type, column_name, violation_count``, including zero counts.
    A row counts toward every constraint it violates, and all rows with a duplicate key count.
    A key is checked against ``existing`` only if ``existing`` has all of the key's columns.
    """
    reports = [
        count_duplicate_key_rows(df, key, existing).select(
            _report_rows({name: F.col("rows")})
        )
        for name, key in constraints.keys().items()
    ]
    if checks := constraints.row_breaches():
        reports.append(
            df.agg(_report_rows({name: F.count_if(c) for name, c in checks.items()}))
        )
    if not reports:
        raise ValueError("there are no constraints to check")
    return reduce(DataFrame.union, reports).select(F.inline("report"))


def count_duplicate_key_rows(
    df: DataFrame, key: Sequence[str], existing: DataFrame | None
) -> DataFrame:
    """Return a single-row count of ``df`` rows sharing a non-null key with a new or existing row."""
    key_rows = df.dropna(subset=list(key)).select(*key, F.lit(1).alias("_new"))
    if existing is not None and set(key) <= set(existing.columns):
        key_rows = key_rows.unionByName(existing.select(*key, F.lit(0).alias("_new")))
    key_counts = key_rows.groupBy(*key).agg(
        F.sum("_new").alias("_new"), F.count("*").alias("_all")
    )
    return key_counts.filter(F.col("_all") > 1).agg(
        F.zeroifnull(F.sum("_new")).alias("rows")
    )


def _report_rows(counts: Mapping[ConstraintName, Column]) -> Column:
    rows = [
        F.struct(
            F.lit(kind).alias("constraint_type"),
            F.lit(column).alias("column_name"),
            count.alias("violation_count"),
        )
        for (kind, column), count in counts.items()
    ]
    return F.array(*rows).alias("report")
