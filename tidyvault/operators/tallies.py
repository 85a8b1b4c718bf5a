"""Reshaping helpers for reports that have a fixed set of rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LabelledColumns = Mapping[str, Mapping[str, Column]]


def stack(label_column: str, columns_by_label: LabelledColumns) -> Column:
    """Return a generator column that unpivots each input row into one row per label."""
    return F.inline(_labelled_structs(label_column, columns_by_label))


def aggregate_by_label(
    df: DataFrame, label_column: str, columns_by_label: LabelledColumns
) -> DataFrame:
    """Compute one row of aggregates per label in a single scan, even if ``df`` is empty."""
    return df.agg(
        _labelled_structs(label_column, columns_by_label).alias("rows")
    ).select(F.inline("rows"))


def _labelled_structs(label_column: str, columns_by_label: LabelledColumns) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(label).alias(label_column),
                *[c.alias(name) for name, c in columns.items()],
            )
            for label, columns in columns_by_label.items()
        ]
    )
