"""Split a table into consecutive time ranges to process a backlog chronologically."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal


def split_by_time(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into one batch per cutoff (an exclusive upper bound), plus one for the rest.

    Every row is in exactly one batch; rows with a null timestamp go in the last.
    """
    batches, timestamp = [], F.col(time_column)
    for cutoff in sorted(cutoffs):
        batches.append(df.filter(timestamp < timestamp_literal(cutoff)))
        df = df.filter(timestamp.isNull() | (timestamp >= timestamp_literal(cutoff)))
    return [*batches, df]
