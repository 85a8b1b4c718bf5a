"""Helper expressions for building and merging sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256


def sketch_merge_salt() -> Column:
    """Return ``_lane``, a salt column to group by when merging sketches in two stages.

    Without it a single task would fetch and merge the sketch of every input partition.
    """
    return (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("_lane")


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash. Spark's hash skips nulls, so null flags are hashed as well."""
    return F.xxhash64(*[F.col(name).isNull() for name in columns], *columns)
