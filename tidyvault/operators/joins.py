"""Joins that handle data skew, where a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.session import shuffle_partitions
from tidyvault.sources.parquet import get_cached_row_count

HOT_KEY_ROWS = 2_000
HOT_KEY_SAMPLE_ROWS = 10
SALT_BUCKETS_PER_TASK = 2
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_KEYS = 2_000_000

# Maps each hot key's hash to its number of salt buckets.
HotKeys = Mapping[int, int]


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Return the salt bucket count for each key, including null, that needs more than one bucket.

    A bucket holds a fixed fraction of the average rows per task, so the result size is bounded by
    the number of tasks. Counts are estimated from a sample and only affect load balancing.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    if (row_count := get_cached_row_count(df)) is not None and row_count < HOT_KEY_ROWS:
        return {}
    sample = df.sample(HOT_KEY_SAMPLE_ROWS / HOT_KEY_ROWS, seed=0)
    counts = sample.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    bucket_count = F.ceil(
        F.try_divide(
            F.col("count") * total_buckets, counts.agg(F.sum("count")).scalar()
        )
    )
    frequent_keys = counts.filter(F.col("count") >= HOT_KEY_SAMPLE_ROWS).withColumn(
        "lanes", bucket_count
    )
    return dict(
        frequent_keys.filter(F.col("lanes") > 1).select("key_hash", "lanes").collect()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join with salting, distributing the ``left`` rows of each hot key across tasks.

    The salt is a hash of ``salt_columns``, so it is deterministic across task retries. Only the
    ``right`` rows with hot keys are replicated, once per salt bucket. Pass ``hot`` to reuse an
    earlier result of ``find_hot_keys``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated right rows")
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, list(keys), how)

    bucket_count = _salt_bucket_count(F.xxhash64(*keys), hot)
    all_salts = F.explode(F.sequence(F.lit(0), bucket_count - 1))
    return (
        left.withColumn("_lane", F.pmod(F.hash(*salt_columns), bucket_count))
        .join(right.withColumn("_lane", all_salts), [*keys, "_lane"], how)
        .drop("_lane")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast join ``lookup`` if it is small enough; otherwise fall back to a salted join."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_columns, how)


def split_by_keys(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``large_df`` into rows whose keys may match ``small_df`` and rows whose keys do not.

    Only key hashes are broadcast, and ``large_df`` is not shuffled. The caller must ensure that
    ``small_df`` has at most ``MAX_BROADCAST_KEYS`` rows.
    """
    key_hash = F.xxhash64(F.lit(0), *keys)
    lookup_hashes = F.broadcast(small_df.select(key_hash.alias("_wanted")))
    is_match = key_hash == F.col("_wanted")
    return large_df.join(lookup_hashes, is_match, "left_semi"), large_df.join(
        lookup_hashes, is_match, "left_anti"
    )


def _salt_bucket_count(key_hash: Column, hot: HotKeys) -> Column:
    """Return a key's salt bucket count, rounded up to a power of two to limit ``isin`` lookups."""
    tiers = defaultdict(list)
    for hash_value, bucket_count in hot.items():
        tiers[2 ** (bucket_count - 1).bit_length()].append(hash_value)
    return F.coalesce(
        *[F.when(key_hash.isin(hashes), n) for n, hashes in tiers.items()], F.lit(1)
    )
