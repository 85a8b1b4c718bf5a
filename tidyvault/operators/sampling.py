"""Deterministic fixed-size sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyvault.session import shuffle_partitions

MAX_SALT_BUCKETS = 256


def stratified_sample(
    df: DataFrame, stratum: str, id_column: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum (all rows if fewer), uniformly and without replacement.

    The rows with the smallest id hashes are selected, so the result is independent of row order
    and partitioning. Each stratum is first sampled within salt buckets, so the final ranking sees
    at most ``size`` rows per bucket, however large the stratum is.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    salt = F.pmod(
        F.hash(id_column),
        F.lit(min(shuffle_partitions(df.sparkSession), MAX_SALT_BUCKETS)),
    )
    for partition_by in ([F.col(stratum), salt], [F.col(stratum)]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(id_hash, id_column)
        )
        df = (
            df.withColumn("_place", rank).filter(F.col("_place") <= size).drop("_place")
        )
    return df
