"""Skew-resistant detection of duplicate and new keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.id_sets import flag_ids

DUPLICATE = "is_duplicate"
NEW = "is_new"


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once, with their ``row_count``."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def flag_duplicates(
    df: DataFrame,
    key: str | Column,
    id_column: str,
    known: DataFrame | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Add ``is_duplicate``, which is true if another row has the same non-null key.

    Joining counts back on the key would send all rows of a hot key, and all nulls, to one task.
    Instead, an aggregation that combines such keys before the shuffle finds the ids of rows with
    a unique key. The join is then on the unique ``id_column``, which avoids skew.

    If ``known`` (a single column of keys) is given, the same shuffle also yields ``is_new``,
    which is true if a row's key is unique in ``df`` and absent from ``known``.

    With ``in_place``, the flags are added by ``flag_ids``, which requires integer ids.
    """
    key = F.col(key) if isinstance(key, str) else key
    key_ids = df.select(key.alias("_key"), id_column)
    if known is not None:
        key_ids = key_ids.unionByName(known.toDF("_key"), allowMissingColumns=True)
    unique_key_ids = (
        key_ids.groupBy("_key")
        .agg(
            F.count(id_column).alias("_rows"),
            F.min(id_column).alias(id_column),
            (F.count("*") == 1).alias(NEW),
        )
        .filter(F.col("_rows") == 1)
        .select(id_column, NEW)
    )
    if in_place:
        flagged = flag_ids(
            df, id_column, unique_key_ids, {"_alone": F.lit(True), NEW: F.col(NEW)}
        )
        flagged = flagged.withColumn(
            DUPLICATE, key.isNotNull() & ~F.col("_alone")
        ).drop("_alone")
        return flagged.drop(NEW) if known is None else flagged
    flagged = (
        df.withColumn(DUPLICATE, key.isNotNull())
        .repartition(id_column)
        .join(unique_key_ids, id_column, "left")
        .withColumn(DUPLICATE, F.col(DUPLICATE) & F.col(NEW).isNull())
    )
    return flagged.drop(NEW) if known is None else flagged.fillna({NEW: False})


def filter_unique_key_rows(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows that match ``condition`` and whose keys are unique across all of ``df``.

    Uses one scan and one shuffle, in which non-matching rows carry only their keys. The result
    is partitioned by ``keys``, so a subsequent join on them needs no second shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    is_match = F.col("_wanted")
    return (
        df.withColumn("_wanted", condition)
        .groupBy(*keys)
        .agg(
            ((F.count("*") == 1) & F.bool_or(is_match)).alias("_sole"),
            *[
                F.any_value(F.when(is_match, F.col(column))).alias(column)
                for column in value_columns
            ],
        )
        .filter("_sole")
        .select(*df.columns)
    )


def filter_new_keys(
    df: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose keys do not exist in ``target``.

    With ``in_place``, the lookup uses ``flag_ids``, which requires a single integer key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if in_place:
        (key,) = keys
        flagged = flag_ids(df, key, target, {"_known": F.lit(True)})
        return flagged.filter(~F.col("_known")).drop("_known")
    return df.join(target.select(*keys), keys, "left_anti").select(*df.columns)
