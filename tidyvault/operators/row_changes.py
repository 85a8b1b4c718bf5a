"""Row-level diffs between two snapshots of a table with no primary key.

A table is treated as a multiset of rows. Equality follows ``GROUP BY``: null equals null, NaN
equals NaN, and arrays are compared element-wise. Duplicate rows are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import MAX_BROADCAST_KEYS, split_by_keys
from tidyvault.operators.slicing import EXACT_JSON
from tidyvault.sources.parquet import get_cached_row_count
from tidyvault.sources.scratch import materialize

COPIES_PER_CHUNK = 65_536

# At or above this row count, scanning a table twice is cheaper than a full shuffle.
MIN_ROWS_TO_NARROW = 10_000_000
DIGEST_BYTES = 16


def delta_column_name(columns: Sequence[str]) -> str:
    """Return ``delta``, appending underscores as needed to avoid a collision with ``columns``."""
    name = "delta"
    existing_names = {column.lower() for column in columns}
    while name in existing_names:
        name += "_"
    return name


def compute_row_changes(base: DataFrame, current: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the count delta as the last column.

    If ``base`` is known to be large, row digests are compared first. If the changed digests are few
    enough to broadcast, only the matching rows are then shuffled. This prefilter is skipped when
    the row counts alone indicate too many changes.
    """
    fields = _positional_names(base)
    snapshots = [df.toDF(*fields) for df in (base, current)]
    base_count = get_cached_row_count(base) or 0
    count_diff = abs((get_cached_row_count(current) or base_count) - base_count)
    if base_count >= MIN_ROWS_TO_NARROW and count_diff <= MAX_BROADCAST_KEYS:
        hashed = [df.withColumn("digest", _digest(fields)) for df in snapshots]
        changed = materialize(
            _row_count_deltas(*[df.select("digest") for df in hashed])
        )
        if get_cached_row_count(changed) <= MAX_BROADCAST_KEYS:
            snapshots = [
                split_by_keys(df, changed, ["digest"])[0].drop("digest")
                for df in hashed
            ]
    return _row_count_deltas(*snapshots).toDF(
        *base.columns, delta_column_name(base.columns)
    )


def apply_changes(
    base: DataFrame, changes: DataFrame, removals: int | None = None
) -> DataFrame:
    """Rebuild the current snapshot by applying the output of ``compute_row_changes`` to ``base``.

    Inserts are unioned with the base. Deletes require identical rows to be co-located; if their
    count is given as ``removals`` and is small, only the affected rows are shuffled.
    """
    fields = _positional_names(base)
    copies = F.col("copies")
    df = base.toDF(*fields)
    changes = changes.toDF(*fields, "copies")
    deletes = changes.filter(copies < 0)
    if removals == 0:
        affected, unaffected = df.limit(0), df
    elif removals is not None and removals <= MAX_BROADCAST_KEYS:
        hashable_columns = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        affected, unaffected = split_by_keys(df, deletes, hashable_columns)
    else:
        affected, unaffected = df, df.limit(0)

    signed_counts = affected.withColumn("copies", F.lit(1)).union(deletes)
    remaining = signed_counts.groupBy(*fields).agg(F.sum(copies).alias("copies"))
    changed = expand_copies(remaining.union(changes.filter(copies > 0)), "copies")
    return unaffected.union(changed).toDF(*base.columns)


def compare_rows(base: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row with each snapshot's total and unmatched row counts, including duplicates."""
    fields = _positional_names(base)
    tagged = base.toDF(*fields).withColumn("in_base", F.lit(True))
    tagged = tagged.union(current.toDF(*fields).withColumn("in_base", F.lit(False)))
    counts = tagged.groupBy(*fields).agg(
        F.count_if("in_base").alias("old"), F.count_if(~F.col("in_base")).alias("new")
    )
    base_count = F.col("old")
    current_count = F.col("new")
    totals = {
        "base_rows": base_count,
        "current_rows": current_count,
        "only_in_base": F.greatest(base_count - current_count, F.lit(0)),
        "only_in_current": F.greatest(current_count - base_count, F.lit(0)),
    }
    return counts.agg(
        *[F.zeroifnull(F.sum(c)).alias(name) for name, c in totals.items()]
    )


def expand_copies(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times and drop that column.

    Rows with very large counts are first split into chunks and repartitioned to avoid skew.
    """
    copies = F.col(count_column)
    low_count_df = df.filter(copies.between(1, COPIES_PER_CHUNK))
    offsets = F.sequence(
        F.lit(0).cast("long"), copies - 1, F.lit(COPIES_PER_CHUNK).cast("long")
    )
    chunks = (
        df.filter(copies > COPIES_PER_CHUNK)
        .withColumn("_offset", F.explode(offsets))
        .repartition("_offset", count_column)
        .withColumn(
            count_column, F.least(copies - F.col("_offset"), F.lit(COPIES_PER_CHUNK))
        )
        .drop("_offset")
    )
    explode_expr = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return (
        low_count_df.union(chunks)
        .withColumn("_copy", explode_expr)
        .drop("_copy", count_column)
    )


def _row_count_deltas(base: DataFrame, current: DataFrame) -> DataFrame:
    signed_counts = current.withColumn("delta", F.lit(1)).union(
        base.withColumn("delta", F.lit(-1))
    )
    deltas = signed_counts.groupBy(*base.columns).agg(F.sum("delta").alias("delta"))
    return deltas.filter(F.col("delta") != 0)


def _digest(fields: Sequence[str]) -> Column:
    """Return a truncated SHA-256 hash of the row serialized as JSON.

    JSON distinguishes nulls, empty values and the same value in different columns.
    """
    hex_digest = F.sha2(F.to_json(F.struct(*fields), EXACT_JSON), 256)
    return F.unhex(F.substring(hex_digest, 1, 2 * DIGEST_BYTES))


def _positional_names(df: DataFrame) -> list[str]:
    """Return positional column aliases to avoid issues with dots, spaces and reserved words."""
    return [f"c{index}" for index in range(len(df.columns))]
