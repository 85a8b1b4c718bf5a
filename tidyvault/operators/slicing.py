"""Range partitioning into slices of roughly equal size.

A row's slice depends only on its values and on boundaries that are fixed in the query plan. Unlike
a Spark partition id, it is therefore stable across passes over the data and across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidyvault.session import shuffle_partitions
from tidyvault.sources.parquet import count_rows

SLICE = "_slice"

# Target a few slices per shuffle task, unless that would make the slices too small.
SLICES_PER_TASK = 4
MIN_SLICES = 32
MAX_SLICES = 32_768
MIN_SLICE_ROWS = 10_000
SAMPLE_ROWS_PER_SLICE = 32

EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class Slices:
    """Slice boundaries sorted by ``keys`` and then ``order``, ascending with nulls first.

    Boundaries are stored as JSON to avoid round-tripping their values through Python types.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str]
    cut_type: StructType
    cut_key_hashes: Sequence[int]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before each row's sort key.

        A binary search determines one bit of the slice id per step. Each step is a projection with
        only its candidate boundaries, and Spark compiles them all into the surrounding stage.
        """
        sort_key = _sort_key(self.keys, self.order)
        bits = F.lit(0)
        for level in reversed(range(max(len(self.cuts), 1).bit_length())):
            candidates = self._literal(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            next_bit = F.when(F.get(candidates, bits) <= sort_key, 1).otherwise(0)
            df = df.withColumn(SLICE, bits * 2 + next_bit)
            bits = F.col(SLICE)
        return df

    def holds(self, slice_id: int) -> Column:
        """Return a range predicate for the given slice that can be pushed down to the scan."""
        sort_key = _sort_key(self.keys, self.order)

        def is_at_or_after_boundary(index: int) -> Column:
            if not 0 <= index < len(self.cuts):
                return F.lit(index < 0)
            return sort_key.isNotNull() & (
                sort_key >= self._literal([self.cuts[index]])[0]
            )

        return is_at_or_after_boundary(slice_id - 1) & ~is_at_or_after_boundary(
            slice_id
        )

    def may_span(self) -> Column:
        """Return a predicate for keys on a boundary, the only keys that can span slices."""
        return _key_hash([F.col(key) for key in self.keys]).isin(*self.cut_key_hashes)

    def _literal(self, boundaries: Sequence[str]) -> Column:
        json_array = F.lit(f"[{','.join(boundaries)}]")
        return F.from_json(json_array, ArrayType(self.cut_type), EXACT_JSON)["at"]


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int | None = None,
) -> Slices:
    """Compute boundaries for ``count`` slices, by default based on table size and parallelism.

    Boundaries come from a sample whose size depends on ``count`` rather than on the table size.
    The sample only affects load balancing, never the results.
    """
    row_count = max(count_rows(df), 1)
    if count is None:
        target_slices = SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        count = max(
            MIN_SLICES, min(target_slices, row_count // MIN_SLICE_ROWS, MAX_SLICES)
        )
    fraction = min(1.0, count * SAMPLE_ROWS_PER_SLICE / row_count)
    sample = df.sample(fraction, seed=0).select(_sort_key(keys, order_by).alias("at"))

    def serialize_boundary(boundary: Column) -> Column:
        return F.to_json(F.struct(boundary.alias("at")), EXACT_JSON)

    def hash_boundary_key(boundary_json: Column) -> Column:
        boundary = F.from_json(boundary_json, sample.schema, EXACT_JSON)["at"]
        return _key_hash([boundary[key] for key in keys])

    quantiles = F.transform(
        F.sequence(F.lit(1), F.lit(count)),
        lambda n: F.get("ranked", (n / count * F.size("ranked")).cast("int")),
    )
    boundaries, boundary_key_hashes = (
        sample.agg(F.sort_array(F.collect_list("at")).alias("ranked"))
        .select(
            F.transform(F.array_compact(quantiles), serialize_boundary).alias("cuts")
        )
        .select("cuts", F.array_distinct(F.transform("cuts", hash_boundary_key)))
        .first()
    )
    return Slices(keys, order_by, boundaries, sample.schema, boundary_key_hashes)


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return (
        F.struct(*keys, *order_by) if keys or len(order_by) > 1 else F.col(order_by[0])
    )


def _key_hash(key_columns: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(0), *key_columns)
