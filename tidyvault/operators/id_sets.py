"""Bitmap membership lookups for integer ids that avoid shuffling the input rows.

An id set is encoded as one 64-bit bitmap per block of 64 consecutive ids. Identity column ids are
dense, so the bitmaps for 100 million ids can still be broadcast. If there are too many blocks to
broadcast, the lookup falls back to a shuffle join on the block id, with the same result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import MAX_BROADCAST_KEYS

_BLOCK_BITS = 6


def flag_ids(
    rows: DataFrame, id_column: str, listed: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a boolean column per condition, true if a ``listed`` row with the same id satisfies it.

    Null ids are never flagged. The ids of ``rows`` are scanned first and should be cheap to read.
    """
    row_id = F.col(id_column).cast("long")
    block_id = F.shiftright(row_id, _BLOCK_BITS)
    bit_offset = row_id.bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmaps = listed.groupBy(block_id.alias("_block")).agg(
        *[
            F.bit_or(F.when(cond, mask)).alias(f"_word_{name}")
            for name, cond in conditions.items()
        ]
    )
    min_block, max_block = rows.agg(F.min(block_id), F.max(block_id)).first()
    bitmaps = bitmaps.filter(
        F.col("_block").between(F.lit(min_block), F.lit(max_block))
    )
    if (
        min_block is None
        or max_block - min_block < MAX_BROADCAST_KEYS
        or _is_broadcastable(listed, block_id)
    ):
        bitmaps = F.broadcast(bitmaps)
    flags = {
        name: F.zeroifnull(F.col(f"_word_{name}").bitwiseAND(mask)) != 0
        for name in conditions
    }
    flagged = rows.join(bitmaps, block_id == F.col("_block"), "left").withColumns(flags)
    return flagged.drop(*bitmaps.columns)


def _is_broadcastable(listed: DataFrame, block_id: Column) -> bool:
    return (
        listed.agg(F.approx_count_distinct(block_id)).first()[0] <= MAX_BROADCAST_KEYS
    )
