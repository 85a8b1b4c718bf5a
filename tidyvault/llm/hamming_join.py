"""Similarity join of 64-bit fingerprints on Hamming distance, implemented as a grid range join.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.
Segments are narrow because the popcounts of wide segments concentrate around their mean, which
would put most of a corpus into a few cells.

Points within Manhattan distance r differ on at most r axes. Each grid uses half of the axes, and
the grids are chosen so that for any r axes, at least one grid excludes them all (Pagh,
"Locality-sensitive hashing without false negatives", SODA 2016). Matching points therefore always
share a cell. Within a cell, candidate pairs are filtered on the lower bound before the exact
distance is checked.

Each task emits only a spanning forest of its verified matches instead of every pair. To handle
skew, an oversized cell is split into blocks, and each pair of blocks is processed as one tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import lookup_join
from tidyvault.sources.scratch import materialize

SEGMENTS = 32
BLOCK_POINTS = 4096
SAMPLED_POINTS_PER_BLOCK = 32

_CHUNK_POINTS = 2**14
_LOW_BITS = 0x5555_5555_5555_5555


def segment_counts(fingerprint: Column) -> Column:
    """Embed a fingerprint by replacing each segment with its popcount in unary: 00, 01 or 11.

    With this encoding, the Manhattan distance between embeddings is the number of differing bits.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments used as its axes.

    Axes and grids are labelled with vectors of ``max_distance + 1`` bits, and a grid uses the axes
    whose label is not orthogonal to its own. For any ``max_distance`` axes, at least one grid's
    label is orthogonal to all of theirs.
    """
    num_grids = 2 ** (max_distance + 1) - 1
    labels = [1 + axis * 37 % num_grids for axis in range(SEGMENTS)]
    masks = [
        sum(
            0b11 << 2 * axis
            for axis, label in enumerate(labels)
            if (label & grid).bit_count() % 2
        )
        for grid in range(1, num_grids + 1)
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]


def find_spanning_edges(
    points: DataFrame, max_distance: int, block_size: int = BLOCK_POINTS
) -> DataFrame:
    """Return edges that preserve the connected components of the fingerprint similarity graph.

    Two fingerprints are adjacent in that graph if they differ in at most ``max_distance`` bits.
    ``points`` must be unique on ``fingerprint``. ``block_size`` only affects work distribution.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _build_spanning_forest(batch["tile"], max_distance),
                ["fingerprint", "root"],
            )

    tiles = _build_tiles(points, max_distance, block_size)
    return tiles.mapInArrow(build_forests, "fingerprint long, root long")


def _assign_grid_cells(points: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint, cell`` for every grid. Cell hash collisions only add candidates."""
    masks = F.array(*[F.lit(mask).cast("long") for mask in grid_masks(max_distance)])
    coordinates = segment_counts(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    return points.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.hash("mask", coordinates).alias("cell")
    )


def _build_tiles(points: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Build one ``tile`` per cell, or one per block pair if sampling shows the cell is skewed."""
    sampled_per_block = min(block_size, SAMPLED_POINTS_PER_BLOCK)
    skewed_cells = (
        _assign_grid_cells(
            points.sample(sampled_per_block / block_size, seed=0), max_distance
        )
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / sampled_per_block).cast("int").alias("blocks"))
        .filter(F.col("blocks") > 2)
    )
    cells = lookup_join(
        _assign_grid_cells(points, max_distance),
        materialize(skewed_cells),
        ["cell"],
        ["fingerprint"],
    )

    num_blocks = F.coalesce("blocks", F.lit(2))
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks).cast("int")
    other_block = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    tile_assignments = (
        cells.select(
            "cell", "fingerprint", block.alias("own"), other_block.alias("other")
        )
        .filter(F.col("own") != F.col("other"))
        .select(
            "cell",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "fingerprint",
        )
    )

    def with_embedding(fingerprint: Column) -> Column:
        return F.struct(
            fingerprint.alias("bits"), segment_counts(fingerprint).alias("counts")
        )

    # Partial aggregation does not reduce the data for collect_list, so shuffle the raw rows first.
    return (
        tile_assignments.repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .select(F.transform("members", with_embedding).alias("tile"))
    )


def _build_spanning_forest(tiles: pa.ListArray, max_distance: int) -> list[np.ndarray]:
    """Compare the points in each tile and map matching points to their component's root.

    Tiles of similar size are concatenated into chunks that fit the CPU cache, and each point is
    compared with the one ``offset`` positions ahead. Comparisons across tiles are harmless.
    """
    sizes = tiles.value_lengths().to_numpy()
    order = np.argsort(sizes)
    chunk_ids = np.cumsum(sizes[order]) // _CHUNK_POINTS + np.log2(sizes[order]).astype(
        int
    )
    edges = []
    for tile_indices in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
        points = tiles.take(tile_indices).flatten()
        bits, counts = (field.to_numpy().view(np.uint64) for field in points.flatten())
        roots = np.arange(len(bits))
        for offset in range(1, sizes[tile_indices].max(initial=0)):
            candidates = np.flatnonzero(
                np.bitwise_count(counts[:-offset] ^ counts[offset:]) <= max_distance
            )
            if len(candidates):
                matches = candidates[
                    np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                    <= max_distance
                ]
                roots = _union_components(roots, matches, matches + offset)
        edges.append(np.stack([bits, bits[roots]])[:, bits != bits[roots]])
    return list(np.hstack(edges).astype(np.int64))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left``/``right`` node pair using vectorized union-find."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
