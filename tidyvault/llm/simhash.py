"""Near-duplicate detection with 64-bit SimHash fingerprints.

Text is lowercased (A-Z only), split on ASCII whitespace and converted to overlapping shingles. Text
shorter than the shingle size forms a single shingle. A fingerprint bit is set if it is set in the
XXH64 hash of more than half of the shingles. Near-duplicate groups are the connected components of
the graph that links fingerprints within the maximum Hamming distance.

Grouping never shuffles the text. Identical fingerprints are deduplicated before the join, so its
cost does not grow with the number of exact duplicates.

Null or blank text has fingerprint zero and is matched like any other text. Rows with a null or
duplicate ``doc_id`` are grouped by their own text, and empty input produces empty output. Other
columns are neither read nor modified.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.batches import limit_arrow_batch_size
from tidyvault.llm.hamming_join import BLOCK_POINTS, find_spanning_edges
from tidyvault.operators.components import connected_components
from tidyvault.operators.joins import lookup_join
from tidyvault.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BIT_COUNT_BATCH_ROWS = 2**15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash(texts):
        return pa.array(
            [_simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Add a ``first`` struct with the ``doc_id`` and ``fingerprint`` of the group's canonical row.

    ``fingerprints`` must have those two columns and is scanned twice. The canonical row has the
    smallest ID, with nulls last and ties broken by the smaller fingerprint.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "fingerprint"
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
        )
    )
    edges = find_spanning_edges(nodes, max_distance, block_points).distinct()
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_nodes = materialize(
        nodes.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select(
            "fingerprint",
            "doc_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_rows = materialize(
        duplicate_nodes.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    canonical_lookup = lookup_join(
        duplicate_nodes, canonical_rows, ["component"], ["fingerprint"]
    )
    return lookup_join(
        fingerprints,
        canonical_lookup.select("fingerprint", "first"),
        ["fingerprint"],
        ["doc_id"],
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first", sort_key).dropFields("lacks_id").alias("first"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ``doc_id``)."""
    return _fingerprint_and_group(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one document per group, the one with the smallest ID, preserving all columns.

    Keep/drop decisions are joined back to the documents on ``doc_id``. Fingerprints are recomputed
    only for rows with duplicate IDs.
    """
    join_key = F.struct("doc_id").alias("key")
    row_key = F.struct("doc_id", "fingerprint")
    groups = _fingerprint_and_group(docs, shingle_words, max_distance)
    decisions = materialize(
        groups.groupBy(join_key)
        .agg(
            (F.count("*") > 1).alias("shared_id"),
            F.bool_or(F.col("first") == row_key).alias("stays"),
        )
        .filter(F.col("shared_id") | ~F.col("stays"))
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), join_key)
    flagged_docs = lookup_join(keyed_docs, decisions, ["key"], ["doc.text"])
    unique_id_docs = flagged_docs.filter(F.col("stays").isNull()).select("doc.*")
    if decisions.filter("stays").isEmpty():
        return unique_id_docs

    recomputed_fingerprint = fingerprint(F.col("doc.text"), shingle_words).alias(
        "fingerprint"
    )
    dedup_key = F.struct("doc.doc_id", recomputed_fingerprint).alias("first")
    candidates = (
        flagged_docs.filter("stays").select("doc", dedup_key).dropDuplicates(["first"])
    )
    canonical_keys = groups.select("first").distinct()
    return unique_id_docs.union(
        candidates.join(canonical_keys, "first", "left_semi").select("doc.*")
    )


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(limit_arrow_batch_size(fingerprints)), max_distance
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BIT_COUNT_BATCH_ROWS):
        bits = np.unpackbits(
            hashes[start : start + _BIT_COUNT_BATCH_ROWS].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )
