import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tidyvault.llm import hamming_join, simhash
from tidyvault.llm.queries import simhash_groups


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    majority_bits = [2 * column.count("1") > len(hashes) for column in zip(*hashes)]
    return sum(bit << position for position, bit in enumerate(reversed(majority_bits)))


def group_brute_force(fingerprints, max_distance=4):
    """Map each ID to the smallest ID in its connected component using pairwise Hamming distance."""
    component_ids = {}
    unvisited = dict(sorted(fingerprints.items()))
    while unvisited:
        root_id = next(iter(unvisited))
        frontier = {root_id: unvisited.pop(root_id)}
        while frontier:
            doc_id, fingerprint = frontier.popitem()
            component_ids[doc_id] = root_id
            neighbors = [
                n
                for n, other in unvisited.items()
                if (fingerprint ^ other).bit_count() <= max_distance
            ]
            frontier |= {n: unvisited.pop(n) for n in neighbors}
    return component_ids


def assert_matches_brute_force(spark, data_dir):
    docs = corpus.stored(data_dir, "documents")
    fingerprints = {
        doc["doc_id"]: compute_reference_fingerprint(doc["text"]) for doc in docs
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root_id)
        for n, root_id in group_brute_force(fingerprints).items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, data_dir).collect())) == sorted(
        expected
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_groups_match_brute_force_on_sample_data(spark, sample_data):
    assert_matches_brute_force(spark, sample_data)


def test_groups_match_brute_force_on_edge_case_texts(spark, tmp_path):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD",
        "école",
        "ÉCOLE",
        "a b c d e",
        long_text,
        f"{long_text.upper()} more",
    ]
    data_dir = corpus.write_data_dir(tmp_path, documents=corpus.table(enumerate(texts)))
    assert_matches_brute_force(spark, data_dir)


@pytest.mark.parametrize("max_distance, block_points", [(4, 4096), (4, 8), (2, 4096)])
def test_groups_match_brute_force_on_chains_and_dense_cells(
    spark, max_distance, block_points
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    chain = [2**64 - 1]
    for _ in range(200):
        chain.append(flip_random_bits(chain[-1], max_distance + (rng.random() < 0.2)))
    dense_cluster = [
        flip_random_bits(0xF0F0_1234_9999_0F0F, rng.randint(0, 5)) for _ in range(300)
    ]
    # These have equal segment counts, so only the exact Hamming distance check distinguishes them.
    embedding_collisions = [
        int("".join(rng.choices(["01", "10"], k=32)), 2) for _ in range(60)
    ]
    points = chain + dense_cluster + embedding_collisions
    fingerprints = dict(zip(rng.sample(range(9999), len(points)), points))

    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    grouped = simhash.group_fingerprints(df, max_distance, block_points).collect()
    assert {row.doc_id: row.first.doc_id for row in grouped} == group_brute_force(
        fingerprints, max_distance
    )


@pytest.mark.parametrize("max_distance", range(5))
def test_every_combination_of_changed_axes_has_a_disjoint_grid_mask(max_distance):
    masks = hamming_join.grid_masks(max_distance)
    for axes in combinations(range(hamming_join.SEGMENTS), max_distance):
        changed_bits = sum(0b11 << 2 * axis for axis in axes)
        assert any(not mask & changed_bits for mask in masks)


def test_embedding_encodes_bit_count_per_segment(spark):
    counts = hamming_join.segment_counts(
        F.lit(to_signed_int64(0b10 << 62 | 0b11_10_01_00))
    )
    assert spark.range(1).select(counts).first()[0] == 0b01 << 62 | 0b11_01_01_00


def test_deduplication_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d, e = (generate_text(seed, 2000) for seed in range(5))
    expected = [(1, a), (3, b), (3, c), (None, d), (5, None), (7, e)]
    duplicates = [(2, f"{a} x"), (3, a), (3, b), (None, b), (None, d), (6, "")]
    deduplicated_df = simhash.drop_near_duplicates(
        create_df(spark, duplicates + expected)
    )
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        create_df(spark, expected).collect(), key=repr
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_df(spark, [])).isEmpty()
