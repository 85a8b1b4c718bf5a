"""Matching shuffles only candidate records, not the whole dataset."""

import pytest
from pyspark.sql import functions as F

from tests.frames import create_df, create_raw_df, record, rows
from tests.shuffles import count_shuffled_rows, create_shuffle_session
from tidyvault.functions.text import to_ascii_lower
from tidyvault.operators.edit_distance import one_edit_pairs
from tidyvault.plans.identity import matcher
from tidyvault.sources.schemas import REVIEWED_PAIRS


def test_only_paired_profiles_are_shuffled(spark):
    session = create_shuffle_session(spark)
    profiles = create_raw_df(session, [record(n) for n in range(500)])
    pairs = create_df(session, REVIEWED_PAIRS, [(1, 7, 8, True, None)])
    compared = matcher.compare_pairs(pairs, profiles)
    assert count_shuffled_rows(compared) < 10
    assert rows(compared, "first_name", "email") == [(matcher.SAME, matcher.NEAR)]


def test_deletion_variants_are_generated_only_for_match_candidates(spark):
    input_rows = [(n, n, "ece er") for n in range(500)] + [(500, 0, "eca er")]
    texts = create_shuffle_session(spark).createDataFrame(
        input_rows, "id long, block int, text string"
    )
    pairs = one_edit_pairs(texts, "id", ["block"], "text")
    assert count_shuffled_rows(pairs) < 50
    assert rows(pairs, "id_a", "id_b") == [(0, 500)]


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_single_edit_is_detected_at_every_position_and_string_length(spark, id_type):
    edit_pairs = [
        (text, edited)
        for text in ("abç🙂defghijklmnopqr"[:length] for length in range(20))
        for pos in range(len(text) + 1)
        for edited in (
            text[:pos] + "_" + text[pos:],
            text[:pos] + "_" + text[pos + 1 :],
            text[:pos] + text[pos : pos + 2][::-1] + text[pos + 2 :],
        )
        if edited != text
    ]
    input_rows = [
        (2 * block + n, block, text)
        for block, pair in enumerate(edit_pairs)
        for n, text in enumerate(pair)
    ]
    texts = spark.createDataFrame(input_rows, "id long, block int, text string")
    texts = texts.withColumn("id", F.col("id").cast(id_type))
    pairs = one_edit_pairs(texts, "id", ["block"], "text", swaps=True)
    assert sorted(rows(pairs, "block")) == [
        (block,) for block in range(len(edit_pairs))
    ]


def test_to_ascii_lower_folds_turkish_letters_and_preserves_other_diacritics(spark):
    normalized = spark.range(1).select(to_ascii_lower(F.lit("ÇĞIİÖŞÜ çğıiöşü ÄÉ")))
    assert rows(normalized) == [("cgiiosu cgiiosu äé",)]
