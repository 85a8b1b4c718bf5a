import random
import zlib

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import collect_by_id, create_df, generate_text
from tidyvault.llm import language
from tidyvault.llm.language import fit_language_filters, predict_language
from tidyvault.llm.queries import document_languages


def generate_synthetic_language_text(language_id, seed, n_words):
    """Generate text in a synthetic language. All such languages share one alphabet."""
    rng = random.Random(language_id)
    syllables = ["".join(rng.choices("aeioulmnrstkжя中", k=3)) for _ in range(12)]
    return generate_text(seed, n_words, syllables)


@pytest.fixture(scope="module")
def eleven_languages(spark):
    rows = [
        (n, generate_synthetic_language_text(n % 11, n, 300), f"l{n % 11}")
        for n in range(44)
    ]
    return create_df(
        spark, [*rows, rows[0], (50, "unlabelled", None), (None, None, "silent")]
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_data):
    predictions = collect_by_id(document_languages(spark, sample_data))
    is_correct = []
    for doc in corpus.stored(sample_data, "documents"):
        row = predictions[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1
        is_correct += [row.lang_pred == doc["lang"]] * row.held_out
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in range(12)}
    rows = [
        (
            n,
            generate_synthetic_language_text(is_held_out, n, 50),
            "held" if is_held_out else "open",
        )
        for n, is_held_out in held_out.items()
    ]
    data_dir = corpus.write_data_dir(tmp_path, documents=corpus.table(rows))
    assert {row.lang_pred for row in document_languages(spark, data_dir).collect()} == {
        "open"
    }


def test_handles_over_eight_languages_edge_cases_and_untruncated_long_text(
    spark, eleven_languages
):
    filters = fit_language_filters(eleven_languages)
    bilingual_text = f"{generate_synthetic_language_text(1, 0, 9000)} {generate_synthetic_language_text(9, 0, 20_000)}"
    texts = [
        *[generate_synthetic_language_text(n, 99, 15).upper() for n in range(11)],
        bilingual_text,
        None,
        "",
        "12 ² 😀 ́",
    ]
    predictions = collect_by_id(
        predict_language(create_df(spark, enumerate([*texts, "ω"])), filters)
    )
    expected = [f"l{n}" for n in range(11)] + ["l9"] + ["und"] * 3
    assert [predictions[n].lang_pred for n in range(len(texts))] == expected
    assert (
        predictions[len(texts)].lang_pred in filters.languages
        and "silent" not in filters.languages
    )
    refitted = fit_language_filters(eleven_languages.repartition(3))
    assert np.array_equal(refitted.masks, filters.masks)


def test_corrects_scores_for_false_positives_in_small_filters(spark, eleven_languages):
    filters = fit_language_filters(eleven_languages, slot_bits=9)
    unseen_text = "".join(
        map(chr, random.Random(1).choices(range(0x5000, 0x9000), k=20_000))
    )
    assert filters.false_positive_rates.min() > 0.3
    assert (
        predict_language(create_df(spark, [(1, unseen_text)]), filters).first().score
        < 0.05
    )


def test_handles_empty_tables_and_rejects_too_many_languages(
    spark, eleven_languages, monkeypatch
):
    empty_filters = fit_language_filters(create_df(spark, []))
    assert tuple(
        predict_language(create_df(spark, [(1, "text")]), empty_filters).first()
    ) == (1, "und", 0)
    assert predict_language(create_df(spark, []), empty_filters).isEmpty()
    monkeypatch.setattr(language, "MAX_LANGUAGES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        fit_language_filters(eleven_languages)
