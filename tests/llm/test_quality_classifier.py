import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df, generate_text
from tidyvault.llm.quality_classifier import fit_quality_scorer, score_documents
from tidyvault.llm.queries import quality_scores
from tidyvault.llm.weak_labels import maximise_likelihood


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(1)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.99, 0.5])
    specificity = np.array([0.6, 0.85, 0.8, 0.4, 0.5])
    is_good = rng.random((200_000, 1)) < 0.8
    is_correct = rng.random((200_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((200_000, 5)) < 0.7)

    model = maximise_likelihood(*np.unique(votes, axis=0, return_counts=True))
    assert model.shares[0] == pytest.approx(0.8, abs=0.02)
    assert np.allclose(model.accuracies(), (sensitivity, specificity), atol=0.02)


@pytest.mark.parametrize(
    "counts", [(900, 9, 50, 50), (900, 9, 200, 15), (300, 3, 20, 300)]
)
def test_defects_flagged_by_different_labellers_are_classified_as_low_quality(counts):
    all_positive = [1, 1, 1, 1, 1, 1]
    one_abstention = [1, 1, 1, 1, 1, 0]
    patterns = np.array(
        [all_positive, one_abstention, [-1, -1, 1, 1, 1, 1], [1, 1, -1, -1, -1, 1]]
    )
    is_good = (
        maximise_likelihood(patterns, np.array(counts)).posteriors(patterns)[:, 0] > 0.5
    )
    assert is_good.tolist() == [True, True, False, False]


def test_scores_agree_with_held_out_labels(spark, sample_data):
    result = quality_scores(spark, sample_data)
    scores = collect_by_id(result)
    labels = corpus.stored(sample_data, "labels")
    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        is_correct = [
            scores[x["doc_id"]].kept == quality
            for x in labels
            if x["quality"] == quality
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
    assert corpus.get_physical_plan(result).count("quality_margin(") == 1


def test_scorer_trained_on_bounded_sample_handles_unseen_and_edge_case_texts(spark):
    def generate_corrupted_text(seed):
        """Return text deliberately corrupted with uppercase letters and symbols."""
        return generate_text(seed, 80).upper().replace(" ", "$$ ")

    texts = [
        generate_corrupted_text(n) if n % 4 == 0 else generate_text(n, 80)
        for n in range(400)
    ]
    docs = create_df(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[1]), (None, texts[1])]
    )
    scorer = fit_quality_scorer(docs, max_training_rows=150)

    unseen_texts = [
        generate_text(999, 30_000),
        generate_corrupted_text(998),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_id(
        score_documents(create_df(spark, enumerate(unseen_texts)), scorer)
    )
    assert scores[0].kept and not scores[1].kept
    assert [scores[n].score for n in (2, 3, 4)] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in scores.values())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_score_defaults_to_one_half_without_usable_training_data(spark, rows):
    scorer = fit_quality_scorer(create_df(spark, rows))
    assert (
        score_documents(create_df(spark, [(1, "some text")]), scorer).first().score
        == 0.5
    )
