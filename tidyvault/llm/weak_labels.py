"""Weak supervision: combine labeling function votes into probabilities without ground truth.

Each labeling function (LF) votes good or bad on a document, or abstains. Agreement between
overlapping LFs indicates each one's accuracy on good and bad documents. Expectation-maximization
(EM) estimates those accuracies (Dawid and Skene, 1979), and Bayes' rule then weights the votes.

Good documents are fairly homogeneous, but bad ones have different defects, and LFs that detect the
same defect are correlated. With a single bad class, the model would fit one defect and classify
the others as good. The bad class is therefore a mixture, with separate accuracies per component.

The model needs only the document count per vote pattern. These counts are aggregated over the
whole corpus, and the number of patterns is bounded regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.arrays import let
from tidyvault.llm.measures import TextMetrics

GOOD, ABSTAIN, BAD = 1, 0, -1

# Limits the number of vote patterns to 3 ** MAX_LABELLERS.
MAX_LABELLERS = 10
MIN_WORDS = 5
MAX_ITERATIONS = 500

# Additive smoothing: a pseudocount per outcome, so that no vote has zero probability.
SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelingFunction:
    """Votes good if ``defect`` is at most ``good_up_to`` and bad if it is at least ``bad_from``."""

    name: str
    defect: Callable[[TextMetrics], Column]
    good_up_to: float
    bad_from: float


def _ratio(numerator: str, denominator: str) -> Callable[[TextMetrics], Column]:
    return lambda counts: F.try_divide(counts[numerator], counts[denominator])


def _repetition_score(counts: TextMetrics) -> Column:
    """Return 1 minus Herdan's C, a lexical diversity measure largely independent of text length."""
    return 1 - F.try_divide(F.log(counts["n_distinct_words"]), F.log(counts["n_words"]))


def _missing_end_punctuation(counts: TextMetrics) -> Column:
    """Return 1 if the text lacks sentence-ending punctuation, otherwise 0."""
    suffix = F.right(counts.text, F.lit(20))
    return (~suffix.rlike(r"[\p{L}\p{N}][.?!。][\p{Pe}\p{Pf}\"']?\s*\z")).cast("int")


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", _ratio("n_symbols", "n_words"), 0.02, 0.1),
    LabelingFunction("non_letters", _ratio("n_non_letters", "n_words"), 0.3, 0.45),
    LabelingFunction("capitals", _ratio("n_capitals", "n_words"), 0.4, 1.0),
    LabelingFunction("monotony", _repetition_score, 0.12, 0.2),
    LabelingFunction("repeated_phrases", _ratio("n_repeat_words", "n_words"), 0.2, 0.5),
    LabelingFunction("repeated_lines", _ratio("n_dup_lines", "n_lines"), 0.1, 0.4),
    LabelingFunction("unfinished", _missing_end_punctuation, 0, 1),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Class priors and each labeling function's probability of voting bad, per class.

    Class 0 is the good class; the others are the mixture components of the bad class.
    """

    shares: np.ndarray
    bad_vote_rates: np.ndarray

    def accuracies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each LF's accuracy on good and on bad documents, excluding abstentions."""
        accuracy_on_bad = np.average(
            self.bad_vote_rates[1:], axis=0, weights=self.shares[1:]
        )
        return 1 - self.bad_vote_rates[0], accuracy_on_bad

    def joint(self, patterns: np.ndarray) -> np.ndarray:
        """Return the joint probability of each vote pattern and class."""
        return self.shares * np.exp(
            (patterns == BAD) @ np.log(self.bad_vote_rates.T)
            + (patterns == GOOD) @ np.log1p(-self.bad_vote_rates.T)
        )

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each vote pattern."""
        joint = self.joint(patterns)
        return joint / joint.sum(axis=1, keepdims=True)


def votes(text: Column, lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS) -> Column:
    """Return one vote per LF. All abstain if the text is null or under ``MIN_WORDS`` words."""

    def apply_lf(lf: LabelingFunction, counts: TextMetrics) -> Column:
        return let(
            F.when(counts["n_words"] >= MIN_WORDS, lf.defect(counts)),
            lambda score: F.when(score <= lf.good_up_to, GOOD)
            .when(score >= lf.bad_from, BAD)
            .otherwise(ABSTAIN),
        )

    return TextMetrics(text).sharing(
        ["words"], lambda counts: F.array(*[apply_lf(lf, counts) for lf in lfs])
    )


def fit_label_model(
    docs: DataFrame, lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS
) -> LabelModel:
    """Estimate labeling function accuracies from their votes on the ``text`` column."""
    if len(lfs) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers are supported")
    pattern_counts = sorted(
        docs.groupBy(votes(F.col("text"), lfs).alias("votes")).count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(lfs)
    )
    return maximise_likelihood(
        patterns, np.array([count for _, count in pattern_counts])
    )


def maximise_likelihood(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to vote patterns and their counts using expectation-maximization.

    Starts with one bad component per LF and initializes responsibilities from the votes. Redundant
    components would absorb good documents, so the least useful one is repeatedly removed (backward
    elimination), and the model with the lowest Bayesian information criterion (BIC) is returned.
    """
    num_votes = (patterns != ABSTAIN).sum(axis=1)
    counts = counts * (num_votes > 0)

    def compute_bic(model: LabelModel) -> float:
        num_parameters = model.shares.size + model.bad_vote_rates.size
        log_likelihood = counts @ np.log(model.joint(patterns).sum(axis=1))
        return num_parameters * np.log1p(counts.sum()) - 2 * log_likelihood

    def drop_component(model: LabelModel, k: int) -> LabelModel:
        reduced = LabelModel(
            np.delete(model.shares, k), np.delete(model.bad_vote_rates, k, 0)
        )
        return _run_em_steps(patterns, counts, reduced.posteriors(patterns), steps=1)

    class_votes = np.column_stack([(patterns == GOOD).sum(axis=1), patterns == BAD])
    models = [
        _run_em_steps(patterns, counts, class_votes / np.maximum(num_votes, 1)[:, None])
    ]
    for num_bad in range(patterns.shape[1], 1, -1):
        pruned = min(
            (drop_component(models[-1], k) for k in range(1, num_bad + 1)),
            key=compute_bic,
        )
        models.append(_run_em_steps(patterns, counts, pruned.posteriors(patterns)))
    return min(models, key=compute_bic)


def _run_em_steps(
    patterns: np.ndarray,
    counts: np.ndarray,
    responsibilities: np.ndarray,
    steps: int = MAX_ITERATIONS,
) -> LabelModel:
    voted_bad = patterns == BAD
    voted = patterns != ABSTAIN
    for _ in range(steps):
        soft_counts = responsibilities.T * counts
        class_sizes = soft_counts.sum(axis=1) + SMOOTHING
        rates = (soft_counts @ voted_bad + SMOOTHING) / (
            soft_counts @ voted + 2 * SMOOTHING
        )
        model = LabelModel(class_sizes / class_sizes.sum(), rates)
        previous = responsibilities
        responsibilities = model.posteriors(patterns)
        if np.allclose(previous, responsibilities, rtol=0, atol=1e-6):
            break
    return model
