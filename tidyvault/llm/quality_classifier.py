"""Document quality classifier trained with weak supervision instead of manual labels.

The label model assigns probabilistic quality labels to a sample of the corpus. A logistic
regression over hashed features is trained on these labels, so it also learns signals correlated
with the defects the heuristics detect. Scoring needs only the weight vector and runs in a single
pass with no shuffle.

Only ``doc_id`` and ``text`` are read. Texts are never truncated, and null or blank texts score 0.
Identical texts are deduplicated for training and receive the same score. If there is no training
data, as with an empty table, all non-blank texts score 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyvault.llm.batches import limit_arrow_batch_size
from tidyvault.llm.weak_labels import (
    ABSTAIN,
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    fit_label_model,
    votes,
)
from tidyvault.sources.parquet import write_measured
from tidyvault.sources.scratch import create_scratch_folder, scratch_scope

FEATURE_BITS = 16
MAX_TRAINING_ROWS = 10_000
TRAINING_TASKS = 8
REG_PARAM = 1e-5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED_PAIR = 2**16


@dataclass(frozen=True, eq=False)
class QualityScorer:
    """A linear model over hashed words, byte bigrams and the number of repeated word bigrams."""

    intercept: float
    weights: np.ndarray


def fit_quality_scorer(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityScorer:
    """Fit the label model on all documents, and the scorer on at most ``max_training_rows``.

    Each sampled text yields a positive and a negative example, weighted by its posterior. Sampling
    is based on a hash of the text, so it does not depend on partitioning.
    """
    label_model = fit_label_model(docs, labeling_functions)
    text = F.col("text")
    text_hash = F.xxhash64("text")
    sample = (
        docs.select(text)
        .where(F.pmod(text_hash, max(docs.count(), 1)) < max_training_rows)
        .distinct()
        .orderBy(text_hash)
        .limit(max_training_rows)
        .repartition(TRAINING_TASKS)
    )
    with scratch_scope():
        examples = _build_training_examples(
            sample.withColumn("votes", votes(text, labeling_functions)), label_model
        )
        if examples is None:
            return QualityScorer(0.0, np.zeros(2**FEATURE_BITS))
        estimator = LogisticRegression(
            regParam=REG_PARAM,
            standardization=False,
            weightCol="weight",
            maxIter=40,
            tol=1e-4,
        )
        model = estimator.fit(examples)
    return QualityScorer(model.intercept, model.coefficients.toArray())


def score_documents(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, kept`` for every document.

    ``score`` is the probability of good quality, and ``kept`` is true if it meets ``threshold``.
    """

    def compute_margin(text: bytes | None) -> float | None:
        if not text or text.isspace():
            return None
        indices, values = _extract_features(text)
        return scorer.intercept + (scorer.weights[indices] * values).sum()

    @F.arrow_udf("double")
    def quality_margin(texts):
        return pa.array([compute_margin(text.as_py()) for text in texts], pa.float64())

    probability = 1 / (1 + F.exp(-quality_margin(F.col("text").cast("binary"))))
    scored = docs.select("doc_id", F.coalesce(probability, F.lit(0.0)).alias("score"))
    return limit_arrow_batch_size(scored).withColumn(
        "kept", F.col("score") >= threshold
    )


def _build_training_examples(
    sample: DataFrame, label_model: LabelModel
) -> DataFrame | None:
    """Return ``features, label, weight`` for texts with at least one vote, or None if none have one.

    Arrow functions cannot return MLlib vectors, so the features are written as their underlying SQL
    type and read back as vectors. This also truncates the lineage before iterative training.
    """
    write_schema = (
        StructType().add("features", VectorUDT.sqlType()).add("posterior", "double")
    )
    arrow_schema = to_arrow_schema(write_schema)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vote_matrix = batch["votes"].flatten().to_numpy().reshape(len(batch), -1)
            vectors = [
                (0, 2**FEATURE_BITS, *_extract_features(t.as_py() or b""))
                for t in batch["text"]
            ]
            columns = [vectors, label_model.posteriors(vote_matrix)[:, 0]]
            yield pa.record_batch(columns, schema=arrow_schema).filter(
                (vote_matrix != ABSTAIN).any(axis=1)
            )

    spark = sample.sparkSession
    posterior = F.col("posterior")
    path = f"{create_scratch_folder(spark)}/examples"
    labelled = sample.select(F.col("text").cast("binary"), "votes").mapInArrow(
        label_batches, write_schema
    )
    if not write_measured(labelled, path)["row_count"]:
        return None
    read_schema = StructType().add("features", VectorUDT()).add("posterior", "double")
    weighted_labels = F.posexplode(F.array(1 - posterior, posterior)).alias(
        "label", "weight"
    )
    examples = spark.read.schema(read_schema).parquet(path)
    return examples.select("features", weighted_labels).coalesce(TRAINING_TASKS)


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a sparse, L2-normalized feature vector.

    Each value is the square root of a hashed token's relative frequency.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    bigrams = np.sort(word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:])
    repeat_tokens = np.full(
        np.count_nonzero(bigrams[1:] == bigrams[:-1]), _REPEATED_PAIR, np.uint32
    )
    byte_values = np.frombuffer(text, np.uint8).astype(np.uint32)
    tokens = np.concatenate(
        [word_hashes, byte_values[:-1] << 8 | byte_values[1:], repeat_tokens]
    )
    indices, counts = np.unique(
        tokens * _HASH_MULTIPLIER >> 32 - FEATURE_BITS, return_counts=True
    )
    return indices.astype(np.int32), np.sqrt(counts / max(len(tokens), 1))
