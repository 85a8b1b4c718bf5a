"""Learn the blocklist for the insults rule from documents with toxicity labels.

A handwritten list covers only one language. This module selects words in any language that are
far more frequent in toxic documents than in clean ones. A word is counted once per context (its
previous and next word), so duplicate documents and shared passages do not inflate the counts.

Labels with a null ``doc_id`` or ``toxic``, or with no matching document, are ignored. A document
with conflicting labels is treated as toxic. Null texts have no words, and long texts are not
truncated. The blocklist is empty unless both toxic and clean text are present. Other columns are
not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.arrays import let
from tidyvault.llm.measures import extract_words
from tidyvault.sources.scratch import materialize, scratch_scope

MAX_LABELS = 10_000
MAX_WORDS = 2_000

# Thresholds for blocklisting a word: its toxic-to-clean frequency ratio, and its support in toxic
# text (distinct contexts and documents).
MIN_LIFT = 20
MIN_CONTEXTS = 5
MIN_DOCUMENTS = 3


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_words: int = MAX_WORDS,
) -> list[str]:
    """Return up to ``max_words`` words ranked by lift, from at most ``max_labels`` documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labelled documents are sampled by a hash of
    the id, so results are deterministic. Ties are broken by word in ascending order.
    """
    toxic_count = F.col("toxic_contexts")
    clean_count = F.col("clean_contexts")
    with scratch_scope():
        counts = materialize(
            _count_word_contexts(_sample_labelled_docs(docs, labels, max_labels))
        )
        total_toxic, total_clean = counts.agg(
            F.sum(toxic_count), F.sum(clean_count)
        ).first()
        if not (total_toxic and total_clean):
            return []
        lift = toxic_count / (clean_count + 1) * (total_clean / total_toxic)
        has_support = (toxic_count >= MIN_CONTEXTS) & (
            F.col("toxic_documents") >= MIN_DOCUMENTS
        )
        ranked_df = counts.filter(has_support & (lift >= MIN_LIFT)).orderBy(
            lift.desc(), "word"
        )
        return [row["word"] for row in ranked_df.take(max_words)]


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def _count_word_contexts(sample_df: DataFrame) -> DataFrame:
    """Return per-word counts as ``word, toxic_contexts, clean_contexts, toxic_documents``."""

    def add_contexts(words: Column) -> Column:
        def with_context(word: Column, i: Column) -> Column:
            context_hash = F.hash(F.get(words, i - 1), F.get(words, i + 1))
            return F.struct(word.alias("word"), context_hash.alias("context"))

        return F.transform(words, with_context)

    is_toxic = F.col("toxic")
    return (
        sample_df.select(
            "doc_id",
            is_toxic,
            F.inline(let(extract_words(F.col("text")), add_contexts)),
        )
        .groupBy("word", "context", is_toxic)
        .agg(F.min("doc_id").alias("witness"))
        .groupBy("word")
        .agg(
            F.count_if(is_toxic).alias("toxic_contexts"),
            F.count_if(~is_toxic).alias("clean_contexts"),
            F.count_distinct(F.when(is_toxic, F.col("witness"))).alias(
                "toxic_documents"
            ),
        )
    )
