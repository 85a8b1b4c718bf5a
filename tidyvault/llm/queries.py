"""Predefined corpus queries over a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``conversations`` (conv_id, turn, role, text) and, optionally, ``labels``
(doc_id, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.llm.blocklists import learn_blocklist
from tidyvault.llm.chat import format_conversations
from tidyvault.llm.decontamination import Benchmark, find_contamination
from tidyvault.llm.language import fit_language_filters, predict_language
from tidyvault.llm.measures import TextMetrics
from tidyvault.llm.mixing import MixConfig, allocate_copies
from tidyvault.llm.personal_data import BASE_RECOGNIZERS, find_pii
from tidyvault.llm.quality_classifier import fit_quality_scorer, score_documents
from tidyvault.llm.quality_rules import (
    BASE_RULES,
    Rule,
    first_failed_rule,
    evaluate_rules,
    build_standard_rules,
)
from tidyvault.llm.simhash import near_duplicate_groups
from tidyvault.llm.token_shards import read_token_shards, write_token_shards
from tidyvault.llm.tokens import load_encoding
from tidyvault.llm.web_archive import archive_inventory, archive_pages
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.scratch import create_scratch_folder

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_corpus_rules(docs: DataFrame, data_dir: str) -> tuple[Rule, ...]:
    """Build the quality rules, learning extra blocklist terms if a ``labels`` table exists."""
    spark = docs.sparkSession
    if not HadoopPath(spark, f"{data_dir}/labels.parquet").exists():
        return build_standard_rules()
    return build_standard_rules(
        learn_blocklist(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with their loss spans, excluding earlier snapshots of other ones."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matching items."""
    benchmark = Benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    reported_metrics = TextMetrics(
        F.lit(None), **{name: F.col(name) for name in REPORTED_COUNTS}
    )
    return evaluate_rules(
        docs, build_corpus_rules(docs, data_dir), report=REPORTED_COUNTS
    ).select(
        "doc_id",
        *REPORTED_COUNTS,
        first_failed_rule(reported_metrics, BASE_RULES)
        .isNotNull()
        .alias("base_failed"),
        "kept",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the corpus without manual labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, fit_quality_scorer(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated web archives, and list the records read back from them."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return archive_inventory(spark, archive_dir)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(
            _format_spans(filter_spans(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Write all documents as packed token shards, and return the sequences read back from them."""
    shard_dir = f"{create_scratch_folder(spark)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(docs, shard_dir, load_encoding(spark, rank_file))
    return read_token_shards(spark, shard_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return allocate_copies(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    ).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    filters = fit_language_filters(docs.filter(~is_held_out))
    return predict_language(docs, filters).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
    )
    return F.array_join(formatted, ",")
