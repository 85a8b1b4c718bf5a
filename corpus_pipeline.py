"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.

To persist the token shards, run ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.llm.decontamination import Benchmark, drop_contaminated
from tidyvault.llm.mixing import resample_documents
from tidyvault.llm.quality_rules import drop_rejected
from tidyvault.llm.queries import TRAINING_MIX, build_corpus_rules, read_corpus_table
from tidyvault.llm.simhash import drop_near_duplicates
from tidyvault.llm.token_shards import read_token_shards, write_token_shards
from tidyvault.llm.tokens import load_encoding
from tidyvault.session import build_session
from tidyvault.sources.scratch import materialize, release, create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_rejected(docs, build_corpus_rules(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return drop_contaminated(
        docs, Benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source meets its target word count."""
    return resample_documents(docs, TRAINING_MIX)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a scratch directory and return the packed sequences."""
    shard_dir = f"{create_scratch_folder(spark)}/tokens"
    write_token_shards(docs, shard_dir, load_encoding(spark))
    return read_token_shards(spark, shard_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def select_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages before packing, releasing each result once the next is materialized."""
    (_, first_stage), *later_stages, _ = STAGES
    docs = materialize(
        first_stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in later_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    _, last_stage = STAGES[-1]
    return last_stage(spark, select_documents(spark, sf_dir), sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline into a folder of token shards and print their totals."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="new folder that every executor can write to"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    encoding = load_encoding(spark)
    shards = write_token_shards(
        select_documents(spark, args.data_dir), args.output_dir, encoding
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_documents", "n_sequences", "n_tokens")
    ]
    shards.agg(F.count("*").alias("n_shards"), *totals).show()


if __name__ == "__main__":
    main()
