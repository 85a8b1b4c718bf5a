"""Duplicate detection and record linkage over the raw records in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidyvault.plans.identity import (
    clusters,
    duplicates,
    entities,
    matcher,
    near_duplicates,
)
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import RAW_CUSTOMERS, REVIEWED_PAIRS

SCORING_STARTS = datetime(2024, 4, 15)


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize emails shared by multiple records and how consistent those records are."""
    return duplicates.summarize_duplicate_emails(_stage_raw_customers(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge records that fail only the duplicate check into one golden record per email."""
    return duplicates.merge_duplicates(_stage_raw_customers(spark, data_dir))


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone and city history of each email, with validity periods."""
    return duplicates.contact_history(_stage_raw_customers(spark, data_dir))


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs with the same birth date, near-identical names and no shared email."""
    return near_duplicates.near_duplicate_pairs(_stage_raw_customers(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are transitively linked by shared emails and phones."""
    return clusters.identity_clusters(_stage_raw_customers(spark, data_dir))


def duplicate_pair_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_STARTS
) -> DataFrame:
    """Score the match probability of pairs queued from ``cutoff`` on, training on earlier labels."""
    pairs = read_table(spark, data_dir, REVIEWED_PAIRS)
    return matcher.score_newer_pairs(
        pairs, _stage_raw_customers(spark, data_dir), cutoff
    )


def resolve_customer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all raw records into one master record per person using a trained matcher."""
    pairs = read_table(spark, data_dir, REVIEWED_PAIRS)
    return entities.resolve_entities(_stage_raw_customers(spark, data_dir), pairs)


def customer_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw record to its master record, for re-keying other data by person."""
    pairs = read_table(spark, data_dir, REVIEWED_PAIRS)
    return entities.link_records(_stage_raw_customers(spark, data_dir), pairs).select(
        "raw_id", "entity_id"
    )


def _stage_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_table(spark, data_dir, RAW_CUSTOMERS))
