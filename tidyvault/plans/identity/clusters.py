"""Cluster records into connected components by shared email or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import is_valid_email, is_valid_phone
from tidyvault.operators.components import cluster_rows
from tidyvault.operators.joins import salted_join
from tidyvault.sources.scratch import materialize

# An email or phone with more distinct birth dates than this is a placeholder and creates no edges.
MAX_BIRTH_DATES_PER_CONTACT = 20


def find_placeholder_emails(staged_df: DataFrame) -> DataFrame:
    """Return emails with too many distinct birth dates to belong to one person."""
    counts_df = staged_df.groupBy("email").agg(
        F.count_distinct("birth_date").alias("birth_dates")
    )
    return counts_df.filter(F.col("birth_dates") > MAX_BIRTH_DATES_PER_CONTACT).select(
        "email"
    )


def identity_clusters(staged_df: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` and ``cluster_size`` of each record's connected component.

    Records that share a contact are each linked to the one with the lowest ``raw_id``, which
    produces the same components as linking every pair.
    """
    email, phone = F.col("email"), F.col("phone")
    valid_contacts = F.array(
        F.when(is_valid_email(email), email), F.when(is_valid_phone(phone), phone)
    )
    contacts_df = materialize(
        staged_df.select(
            "raw_id", "birth_date", F.explode_outer(valid_contacts).alias("contact")
        ).dropna(subset="contact")
    )
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(
            F.min("raw_id").alias("first_holder"),
            F.count("*").alias("holders"),
            F.count_distinct("birth_date").alias("birth_dates"),
        )
        .filter(
            (F.col("holders") > 1)
            & (F.col("birth_dates") <= MAX_BIRTH_DATES_PER_CONTACT)
        )
    )
    edges_df = salted_join(
        contacts_df, shared_contacts_df, ["contact"], ["raw_id"]
    ).select("raw_id", "first_holder")
    return cluster_rows(staged_df.select("raw_id"), "raw_id", edges_df)
