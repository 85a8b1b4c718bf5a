"""Entity resolution: build one master record per person.

Two records are a candidate pair if they share an email or phone, or share a birth date and have
full names within one edit. A name alone is never enough. The matcher scores each pair on names,
birth dates and the blocking key, so a link does not depend on any third record.

Records that agree on all of these form one variant, which is scored once. An email or phone with
many variants is treated as a placeholder, which bounds comparisons regardless of record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import is_valid_phone
from tidyvault.operators.components import cluster_rows
from tidyvault.operators.edit_distance import one_edit_pairs
from tidyvault.operators.filters import filter_without_pushdown
from tidyvault.operators.id_sets import flag_ids
from tidyvault.operators.joins import HOT_KEY_ROWS, find_hot_keys, salted_join
from tidyvault.operators.linear_models import LinearModel
from tidyvault.plans.identity import matcher
from tidyvault.plans.identity.matcher import PERSONAL_FIELDS, SAME
from tidyvault.plans.staging.standardize import UNKNOWN_LAST_NAME
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sources.scratch import materialize

CONTACT_FIELDS = ("email", "phone", "city")
BLOCKING_FIELDS = ("email", "phone", "birth_date")

# A variant is keyed by the blocking field, its value, and the record's name and birth date.
VARIANT_COLUMNS = ("shared", "value", *PERSONAL_FIELDS)


def resolve_entities(staged_df: DataFrame, labelled_pairs_df: DataFrame) -> DataFrame:
    """Group all records by person and merge each group into its master record."""
    return build_master_records(staged_df, link_records(staged_df, labelled_pairs_df))


def link_records(staged_df: DataFrame, labelled_pairs_df: DataFrame) -> DataFrame:
    """Return each record's match profile and ``entity_id``, the lowest raw id in its cluster."""
    profiles_df = matcher.build_match_profiles(staged_df)
    model = matcher.train_matcher(matcher.compare_pairs(labelled_pairs_df, profiles_df))
    clustered_df = cluster_rows(
        profiles_df, "raw_id", _build_match_edges(profiles_df, model)
    ).drop("cluster_size")
    return clustered_df.withColumnRenamed("cluster_id", "entity_id")


def build_master_records(staged_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Merge each entity's staged records, ignoring values that are null in their match profiles.

    Name and birth date come from their most frequent combination, with nulls filled from the
    next most frequent. Contact fields take the latest usable value.
    """
    presence_flags_df = entities_df.select(
        "raw_id",
        "entity_id",
        *[F.col(f).isNotNull().alias(f"has_{f}") for f in CUSTOMER_FIELDS],
    )
    is_usable = {field: F.col(f"has_{field}") for field in CUSTOMER_FIELDS}
    is_usable["phone"] &= is_valid_phone(F.col("phone"))
    members_df = staged_df.join(presence_flags_df, "raw_id").withColumns(
        {field: F.when(is_usable[field], F.col(field)) for field in CUSTOMER_FIELDS}
    )

    def get_top_ranked(field: str, *order_cols: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(), F.struct(*order_cols, field)))

    identity_groups_df = members_df.groupBy("entity_id", *PERSONAL_FIELDS).agg(
        F.count("*").alias("records"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        *[
            get_top_ranked(field, "created_at", "raw_id").alias(field)
            for field in CONTACT_FIELDS
        ],
    )
    survivorship_exprs = {
        field: get_top_ranked(field, "records", "last_at") for field in PERSONAL_FIELDS
    }
    survivorship_exprs |= {field: F.max(field) for field in CONTACT_FIELDS}
    return (
        identity_groups_df.groupBy("entity_id")
        .agg(
            *[
                survivorship_exprs[field][field].alias(field)
                for field in CUSTOMER_FIELDS
            ],
            F.sum("records").alias("record_count"),
            F.min("first_at").alias("first_seen_at"),
            F.max("last_at").alias("last_seen_at"),
        )
        .fillna({"last_name": UNKNOWN_LAST_NAME})
    )


def _build_match_edges(profiles_df: DataFrame, model: LinearModel) -> DataFrame:
    """Build edges linking records of matching variants through each variant's lowest raw id."""
    members_df = _variant_members(profiles_df)
    variants_df = materialize(_summarize_groups(members_df, *VARIANT_COLUMNS))
    outcomes = {
        f: matcher.outcome(f, F.col(f"{f}_a"), F.col(f"{f}_b")) for f in PERSONAL_FIELDS
    }
    outcomes |= {f: F.when(F.col("shared_a") == f, SAME) for f in CONTACT_FIELDS}
    matches_df = materialize(
        filter_without_pushdown(
            _candidate_pairs(variants_df).withColumns(outcomes), matcher.is_match(model)
        ).select(F.col("shared_a").alias("shared"), "first_a", "first_b")
    )

    endpoints_df = matches_df.select(
        F.explode(F.array("first_a", "first_b")).alias("first"), "shared"
    )
    matched_variants_df = variants_df.filter(F.col("size") > 1).join(
        endpoints_df, ["first", "shared"], "left_semi"
    )
    # Lead with a numeric hash key so the join's sort rarely has to compare structs.
    join_keys = {
        "variant_hash": F.xxhash64(*VARIANT_COLUMNS),
        "variant": F.struct(*VARIANT_COLUMNS),
    }
    hot_variants_df = variants_df.filter(F.col("size") >= HOT_KEY_ROWS)
    member_edges_df = salted_join(
        _drop_singletons(members_df, variants_df).withColumns(join_keys),
        matched_variants_df.withColumns(join_keys),
        list(join_keys),
        ["raw_id"],
        hot=(
            {}
            if hot_variants_df.isEmpty()
            else find_hot_keys(members_df.withColumns(join_keys), list(join_keys))
        ),
    )
    edges_df = matches_df.select("first_a", "first_b").union(
        member_edges_df.select("first", "raw_id")
    )
    return edges_df.filter(F.col("first_a") != F.col("first_b")).distinct()


def _variant_members(profiles_df: DataFrame) -> DataFrame:
    """Return ``raw_id`` and ``VARIANT_COLUMNS`` for each blocking key of each record.

    An email or phone that appears on only one record yields no candidate pairs. Most are unique,
    so counting their hashes filters them out before any of the strings are shuffled.
    """
    contacts_df = profiles_df.unpivot(
        ["raw_id", *PERSONAL_FIELDS], ["email", "phone"], "shared", "value"
    ).filter(F.col("value").isNotNull())
    shared_contacts_df = materialize(
        _drop_singletons(
            contacts_df, _summarize_groups(contacts_df, "shared", F.xxhash64("value"))
        )
    )
    birth_dates_df = profiles_df.dropna(subset=list(PERSONAL_FIELDS)).withColumns(
        {"shared": F.lit("birth_date"), "value": F.col("birth_date")}
    )
    return shared_contacts_df.union(birth_dates_df.select(shared_contacts_df.columns))


def _summarize_groups(members_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return each group's lowest raw id (``first``) and row count (``size``)."""
    return members_df.groupBy(*keys).agg(
        F.min("raw_id").alias("first"), F.count("*").alias("size")
    )


def _drop_singletons(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Drop the rows of ``members_df`` that belong to single-record groups."""
    singletons_df = groups_df.filter(F.col("size") == 1).select(
        F.col("first").alias("raw_id"), "shared"
    )
    flag_conditions = {
        f"alone_by_{field}": F.col("shared") == field for field in BLOCKING_FIELDS
    }
    is_singleton = F.coalesce(
        *[F.when(condition, F.col(flag)) for flag, condition in flag_conditions.items()]
    )
    return (
        flag_ids(members_df, "raw_id", singletons_df, flag_conditions)
        .filter(~is_singleton)
        .drop(*flag_conditions)
    )


def _candidate_pairs(variants_df: DataFrame) -> DataFrame:
    """Generate candidate variant pairs, with columns suffixed ``_a`` and ``_b``.

    A variant with multiple records is also paired with itself.
    """

    def suffix_columns(suffix: str) -> list[Column]:
        return [F.col(name).alias(f"{name}_{suffix}") for name in variants_df.columns]

    is_date_block = F.col("shared") == "birth_date"
    join_keys = ["value_hash", "shared", "value"]
    contact_variants_df = variants_df.filter(~is_date_block).withColumn(
        "value_hash", F.xxhash64("value")
    )
    contact_pairs_df = (
        contact_variants_df.select(*join_keys, *suffix_columns("a"))
        .join(contact_variants_df.select(*join_keys, *suffix_columns("b")), join_keys)
        .filter(F.col("first_a") < F.col("first_b"))
    )
    names_df = variants_df.filter(is_date_block).withColumn(
        "name", F.concat_ws(" ", "first_name", "last_name")
    )
    name_pairs_df = one_edit_pairs(names_df, "first", ["value"], "name", swaps=True)
    self_pairs_df = variants_df.filter(F.col("size") > 1).select(
        *suffix_columns("a"), *suffix_columns("b")
    )
    self_pairs_df = self_pairs_df.drop("value_a", "value_b")
    return self_pairs_df.union(contact_pairs_df.select(self_pairs_df.columns)).union(
        name_pairs_df.select(self_pairs_df.columns)
    )
