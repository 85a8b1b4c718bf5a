"""Streaming jobs that process incoming customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidyvault.functions.times import hour_start
from tidyvault.operators.validation import REASON, filter_by_validity
from tidyvault.plans.loading.clean import to_customer_rows, audit_interrupted_append
from tidyvault.plans.loading.load import to_reject_rows
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.runlog.steps import StepLogger
from tidyvault.plans.staging.rules import (
    EMAIL_DUPLICATE,
    validate_fields,
    invalid_field_counts,
)
from tidyvault.plans.staging.standardize import stage, with_raw_fields
from tidyvault.sources.revisions import MergeOnReadTable
from tidyvault.sources.schemas import CUSTOMER_FIELDS, LOAD_HIGH_WATERMARK
from tidyvault.sources.tables import StoredTable
from tidyvault.sources.versions import MicroBatch
from tidyvault.streaming.memory import (
    ExternalKeyTracker,
    deduplicate_across_batches,
    for_each_batch_with_totals,
    aggregate_by_key,
)
from tidyvault.streaming.runner import for_each_micro_batch


def load_customers(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load customers incrementally, as if a batch load ran after every record.

    Only the first record per email can be loaded, since all later ones are duplicates. Rows within
    a micro-batch may be in any order, but out-of-order ids across micro-batches fail the stream.
    """
    email_tracker = ExternalKeyTracker(warehouse.clean, "email")
    watermark_table = warehouse.table(LOAD_HIGH_WATERMARK)

    def load_batch(
        batch_df: DataFrame, totals_df: DataFrame, batch: MicroBatch
    ) -> None:
        _advance_high_watermark(watermark_table, batch_df, batch)
        audit_interrupted_append(warehouse)
        valid_df = filter_by_validity(
            deduplicate_across_batches(batch_df, totals_df, ["email"], "raw_id"),
            valid=True,
        )
        result = email_tracker.append(
            to_customer_rows(valid_df), ["source_raw_id"], batch
        )
        StepLogger(warehouse.log).add_audit(result.row_count, batch).flush()

    validated_df = validate_fields(
        stage(records.drop("created_at"), warehouse.standards)
    )
    return for_each_batch_with_totals(
        validated_df,
        ["email"],
        warehouse.clean,
        load_batch,
        also=email_tracker.initial(),
    )


def _advance_high_watermark(
    watermark_table: StoredTable, batch_df: DataFrame, batch: MicroBatch
) -> None:
    """Store the maximum raw id, raising if a new micro-batch has ids at or below the watermark."""
    version = watermark_table.version()
    if version.written_by(batch) is None:
        min_id, max_id = batch_df.agg(F.min("raw_id"), F.max("raw_id")).first()
        if None not in (min_id, version.last_id) and min_id <= version.last_id:
            raise ValueError(
                f"record {min_id} arrived out of order, after record {version.last_id}"
            )
        watermark_table.skip_ids(max_id, batch)


def route_records(
    records: DataFrame, accepted_table: StoredTable, rejected_table: StoredTable
) -> DataStreamWriter:
    """Route records by the field rules: valid ones are stored standardized, the rest as received."""

    def route_batch(validated_df: DataFrame, batch: MicroBatch) -> None:
        accepted_table.append(filter_by_validity(validated_df, valid=True), once=batch)
        rejected_table.append(
            to_reject_rows(validated_df), check_keys=False, once=batch
        )

    return for_each_micro_batch(
        validate_fields(stage(with_raw_fields(records))), route_batch
    )


def read_routed_records(
    accepted_table: StoredTable, rejected_table: StoredTable
) -> DataFrame:
    """Union both tables, casting customer fields to strings and tagging rows with their ``sink``."""
    fields = [F.col(field).cast("string") for field in CUSTOMER_FIELDS]
    return (
        rejected_table.read()
        .select("raw_id", F.lit("rejected").alias("sink"), *fields, REASON)
        .union(
            accepted_table.read().select(
                "raw_id", F.lit("accepted"), *fields, F.lit(None)
            )
        )
    )


def upsert_validation_results(
    records: DataFrame, results_table: MergeOnReadTable
) -> DataStreamWriter:
    """Upsert each record's current validation result under all eight rules.

    The state for each email holds its record count, the number that pass the field rules, and the
    XOR of the passing ids. Subtracting the current micro-batch's contribution identifies any earlier
    record that was valid and unique until now and must be marked as a duplicate.
    """
    is_valid = F.col(REASON).isNull()
    measures = [
        F.count_if(is_valid).alias("passing"),
        F.bit_xor(F.when(is_valid, F.col("raw_id")).otherwise(0)).alias("ids"),
    ]

    def upsert_batch(
        batch_df: DataFrame, totals_df: DataFrame, batch: MicroBatch
    ) -> None:
        total, batch_total = F.col("total"), F.col("own")
        unique_valid_df = totals_df.filter(
            (total["rows"] == 1) & (total["passing"] == 1)
        )
        joined_df = batch_df.join(
            unique_valid_df.select(total["ids"].alias("raw_id"), total),
            "raw_id",
            "left",
        )
        reason = F.coalesce(REASON, F.when(total.isNull(), EMAIL_DUPLICATE))
        invalidated_df = (
            totals_df.join(
                aggregate_by_key(batch_df, ["email"], measures).toDF("email", "own"),
                "email",
            )
            .filter(
                (total["rows"] - batch_total["rows"] == 1)
                & (total["passing"] > batch_total["passing"])
            )
            .select(
                total["ids"].bitwiseXOR(batch_total["ids"]),
                "email",
                F.lit(EMAIL_DUPLICATE),
            )
        )
        updates_df = joined_df.select("raw_id", "email", reason.alias(REASON)).union(
            invalidated_df
        )
        results_table.upsert(updates_df, once=batch)

    validated_df = validate_fields(stage(records)).select("raw_id", "email", REASON)
    return for_each_batch_with_totals(
        validated_df, ["email"], results_table, upsert_batch, measures
    )


def count_hourly_quality(
    records: DataFrame, counts_table: StoredTable
) -> DataStreamWriter:
    """Count records and invalid fields per ``created_at`` hour, including late-arriving records."""
    hourly_df = (
        stage(records.dropna(subset="created_at"))
        .groupBy(hour_start(F.col("created_at")).alias("hour_start"))
        .agg(F.count("*").alias("row_count"), *invalid_field_counts())
    )

    def overwrite_counts(counts_df: DataFrame, _: MicroBatch) -> None:
        # The overwrite is idempotent and must also run on replay, because it commits the state.
        counts_table.replace(counts_df)

    return for_each_micro_batch(hourly_df, overwrite_counts).outputMode("complete")
