"""Write paths for the clean table. Every write is audited in the step log.

An append and its audit row are separate writes that share an idempotency key. If a job stops
between them, the key is in the clean table but not the log, and the next job backfills the missing
audit row first.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal
from tidyvault.operators.constraints import count_violations
from tidyvault.operators.keys import filter_new_keys
from tidyvault.operators.ordered import add_surrogate_keys
from tidyvault.plans.loading.ingest import DELIVERY_KEY, deduplicate_deliveries
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.runlog import steps
from tidyvault.plans.runlog.steps import StepLogger
from tidyvault.plans.staging.rules import filter_valid_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.schemas import CUSTOMER_FIELDS
from tidyvault.sources.scratch import materialize, scratch_scope
from tidyvault.sources.tables import StoredTable, WriteResult
from tidyvault.sources.versions import MicroBatch

# Sentinel source_raw_id for customers that bypassed the raw layer. Real raw ids start at 1.
NO_RAW_ID = 0

# The idempotency key of a non-streaming append is this name plus the clean table's starting version.
_BATCH_APPENDS = "batch-appends"


def prepare_next_append(warehouse: Warehouse) -> MicroBatch:
    """Backfill any missing audit row and return the idempotency key for the next append."""
    audit_interrupted_append(warehouse)
    return MicroBatch(_BATCH_APPENDS, warehouse.clean.version().number)


def audit_interrupted_append(warehouse: Warehouse) -> None:
    """Backfill the audit row for the last batch append if its job stopped before logging it."""
    if last_increment := warehouse.clean.version().last_increments.get(_BATCH_APPENDS):
        idempotency_key = MicroBatch(_BATCH_APPENDS, last_increment[0])
        if warehouse.log.version().written_by(idempotency_key) is None:
            row_count = warehouse.clean.growth_since(idempotency_key.number)
            StepLogger(warehouse.log).add_audit(row_count, idempotency_key).flush()


def append_customers(
    clean: StoredTable,
    new_customers: DataFrame,
    log: StepLogger,
    idempotency_key: MicroBatch,
) -> WriteResult:
    """Append staged rows as customers, with ids in raw id order, and add the row count to ``log``."""
    result = clean.append(
        to_customer_rows(new_customers),
        id_order=["source_raw_id"],
        once=idempotency_key,
    )
    log.add_audit(result.row_count, idempotency_key)
    return result


def to_customer_rows(staged: DataFrame) -> DataFrame:
    """Project staged rows to the clean table's schema, excluding the id and creation time."""
    return staged.select(*CUSTOMER_FIELDS, F.col("raw_id").alias("source_raw_id"))


def append_new_customers(warehouse: Warehouse, valid_df: DataFrame) -> WriteResult:
    """Append valid staged rows with new emails outside of a load, and audit the append.

    Existing customers are neither updated nor rejected, so repeating a call adds no customers.
    """
    log = StepLogger(warehouse.log)
    existing = warehouse.clean.read_for(valid_df, ["email"])
    with scratch_scope():
        new_customers = materialize(filter_new_keys(valid_df, existing, "email"))
        result = append_customers(
            warehouse.clean, new_customers, log, prepare_next_append(warehouse)
        )
    log.flush()
    return result


def append_batches(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append and audit each batch's valid new customers, as if the batches ran sequentially.

    Duplicates are detected only within a batch, and each email is taken from the earliest batch
    in which it is valid, so all batches can be processed and written together. Returns each
    batch's ``offered_count``, ``valid_count`` and ``appended_count``.
    """
    deduplicated = deduplicate_deliveries(
        batches.select(*DELIVERY_KEY, *CUSTOMER_FIELDS)
    )
    valid_df = materialize(
        filter_valid_records(
            stage(deduplicated, warehouse.standards), within=["batch_id"]
        )
    )
    earliest_per_email = (
        valid_df.groupBy("email")
        .agg(F.min_by(F.struct(*valid_df.columns), "batch_id").alias("row"))
        .select("row.*", F.lit(NO_RAW_ID).alias("source_raw_id"))
    )
    existing = warehouse.clean.read_for(valid_df, ["email"])
    new_customers = materialize(filter_new_keys(earliest_per_email, existing, "email"))
    idempotency_key = prepare_next_append(warehouse)
    warehouse.clean.append(new_customers, id_order=DELIVERY_KEY, once=idempotency_key)

    def count_by_batch(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("batch_id").agg(F.count("*").alias(alias))

    audit = materialize(
        count_by_batch(
            deduplicate_deliveries(batches.select(*DELIVERY_KEY)), "offered_count"
        )
        .join(count_by_batch(valid_df, "valid_count"), "batch_id", "left")
        .join(count_by_batch(new_customers, "appended_count"), "batch_id", "left")
        .fillna(0)
    )
    description = f"{steps.DESCRIPTIONS[steps.INSERT_AUDIT]} by batch "
    log_rows = audit.select(
        "batch_id",
        F.lit(steps.INSERT_AUDIT).alias("step"),
        F.concat(F.lit(description), "batch_id").alias("description"),
        F.col("appended_count").alias("row_count"),
    )
    warehouse.log.append(log_rows, id_order=["batch_id"], once=idempotency_key)
    return audit


def insert_unvalidated(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Atomically insert all delivered rows into the clean table, standardized but not validated.

    Violations of the table's constraints and of the delivery key are counted first and returned.
    Any violation rejects the whole write.
    """
    clean = warehouse.clean
    staged = stage(batches, warehouse.standards)
    required = tuple(c for c in clean.spec.constraints.required if c in CUSTOMER_FIELDS)
    constraints = replace(
        clean.spec.constraints, primary_key=DELIVERY_KEY, required=required
    )
    violations = materialize(count_violations(staged, constraints, clean.read()))
    if violations.filter(F.col("violation_count") > 0).isEmpty():
        rows = staged.withColumn("source_raw_id", F.lit(NO_RAW_ID))
        idempotency_key = prepare_next_append(warehouse)
        result = clean.append(rows, id_order=DELIVERY_KEY, once=idempotency_key)
        StepLogger(warehouse.log).add_audit(result.row_count, idempotency_key).flush()
    return violations


def upsert_customers(warehouse: Warehouse, valid_df: DataFrame) -> DataFrame:
    """Upsert customers into the clean table by email.

    An updated customer keeps its id and creation time. The write is atomic, and is skipped if
    nothing changed. Returns ``customer_id`` and ``merge_action`` (INSERTED or UPDATED) for the
    changed rows.
    """
    clean = warehouse.clean
    target_df = clean.read()
    details = F.struct(*[field for field in CUSTOMER_FIELDS if field != "email"])
    existing = target_df.select(
        "email", "customer_id", "created_at", details.alias("stored_details")
    )
    changes = materialize(
        valid_df.select(*CUSTOMER_FIELDS, F.col("raw_id").alias("source_raw_id"))
        .join(existing, "email", "left")
        .filter(~details.eqNullSafe(F.col("stored_details")))
        .drop("stored_details")
    )
    is_new = F.col("customer_id").isNull()
    insert_count, update_count = changes.agg(
        F.count_if(is_new), F.count_if(~is_new)
    ).first()

    updates = changes.filter(~is_new)
    new_customers = changes.filter(is_new).drop("customer_id")
    first_new_id = clean.next_id()
    inserts = add_surrogate_keys(
        new_customers, "customer_id", ["source_raw_id"], first_new_id
    )
    inserts = inserts.withColumn("created_at", timestamp_literal(clean.clock()))
    idempotency_key = prepare_next_append(warehouse)
    log = StepLogger(warehouse.log)
    if update_count:
        merged = filter_new_keys(target_df, updates, "customer_id").unionByName(updates)
        clean.replace(
            merged.unionByName(inserts), check_keys=False, once=idempotency_key
        )
    elif insert_count:
        clean.append(inserts, check_keys=False, once=idempotency_key)
    if update_count or insert_count:
        log.add_audit(insert_count, idempotency_key)
    else:
        log.add(steps.INSERT_AUDIT)
    log.add(steps.UPDATE_AUDIT, update_count).flush()

    def tag_merge_action(df: DataFrame, action: str) -> DataFrame:
        return df.select("customer_id", F.lit(action).alias("merge_action"))

    inserted_rows = clean.read().filter(F.col("customer_id") >= first_new_id)
    return tag_merge_action(inserted_rows, "INSERTED").union(
        tag_merge_action(updates, "UPDATED")
    )
