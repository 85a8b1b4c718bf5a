"""Load and ingestion queries over a data directory, each run in a new scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.functions.times import timestamp_literal
from tidyvault.operators.constraints import apply_column_defaults
from tidyvault.operators.keys import filter_new_keys
from tidyvault.operators.ordered import sort_with_row_numbers, add_surrogate_keys
from tidyvault.operators.periods import split_by_time
from tidyvault.plans.loading import clean, ingest
from tidyvault.plans.loading.load import run_load
from tidyvault.plans.loading.warehouse import Warehouse, create_scratch_warehouse
from tidyvault.plans.progress import cancel_after_phase
from tidyvault.plans.runlog import steps
from tidyvault.plans.runlog.runs import number_steps
from tidyvault.plans.staging.rules import filter_valid_records
from tidyvault.plans.staging.standardize import stage
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import (
    CLEAN_CUSTOMERS,
    CUSTOMER_BATCHES,
    CUSTOMER_FIELDS,
    RAW_CUSTOMERS,
)
from tidyvault.sources.tables import full_refresh, create_scratch_table

FEBRUARY = datetime(2024, 2, 1)
MARCH = datetime(2024, 3, 1)
INGEST_TIME = datetime(2024, 4, 20)


def customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after one full load of the raw records."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw", "clean")
    run_load(warehouse)
    return warehouse.clean.read()


def load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step log written by one load."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw", "clean", check_widths=False
    )
    run_load(warehouse, raise_on_error=True)
    return warehouse.log.read().select("log_id", "step", "row_count").orderBy("log_id")


def reject_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected records after one load, in load order."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw", "clean", check_widths=False
    )
    run_load(warehouse, raise_on_error=True)
    return sort_with_row_numbers(warehouse.rejects.read(), "reject_id")


def customer_load_rejects(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH
) -> DataFrame:
    """Return the rejects after two loads: records before ``cutoff``, then all records."""
    warehouse = create_scratch_warehouse(spark, data_dir, check_widths=False)
    for period_df in _raw_by_period(spark, data_dir, cutoff):
        warehouse.raw.append(period_df)
        run_load(warehouse, raise_on_error=True)
    return warehouse.rejects.read().orderBy("reject_id")


def customer_load_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH
) -> DataFrame:
    """Return the step log of three loads: records before ``cutoff``, all records, then a rerun."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    for period_df in _raw_by_period(spark, data_dir, cutoff):
        warehouse.raw.append(period_df)
        run_load(warehouse, raise_on_error=True)
    run_load(warehouse, raise_on_error=True)
    numbered_steps = number_steps(warehouse.log.read())
    return numbered_steps.select(
        "run_no", "step_no", "step", "row_count", "description"
    )


def customer_load_monthly(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = (FEBRUARY, MARCH),
) -> DataFrame:
    """Run monthly loads and return each customer with its load run and current reject status."""
    warehouse = create_scratch_warehouse(spark, data_dir, check_widths=False)
    first_ids = []
    for period_df in _raw_by_period(spark, data_dir, *cutoffs):
        first_ids.append(warehouse.clean.next_id())
        warehouse.raw.append(period_df)
        run_load(warehouse, raise_on_error=True)

    run_no = sum(
        (F.col("customer_id") >= first_id).cast("int") for first_id in first_ids
    )
    rejected = warehouse.rejects.read().select(
        F.col("raw_id").alias("source_raw_id"), "reject_id"
    )
    return (
        warehouse.clean.read()
        .join(rejected, "source_raw_id", "left")
        .select(
            "customer_id",
            *CUSTOMER_FIELDS,
            "source_raw_id",
            run_no.alias("run_no"),
            F.col("reject_id").isNotNull().alias("now_rejected"),
        )
    )


def customer_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after a load is interrupted at two different phases and restarted."""
    root = create_scratch_warehouse(spark, data_dir, "raw", "clean").root
    for last_phase in ("staging", "clean"):
        with cancel_after_phase(last_phase) as listener:
            run_load(Warehouse(spark, root, check_widths=False), on_phase=listener)
    warehouse = Warehouse(spark, root, check_widths=False)
    run_load(warehouse, raise_on_error=True)
    return warehouse.clean.read()


def customer_load_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load outcomes before and after ingesting batches that may exceed staging widths."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw", "clean")

    def load_and_report(run_no: int) -> DataFrame:
        result = run_load(warehouse)
        last_row = warehouse.log.read().filter(F.col("log_id") == result.last_log_id)
        return last_row.select(
            F.lit(run_no).alias("run_no"),
            F.col("step").alias("last_step"),
            F.lit(result.too_wide_rows).cast("long").alias("too_wide_count"),
            F.lit(warehouse.clean.count()).cast("long").alias("clean_count"),
            F.when(F.col("step") == steps.ERROR, F.col("description")).alias("message"),
        )

    first_report = load_and_report(1)
    ingest.ingest_batches(warehouse, read_table(spark, data_dir, CUSTOMER_BATCHES))
    return first_report.union(load_and_report(2))


def raw_ingest(
    spark: SparkSession, data_dir: str, now: datetime = INGEST_TIME
) -> DataFrame:
    """Return the raw table after ingesting the delivered batches with ``now`` as the load time."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw", clock=lambda: now)
    ingest.ingest_batches(warehouse, read_table(spark, data_dir, CUSTOMER_BATCHES))
    return warehouse.raw_view()


def raw_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table through its named view."""
    return create_scratch_warehouse(spark, data_dir, "raw").raw_view()


def numbered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to delivered records in delivery order, continuing the raw table's sequence."""
    keys = read_table(spark, data_dir, CUSTOMER_BATCHES).select(*ingest.DELIVERY_KEY)
    start_id = create_scratch_table(spark, RAW_CUSTOMERS, data_dir).next_id()
    return add_surrogate_keys(
        ingest.deduplicate_deliveries(keys), "raw_id", ingest.DELIVERY_KEY, start_id
    )


def dated_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = INGEST_TIME
) -> DataFrame:
    """Default missing timestamp columns of delivered records to ``now``, keeping explicit nulls."""
    batches = read_table(spark, data_dir, CUSTOMER_BATCHES)
    return apply_column_defaults(
        batches,
        {"sent_at": timestamp_literal(now), "created_at": timestamp_literal(now)},
    )


def clean_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the clean table from raw records and return the removed and loaded counts."""
    table = create_scratch_table(spark, CLEAN_CUSTOMERS.without_widths(), data_dir)
    id_columns = dict.fromkeys(("customer_id", "source_raw_id"), F.col("raw_id"))
    removed_count, _ = full_refresh(
        _read_valid_records(spark, data_dir).withColumns(id_columns), table
    )
    return table.read().agg(
        F.lit(removed_count).cast("long").alias("removed_count"),
        F.count("*").alias("loaded_count"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that block inserting delivered records directly into the clean table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean")
    return clean.insert_unvalidated(
        warehouse, read_table(spark, data_dir, CUSTOMER_BATCHES)
    )


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records whose email is not in the clean table yet."""
    existing = read_table(spark, data_dir, CLEAN_CUSTOMERS)
    return filter_new_keys(_read_valid_records(spark, data_dir), existing, "email")


def appended_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new valid records to the clean table and return the appended rows as stored."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    return clean.append_new_customers(
        warehouse, _read_valid_records(spark, data_dir)
    ).rows


def append_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid records twice and return the audit rows; the second append logs 0 rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    for _ in range(2):
        clean.append_new_customers(warehouse, _read_valid_records(spark, data_dir))
    return warehouse.log.read().select("log_id", "step", "row_count")


def batch_append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, valid and appended row counts per batch for a direct clean table append."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    return clean.append_batches(
        warehouse, read_table(spark, data_dir, CUSTOMER_BATCHES)
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table after upserting the valid records, with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, "clean", check_widths=False)
    actions = clean.upsert_customers(warehouse, _read_valid_records(spark, data_dir))
    merged = warehouse.clean.read().join(actions, "customer_id", "left")
    return merged.fillna({"merge_action": "UNCHANGED"})


def clean_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean customers in load order."""
    return sort_with_row_numbers(
        read_table(spark, data_dir, CLEAN_CUSTOMERS), "customer_id"
    )


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_records(
        stage(read_table(spark, data_dir, RAW_CUSTOMERS).drop("created_at"))
    )


def _raw_by_period(
    spark: SparkSession, data_dir: str, *cutoffs: datetime
) -> list[DataFrame]:
    return split_by_time(
        read_table(spark, data_dir, RAW_CUSTOMERS), "created_at", cutoffs
    )
