"""Ingestion of delivered records into the raw layer as unmodified text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.text import concat_matching_names
from tidyvault.operators.constraints import Constraints
from tidyvault.operators.joins import lookup_join
from tidyvault.operators.keys import filter_new_keys
from tidyvault.operators.ordered import number_stored_rows, add_surrogate_keys
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.sources.csv_files import file_key, parse_lines
from tidyvault.sources.schemas import CUSTOMER_FIELDS, RAW_CUSTOMERS
from tidyvault.sources.scratch import materialize, scratch_scope
from tidyvault.sources.tables import WriteResult
from tidyvault.sources.versions import MicroBatch

DELIVERY_KEY = ("batch_id", "row_no")

# Reason codes for quarantined lines.
MALFORMED, TOO_WIDE = "MALFORMED", "TOO_WIDE"


def deduplicate_deliveries(batches: DataFrame) -> DataFrame:
    """Drop redelivered rows. Rows with the same batch id and row number are exact duplicates."""
    return batches.distinct()


def ingest_new_records(warehouse: Warehouse, records: DataFrame) -> WriteResult:
    """Append raw records whose id is not stored yet, preserving their ids and timestamps."""
    existing = warehouse.raw.read_for(records, ["raw_id"])
    return warehouse.raw.append(
        filter_new_keys(records, existing, "raw_id", in_place=True)
    )


def ingest_batches(
    warehouse: Warehouse, batches: DataFrame, once: MicroBatch | None = None
) -> tuple[WriteResult, WriteResult]:
    """Append delivered batches to the raw table; return the appended rows and rejected batches.

    Each batch is atomic: if any value exceeds its column width, the whole batch is rejected and
    recorded in ``refused_batches``, which also blocks its late-arriving rows. Accepted rows get
    ids in delivery order and the load time. Ids are assigned using only the key columns, so full
    rows are shuffled once.
    """
    records = batches.select(*DELIVERY_KEY, *CUSTOMER_FIELDS)
    constraints = warehouse.raw.spec.constraints
    violations = {
        column: F.bool_or(condition)
        for column, condition in constraints.width_breaches().items()
    }
    rejected_result = warehouse.refused_batches.append(
        records.filter(constraints.too_wide())
        .groupBy("batch_id")
        .agg(concat_matching_names(violations).alias("too_wide_columns")),
        once=once,
    )
    keys = deduplicate_deliveries(records.select(*DELIVERY_KEY))
    if warehouse.refused_batches.count():
        rejected_batch_ids = warehouse.refused_batches.read().select("batch_id")
        keys = lookup_join(
            keys, rejected_batch_ids, ["batch_id"], ["row_no"], "left_anti"
        )
    with scratch_scope():
        ids = add_surrogate_keys(
            materialize(keys), "raw_id", DELIVERY_KEY, warehouse.raw.next_id()
        )
        accepted = records.dropDuplicates(list(DELIVERY_KEY)).join(
            ids, list(DELIVERY_KEY)
        )
        return (
            warehouse.raw.append(accepted, check_keys=False, once=once),
            rejected_result,
        )


def land_csv_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    once: MicroBatch | None = None,
    constraints: Constraints = Constraints(),
) -> tuple[WriteResult, WriteResult]:
    """Write parsed CSV lines to ``file_records`` and bad ones, with a reason, to ``bad_lines``.

    A line is bad if it is malformed or if any value exceeds the column widths in ``constraints``.
    """
    records, malformed = parse_lines(lines, CUSTOMER_FIELDS)
    too_wide = records.filter(constraints.too_wide()).select(
        "file_id", "file_path", "line"
    )
    bad_lines = malformed.withColumn("reason", F.lit(MALFORMED)).union(
        too_wide.withColumn("reason", F.lit(TOO_WIDE))
    )
    landed = warehouse.file_records.append(
        records.filter(~constraints.too_wide()), once=once
    )
    return landed, warehouse.bad_lines.append(bad_lines, once=once)


def ingest_csv_lines(
    warehouse: Warehouse, lines: DataFrame, once: MicroBatch | None = None
) -> None:
    """Ingest CSV records into the raw table and quarantine bad lines.

    Previously ingested files are skipped. A file is identified by its id, or its path if it has
    none. The raw table's column widths are enforced even if the warehouse does not check widths.
    """
    new_lines = lines.withColumn("file_key", file_key(F.col("file_path")))
    if warehouse.taken_files.count():
        ingested_files = warehouse.taken_files.read().select("file_key")
        new_lines = lookup_join(
            new_lines, ingested_files, ["file_key"], ["line"], "left_anti"
        )
    landed, _ = land_csv_lines(warehouse, new_lines, once, RAW_CUSTOMERS.constraints)
    if landed.row_count:
        with_ids = number_stored_rows(landed.rows, "raw_id", warehouse.raw.next_id())
        warehouse.raw.append(with_ids, check_keys=False, once=once)
    warehouse.taken_files.append(new_lines.select("file_key").distinct(), once=once)
