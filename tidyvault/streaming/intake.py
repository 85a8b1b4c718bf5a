"""Exactly-once ingestion of deliveries into the raw layer.

The raw table is never purged, and all records that share an email are rejected. Ingesting a
delivery twice would therefore permanently reject all of its customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidyvault.operators.keys import filter_new_keys
from tidyvault.plans.loading.ingest import (
    DELIVERY_KEY,
    deduplicate_deliveries,
    ingest_batches,
    ingest_csv_lines,
)
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.sources.schemas import CUSTOMER_BATCHES
from tidyvault.sources.scratch import materialize
from tidyvault.sources.tables import StoredTable
from tidyvault.sources.versions import MicroBatch
from tidyvault.streaming.memory import (
    deduplicate_across_batches,
    for_each_batch_with_totals,
)
from tidyvault.streaming.runner import for_each_micro_batch


def land_deliveries(
    deliveries: DataFrame, landing_table: StoredTable
) -> DataStreamWriter:
    """Append each delivered row unmodified and exactly once, even if it is late or redelivered."""

    def land_batch(
        batch_df: DataFrame, totals_df: DataFrame, batch: MicroBatch
    ) -> None:
        landing_table.append(
            deduplicate_across_batches(batch_df, totals_df, DELIVERY_KEY), once=batch
        )

    return for_each_batch_with_totals(
        deliveries, DELIVERY_KEY, landing_table, land_batch
    )


def ingest_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append previously unseen delivery rows to the landing table and then to the raw table.

    Deliveries may come from any folder, so they are deduplicated against the landing table itself.
    """
    landing_table = warehouse.table(CUSTOMER_BATCHES)

    def ingest_micro_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        deduped_df = materialize(deduplicate_deliveries(batch_df))
        new_df = filter_new_keys(
            deduped_df, landing_table.read_for(deduped_df, DELIVERY_KEY), DELIVERY_KEY
        )
        ingest_batches(
            warehouse, landing_table.append(new_df, once=batch).rows, once=batch
        )

    return for_each_micro_batch(deliveries, ingest_micro_batch)


def ingest_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append records from incoming CSV files to the raw table and quarantine malformed lines."""
    return for_each_micro_batch(
        lines, lambda batch_df, batch: ingest_csv_lines(warehouse, batch_df, once=batch)
    )
