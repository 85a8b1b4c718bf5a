"""Customer erasure that persists across later loads and restores.

Tables are rewritten without the erased rows. The superseded directories are no longer used and,
like old backups, must be deleted by the operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import standardize_email
from tidyvault.operators.joins import lookup_join, salted_join
from tidyvault.operators.keys import filter_new_keys
from tidyvault.plans.backups.erasures import record_erased_emails, exclude_erased_rows
from tidyvault.plans.backups.store import BackupStore
from tidyvault.plans.identity.clusters import find_placeholder_emails
from tidyvault.plans.loading.clean import audit_interrupted_append
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.session import run_concurrently
from tidyvault.sources.scratch import materialize
from tidyvault.sources.tables import StoredTable


def customer_layers(warehouse: Warehouse) -> dict[str, StoredTable]:
    """Return the tables that customer records pass through during a load, keyed by layer name."""
    return {
        "raw": warehouse.raw,
        "staging": warehouse.staging,
        "reject": warehouse.rejects,
        "clean": warehouse.clean,
    }


def deleted_emails(before: DataFrame, after: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the emails of customers deleted between the ``before`` and ``after`` snapshots.

    Emails used as placeholders in ``staged`` are excluded because other customers share them.
    The placeholder check covers only the staged records that have a deleted email.
    """
    customer_emails = before.select(
        "customer_id", standardize_email(F.col("email")).alias("email")
    ).dropna()
    remaining_ids = after.select("customer_id").distinct()
    deleted = salted_join(
        customer_emails.distinct(),
        remaining_ids,
        ["customer_id"],
        ["email"],
        "left_anti",
    )
    emails = materialize(deleted.select("email").distinct())
    matched_records = lookup_join(staged, emails, ["email"], ["raw_id"], "left_semi")
    return filter_new_keys(emails, find_placeholder_emails(matched_records), "email")


def erase_emails(
    warehouse: Warehouse, store: BackupStore, emails: DataFrame
) -> dict[str, int]:
    """Delete all rows matching ``emails`` and return the number deleted from each table.

    The emails are recorded first, so an interrupted erasure can be completed by retrying the call.
    Tables with no matching rows are not rewritten.
    """
    audit_interrupted_append(warehouse)
    record_erased_emails(store, warehouse.database, emails)
    tables = {**customer_layers(warehouse), "file_records": warehouse.file_records}

    def erase_rows(table: StoredTable) -> int:
        retained = exclude_erased_rows(store, warehouse.database, table.read())
        if erased_count := table.count() - retained.count():
            table.replace(retained, check_keys=False)
        return erased_count

    return dict(
        zip(tables, run_concurrently(warehouse.spark, erase_rows, tables.values()))
    )
