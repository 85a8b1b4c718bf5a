"""Suppression list of erased emails, applied on every restore.

Backups are immutable. The list is stored with the backup metadata, so it survives the loss of a
database, and it contains digests rather than plaintext emails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import standardize_email
from tidyvault.operators.joins import lookup_join
from tidyvault.plans.backups.store import BackupStore

_DIGEST = "email_digest"


def record_erased_emails(store: BackupStore, database: str, emails: DataFrame) -> None:
    """Add each ``email`` to the suppression list for ``database``, skipping duplicates.

    Emails are standardized the same way as in staging before they are hashed.
    """
    new_erasures = _with_digest(
        exclude_erased_rows(store, database, emails.select("email"))
    ).dropna()
    store.erasures.append(
        new_erasures.select(F.lit(database).alias("database_name"), _DIGEST).distinct()
    )


def exclude_erased_rows(store: BackupStore, database: str, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``email`` is on the suppression list for ``database``.

    Returns ``df`` itself if it has no ``email`` column or the store has no erasures.
    """
    if "email" not in df.columns or not store.erasures.count():
        return df
    erased_digests = (
        store.erasures.read().filter(F.col("database_name") == database).select(_DIGEST)
    )
    filtered_df = lookup_join(
        _with_digest(df), erased_digests, [_DIGEST], df.columns, "left_anti"
    )
    return filtered_df.drop(_DIGEST)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn(_DIGEST, F.sha2(standardize_email(F.col("email")), 256))
