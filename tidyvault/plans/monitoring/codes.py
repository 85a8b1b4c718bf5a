"""Status and type codes used in the backup log, alerts and catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
FULL = "FULL"
DIFFERENTIAL = "DIFFERENTIAL"
TEST = "TEST"
ACTIVE, CLOSED = "ACTIVE", "CLOSED"

# Single-letter backup type codes used in the catalog.
FULL_CODE = "D"
DIFFERENTIAL_CODE = "I"
LOG_CODE = "L"
TYPE_LABELS = {FULL_CODE: FULL, DIFFERENTIAL_CODE: DIFFERENTIAL, LOG_CODE: "LOG"}


def has_status(*statuses: str) -> Column:
    """Return a predicate for ``status`` exactly matching one of ``statuses``."""
    return F.col("status").isin(*statuses)


def has_type(*backup_types: str) -> Column:
    """Return a predicate for ``backup_type`` exactly matching one of ``backup_types``."""
    return F.col("backup_type").isin(*backup_types)


def has_code(*type_codes: str) -> Column:
    """Return a predicate for ``type_code`` exactly matching one of ``type_codes``."""
    return F.col("type_code").isin(*type_codes)
