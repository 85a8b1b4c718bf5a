"""Load step definitions and the step logger."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from tidyvault.sources.schemas import STEP_DESCRIPTION_WIDTH
from tidyvault.sources.tables import StoredTable
from tidyvault.sources.versions import MicroBatch

START = "START"
CLEAR_STAGING = "CLEAR_STAGING"
CLEAR_REJECT = "CLEAR_REJECT"
LOAD_STAGING = "LOAD_STAGING"
PREFIX_PHONE = "PREFIX_PHONE"
VALIDATE = "VALIDATE"
LOAD_REJECT = "LOAD_REJECT"
INSERT_AUDIT = "INSERT_AUDIT"
LOAD_CLEAN = "LOAD_CLEAN"
END = "END"
ERROR = "ERROR"
UPDATE_AUDIT = "UPDATE_AUDIT"

# Steps logged by a successful load, in order.
LOAD_STEPS = {
    START: "load started",
    CLEAR_STAGING: "staged rows of the previous load removed",
    CLEAR_REJECT: "rejects of the previous load removed",
    LOAD_STAGING: "raw records standardized",
    PREFIX_PHONE: "ten-digit phones given a leading zero",
    VALIDATE: "staged rows checked against the rules",
    LOAD_REJECT: "failing records set aside",
    INSERT_AUDIT: "rows appended to the clean table",
    LOAD_CLEAN: "new valid customers loaded",
    END: "load finished",
}
DESCRIPTIONS = LOAD_STEPS | {UPDATE_AUDIT: "rows of the clean table updated"}


class StepLogger:
    """Buffers timestamped steps and appends them to the log table in batches."""

    def __init__(self, table: StoredTable):
        self._table = table
        self._pending: list[dict[str, Any]] = []
        self._audited: MicroBatch | None = None

    def add(
        self,
        step: str,
        row_count: int = 0,
        description: str | None = None,
        at: datetime | None = None,
    ) -> StepLogger:
        """Buffer a step, truncating the description so that a long error cannot fail the write."""
        self._pending.append(
            {
                "step": step,
                "description": (description or DESCRIPTIONS[step])[
                    :STEP_DESCRIPTION_WIDTH
                ],
                "row_count": row_count,
                "created_at": at or self._table.clock(),
            }
        )
        return self

    def add_audit(self, row_count: int, batch: MicroBatch) -> StepLogger:
        """Buffer the row count of an append to the clean table. Each batch is logged only once."""
        self._audited = batch
        return self.add(INSERT_AUDIT, row_count)

    def flush(self) -> None:
        """Write the steps buffered since the last flush."""
        self._table.record(self._pending, self._audited)
        self._pending, self._audited = [], None
