"""The customer load: standardize and validate raw records, quarantine failures, append the rest.

A load can be safely rerun after an interruption at any point. Staging and rejects are fully
overwritten, only new emails are appended to the clean table, and missing audit rows are backfilled.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyvault.functions.contacts import standardize_email
from tidyvault.operators.constraints import ConstraintViolation
from tidyvault.operators.keys import NEW, flag_duplicates
from tidyvault.operators.ordered import number_stored_rows
from tidyvault.operators.validation import REASON, add_reject_reason, filter_by_validity
from tidyvault.plans.loading.clean import (
    append_customers,
    audit_interrupted_append,
    prepare_next_append,
)
from tidyvault.plans.loading.warehouse import Warehouse
from tidyvault.plans.progress import PhaseListener, error_text, ignore_phase
from tidyvault.plans.runlog import steps
from tidyvault.plans.runlog.steps import StepLogger
from tidyvault.plans.staging.rules import all_rules
from tidyvault.plans.staging.standardize import (
    StandardizationConfig,
    stage,
    with_raw_fields,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load. Its step log rows span ``first_log_id`` to ``last_log_id``."""

    first_log_id: int
    last_log_id: int
    error: Exception | None = None

    @property
    def too_wide_rows(self) -> int:
        """The number of rows that failed the load by exceeding a column width."""
        return (
            self.error.too_wide_rows
            if isinstance(self.error, ConstraintViolation)
            else 0
        )


def run_load(
    warehouse: Warehouse,
    *,
    raise_on_error: bool = False,
    on_phase: PhaseListener = ignore_phase,
) -> LoadResult:
    """Run one load over the whole raw table, logging each step with its row count.

    An error ends the run with an ERROR row in the log and is returned, not raised, unless
    ``raise_on_error`` is set. The phases are "staging", "rejects" and "clean".
    """
    audit_interrupted_append(warehouse)
    first_log_id = warehouse.log.next_id()
    log = StepLogger(warehouse.log).add(steps.START)
    phases = {
        "staging": _refresh_staging,
        "rejects": _refresh_rejects,
        "clean": _append_to_clean,
    }
    failure = None
    try:
        for name, phase in phases.items():
            log.flush()
            phase(warehouse, log)
            on_phase(name)
        log.add(steps.END)
    except Exception as error:
        failure = error
        logger.error("load of %s failed: %s", warehouse.root, error_text(error))
        log.add(steps.ERROR, description=error_text(error))
    log.flush()
    if failure and raise_on_error:
        raise failure
    return LoadResult(first_log_id, warehouse.log.next_id() - 1, failure)


def build_staging_rows(
    raw: DataFrame, clean: DataFrame, config: StandardizationConfig
) -> DataFrame:
    """Build the staging rows, with all the columns later phases need to avoid joins.

    Invalid rows keep their raw fields in ``received``, and ``is_new`` flags valid rows whose email
    is not in the clean table. Only the email and ``staging_id`` are shuffled.
    """
    email = standardize_email(F.col("email"))
    existing_emails = clean.select("email")
    flagged = flag_duplicates(
        raw.drop("created_at"), email, "staging_id", existing_emails, in_place=True
    )
    validated = add_reject_reason(
        stage(with_raw_fields(flagged), config, "phone_prefixed"), all_rules()
    )
    return validated.withColumn(
        "received", F.when(F.col(REASON).isNotNull(), F.col("received"))
    )


def to_reject_rows(validated: DataFrame) -> DataFrame:
    """Return invalid rows with their raw values, keyed by raw id so ids are stable across loads."""
    return filter_by_validity(validated, valid=False).select(
        F.col("raw_id").alias("reject_id"), "raw_id", "received.*", REASON
    )


def _refresh_staging(warehouse: Warehouse, log: StepLogger) -> None:
    """Overwrite the staging table. A width violation leaves staging and rejects unchanged."""
    started_at = warehouse.clock()
    previous_count = warehouse.staging.count()
    raw = number_stored_rows(
        warehouse.raw.read(), "staging_id", warehouse.staging.next_id()
    )
    result = warehouse.staging.replace(
        build_staging_rows(raw, warehouse.clean.read(), warehouse.standards),
        measures={"prefixed": F.count_if("phone_prefixed")},
        check_keys=False,
    )
    # Clearing is instant, so backdate these two steps to attribute the write time to staging.
    log.add(steps.CLEAR_STAGING, previous_count, at=started_at)
    log.add(steps.CLEAR_REJECT, warehouse.rejects.clear(), at=started_at)
    log.add(steps.LOAD_STAGING, result.row_count)
    log.add(steps.PREFIX_PHONE, result.measures["prefixed"])
    log.add(steps.VALIDATE, result.row_count)


def _refresh_rejects(warehouse: Warehouse, log: StepLogger) -> None:
    rejects = to_reject_rows(warehouse.staging.read())
    log.add(
        steps.LOAD_REJECT,
        warehouse.rejects.replace(rejects, check_keys=False).row_count,
    )


def _append_to_clean(warehouse: Warehouse, log: StepLogger) -> None:
    new_customers = filter_by_validity(warehouse.staging.read(), valid=True).filter(NEW)
    result = append_customers(
        warehouse.clean, new_customers, log, prepare_next_append(warehouse)
    )
    log.add(steps.LOAD_CLEAN, result.row_count)
