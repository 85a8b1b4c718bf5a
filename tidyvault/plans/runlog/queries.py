"""Reports on the step log in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyvault.operators.ordered import sort_with_row_numbers
from tidyvault.plans.runlog import runs
from tidyvault.sources.parquet import read_table
from tidyvault.sources.schemas import ETL_LOG


def etl_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged steps of all loads, oldest first."""
    return sort_with_row_numbers(read_table(spark, data_dir, ETL_LOG), "log_id")


def etl_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per load with its outcome, timestamps and counts."""
    return runs.run_history(read_table(spark, data_dir, ETL_LOG))


def etl_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and maximum duration of each load step."""
    return runs.step_durations(read_table(spark, data_dir, ETL_LOG))


def etl_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appends made outside any load, and loads with inconsistent logged steps or counts."""
    return runs.audit_findings(read_table(spark, data_dir, ETL_LOG))
