"""The stored tables used by customer loads."""

from __future__ import annotations

import re
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidyvault.functions.times import Clock, utc_now
from tidyvault.plans.staging.standardize import (
    DEFAULT_STANDARDIZATION_CONFIG,
    StandardizationConfig,
)
from tidyvault.sources import schemas
from tidyvault.sources.parquet import table_path
from tidyvault.sources.revisions import MergeOnReadTable
from tidyvault.sources.scratch import create_scratch_folder
from tidyvault.sources.tables import StoredTable


class Warehouse:
    """The customer tables under one root directory.

    The object is stateless: reopening the same ``root`` resumes where the last process stopped.
    ``database`` is the name used in backups. Disabling ``check_widths`` allows strings of any
    length to be stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        database: str = schemas.CUSTOMER_DATABASE,
        check_widths: bool = True,
        standards: StandardizationConfig = DEFAULT_STANDARDIZATION_CONFIG,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.check_widths = check_widths
        self.standards = standards
        self.clock = clock
        self.raw = self.table(schemas.RAW_CUSTOMERS)
        self.staging = self.table(schemas.STAGED_CUSTOMERS)
        self.rejects = self.table(schemas.REJECTED_CUSTOMERS)
        self.clean = self.table(schemas.CLEAN_CUSTOMERS)
        self.log = self.table(schemas.ETL_LOG)
        self.refused_batches = self.table(schemas.REJECTED_BATCHES)
        self.file_records = self.table(schemas.FILE_RECORDS)
        self.bad_lines = self.table(schemas.BAD_LINES)
        self.taken_files = self.table(schemas.INGESTED_FILES)

    def table(self, spec: schemas.TableSpec) -> StoredTable:
        """Return the warehouse table for ``spec``."""
        spec = spec if self.check_widths else spec.without_widths()
        return StoredTable(self.spark, f"{self.root}/{spec.name}", spec, self.clock)

    def revised_table(self, spec: schemas.TableSpec, key: str) -> MergeOnReadTable:
        """Return a merge-on-read table for ``spec`` whose rows are updated by ``key``."""
        base_table = self.table(spec)
        return MergeOnReadTable(self.spark, base_table.path, base_table.spec, key)

    def raw_view(self, name: str | None = None) -> DataFrame:
        """Register and return a SQL view of the raw table that also reflects later ingests.

        ``name`` defaults to ``<warehouse folder>_raw_customers`` to avoid collisions between
        warehouses.
        """
        folder = re.sub("[^0-9A-Za-z]", "_", PurePosixPath(self.root).name)
        return self.raw.view(name or f"{folder}_raw_customers")


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: str, **options: Any
) -> Warehouse:
    """Create a warehouse in scratch space to run jobs without modifying ``data_dir``.

    ``seed_tables``, such as "raw" or "clean", are initialized from the corresponding tables in
    ``data_dir``; the others start empty. ``options`` are passed to ``Warehouse``.
    """
    warehouse = Warehouse(spark, create_scratch_folder(spark), **options)
    for name in seed_tables:
        table = getattr(warehouse, name)
        table.start_from(table_path(data_dir, table.spec), check=False)
    return warehouse
