"""A merge-on-read table that implements upserts by appending row revisions.

Parquet cannot be updated in place, and rewriting a large table for every micro-batch would cost
far more than writing the batch itself. Instead, changed rows are appended with a revision number,
and reads keep the latest revision of each key. Superseded revisions are dropped when small
directories are compacted, so a key never has more rows than the table has directories.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyvault.sources.schemas import LONG, TableSpec
from tidyvault.sources.tables import StoredTable
from tidyvault.sources.versions import MicroBatch


class MergeOnReadTable(StoredTable):
    """A table that stores revisions of rows identified by ``key``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, key: str):
        columns = {**spec.columns, "revision": LONG}
        constraints = spec.constraints.without_keys()
        super().__init__(
            spark, path, replace(spec, columns=columns, constraints=constraints)
        )
        self.key = key

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._condensed(self.read()).drop("revision")

    def upsert(self, df: DataFrame, *, once: MicroBatch | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        revisions_df = df.withColumn("revision", F.lit(self.version().number + 1))
        return self.append(revisions_df, once=once).rows.drop("revision")

    def _condensed(self, df: DataFrame) -> DataFrame:
        revision_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("revision"))
        )
        return (
            df.withColumn("_age", revision_rank).filter(F.col("_age") == 1).drop("_age")
        )
