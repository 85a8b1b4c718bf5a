"""Track keys across micro-batches in Spark's RocksDB state store.

The state is a streaming aggregate. Unlike ``dropDuplicates``, it pre-aggregates hot keys before the
shuffle. Only counts are stored; the rows themselves bypass the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidyvault.operators.keys import filter_new_keys
from tidyvault.sources.files import HadoopPath
from tidyvault.sources.schemas import TableSpec
from tidyvault.sources.scratch import materialize
from tidyvault.sources.tables import StoredTable, WriteResult
from tidyvault.sources.versions import MicroBatch
from tidyvault.streaming.runner import for_each_micro_batch

# Applied unless already set on the session. The default store would hold every key on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_update(
    updates_df: DataFrame,
    target: StoredTable,
    handler: Callable[[DataFrame, MicroBatch], object],
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with the aggregate rows updated by each micro-batch.

    The state is tied to ``target``, so a stream with a different checkpoint, which lacks that
    state, is rejected.
    """
    spark = updates_df.sparkSession
    for setting, value in STATE_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        owner_file = HadoopPath(spark, f"{target.path}/stream_id")
        if not owner_file.exists():
            owner_file.publish_text(batch.stream_id)
        if owner_file.read_text() != batch.stream_id:
            raise ValueError(
                f"{target.path} is kept by a stream with another inbox or checkpoint"
            )
        # Consuming the batch commits the state, so a replayed batch must be materialized too.
        handler(materialize(batch_df, spark), batch)

    return for_each_micro_batch(updates_df, process_batch).outputMode("update")


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate by ``keys`` into a ``total`` struct of the row count (``rows``) and ``measures``."""
    return df.groupBy(*keys).agg(
        F.struct(F.count("*").alias("rows"), *measures).alias("total")
    )


def for_each_batch_with_totals(
    stream_df: DataFrame,
    keys: Sequence[str],
    target: StoredTable,
    handler: Callable[[DataFrame, DataFrame, MicroBatch], None],
    measures: Sequence[Column] = (),
    also: DataFrame | None = None,
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's rows and per-key totals.

    The totals (see ``aggregate_by_key``) cover all micro-batches so far, plus the ``also`` stream.
    """
    agg_input_df = (
        stream_df
        if also is None
        else stream_df.unionByName(also, allowMissingColumns=True)
    )
    combined_df = stream_df.select(F.struct("*").alias("row")).unionByName(
        aggregate_by_key(agg_input_df, keys, measures), allowMissingColumns=True
    )

    def split_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_data_row = F.col("total.rows").isNull()
        handler(
            batch_df.filter(is_data_row).select("row.*"),
            batch_df.filter(~is_data_row).drop("row"),
            batch,
        )

    return for_each_update(combined_df, target, split_batch)


def deduplicate_across_batches(
    batch_df: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
) -> DataFrame:
    """Return one row per key not seen in earlier micro-batches: the first by ``order_by``, or any."""
    row = F.struct(*batch_df.columns)
    first_row = F.min_by(row, order_by) if order_by else F.any_value(row)
    return (
        batch_df.groupBy(*keys)
        .agg(first_row.alias("first"), F.count("*").alias("rows"))
        .join(totals_df, list(keys))
        .filter(F.col("rows") == F.col("total.rows"))
        .select("first.*")
    )


class ExternalKeyTracker:
    """Tracks the ``key`` values written to a table by jobs other than the stream appending to it.

    Keys present when the stream first starts seed its state once. Keys that other jobs add later
    are detected by their ids and stored in a side table.
    """

    def __init__(self, table: StoredTable, key: str):
        spec = TableSpec("foreign_keys", {key: table.spec.columns[key]})
        self._table, self._key = table, key
        self._later = StoredTable(table.spark, f"{table.path}/{spec.name}", spec)

    def initial(self) -> DataFrame:
        """Return the initial snapshot of the table's keys as a streaming DataFrame."""
        spark, root = self._table.spark, self._later.path
        pointer_file = HadoopPath(spark, f"{root}/initial")
        if not pointer_file.exists():
            folder = f"initial-{uuid4().hex}"
            self._table.read().select(self._key).write.parquet(f"{root}/{folder}")
            self._later.skip_ids(self._table.version().last_id)
            pointer_file.publish_text(folder)
        reader = spark.readStream.schema(self._later.spec.schema)
        return reader.parquet(f"{root}/{pointer_file.read_text()}")

    def append(
        self, new_df: DataFrame, id_order: Sequence[str], once: MicroBatch
    ) -> WriteResult:
        """Append rows whose keys are new to the stream, excluding keys added by other jobs."""
        table, external_keys = self._table, self._later
        if table.version().last_id != (last_seen_id := external_keys.version().last_id):
            is_external = F.lit(last_seen_id is None) | (
                F.col(table.spec.identity) > F.lit(last_seen_id)
            )
            external_keys.append(
                table.read().filter(is_external).select(self._key).distinct()
            )
        if external_keys.count():
            new_df = filter_new_keys(new_df, external_keys.read(), self._key)
        result = table.append(
            materialize(new_df), id_order=id_order, check_keys=False, once=once
        )
        external_keys.skip_ids(table.version().last_id)
        return result
