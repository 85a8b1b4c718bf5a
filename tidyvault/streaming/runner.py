"""Utilities for streaming files from an inbox directory and running micro-batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tidyvault.operators.slicing import plan_slices
from tidyvault.sources.parquet import STORAGE_ORDER, with_storage_order
from tidyvault.sources.schemas import TableSpec
from tidyvault.sources.scratch import create_scratch_folder, scratch_scope
from tidyvault.sources.tables import MicroBatch

MAX_INCREMENT_BYTES = 64 * 1024**3

# Takes a streaming DataFrame and returns a configured writer.
StreamJob = Callable[[DataFrame], DataStreamWriter]


def inbox_reader(spark: SparkSession, whole: bool = False) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size unless ``whole`` is set.

    The backlog is split on file boundaries, with no ordering guarantee. Jobs whose results
    depend on that split must set ``whole`` to process all available files in one batch.
    """
    reader = spark.readStream
    return reader if whole else reader.option("maxBytesPerTrigger", MAX_INCREMENT_BYTES)


def read_inbox(
    spark: SparkSession, inbox: str, spec: TableSpec, whole: bool = False
) -> DataFrame:
    """Read the Parquet files in ``inbox`` as a streaming DataFrame."""
    return inbox_reader(spark, whole).schema(spec.schema).parquet(inbox)


def for_each_micro_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its query and batch IDs to ``handler``.

    The query ID is stored in the checkpoint and persists across restarts. A query started with
    a new checkpoint gets a new query ID, and its batch IDs restart at 0.
    """
    spark_context = stream_df.sparkSession.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df,
                MicroBatch(
                    spark_context.getLocalProperty("sql.streaming.queryId"), batch_id
                ),
            )

    return stream_df.writeStream.foreachBatch(handle_batch)


def run_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> None:
    """Process available data and stop, or keep running at interval ``every`` (e.g. "1 minute")."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()


def replay(
    table: DataFrame,
    spec: TableSpec,
    job: StreamJob,
    order: Sequence[str] = STORAGE_ORDER,
    whole: bool = False,
    increments: int = 3,
) -> None:
    """Backfill a streaming job from a Parquet table in equal increments, ordered by ``order``.

    The job stops after each increment and resumes from its checkpoint for the next. This
    preserves increment order regardless of how many files each increment contains.
    """
    spark = table.sparkSession
    scratch_dir = create_scratch_folder(spark)
    inbox = f"{scratch_dir}/inbox"
    checkpoint = f"{scratch_dir}/checkpoint"
    table = with_storage_order(table)
    slices = plan_slices(table, [], order, increments)
    for slice_index in range(increments):
        increment_df = table.filter(slices.holds(slice_index)).select(*spec.columns)
        increment_df.write.mode("append").parquet(inbox)
        run_stream(job(read_inbox(spark, inbox, spec, whole)), checkpoint)
