"""Size limit for the Arrow batches of text sent to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = 8 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit if it is unset, and return ``docs`` unchanged.

    Several copies of each batch are held off-heap, and neither the JVM nor an idle Python worker
    releases that memory.
    """
    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES_CONF, conf.get(_BATCH_BYTES_CONF, str(BATCH_BYTES)))
    return docs
