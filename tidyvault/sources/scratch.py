"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss and downstream
reads benefit from column pruning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tidyvault.sources.files import TemporaryFolder
from tidyvault.sources.parquet import cache_row_count, write_measured

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyvault-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the scratch scope or application exits."""
    return _create_temp_folder(spark).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Use for work that writes to stored tables, so long-running jobs do not accumulate scratch data.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch space and return it with truncated lineage and a cached row count.

    The result is bound to ``spark``, which defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    temp_dir = _create_temp_folder(spark)
    path = f"{temp_dir.location}/rows"
    row_count = write_measured(df, path, compression=None)["row_count"]
    materialized_df = cache_row_count(
        spark.read.schema(df.schema).parquet(path), row_count
    )
    _folders[materialized_df] = temp_dir
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read afterwards."""
    _folders.pop(materialized_df).discard()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    temp_dir = TemporaryFolder(spark, checkpoint_root(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.discard)
    return temp_dir
