"""Parquet I/O and helpers for creating small DataFrames from local Python rows."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyvault.sources.files import HadoopPath
from tidyvault.sources.schemas import TableSpec

Rows = Iterable[Mapping[str, Any]]

STORAGE_ORDER = ("_file", "_row_in_file")

# Every layer, backup and restore stores another copy of the same text, so size on disk matters.
COMPRESSION = "zstd"

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's ``<name>.parquet`` file or directory in ``data_dir``."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def with_storage_order(df: DataFrame) -> DataFrame:
    """Add the ``STORAGE_ORDER`` columns, which uniquely order Parquet rows that have no key."""
    metadata_columns = (F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.withColumns(dict(zip(STORAGE_ORDER, metadata_columns)))


def cache_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Cache the row count of a DataFrame backed by immutable files and return the DataFrame."""
    _row_counts[df] = row_count
    return df


def get_cached_row_count(df: DataFrame) -> int | None:
    """Return the row count if ``df`` was counted, materialized or read from a table, else None."""
    return _row_counts.get(df)


def count_rows(df: DataFrame) -> int:
    """Return the row count of a DataFrame backed by immutable files, computing it at most once."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def write_measured(
    df: DataFrame,
    path: str,
    measures: Mapping[str, Column] | None = None,
    compression: str | None = COMPRESSION,
) -> dict[str, Any]:
    """Write a new Parquet directory and return the observed ``row_count`` and ``measures``.

    If ``compression`` is None, the session's default codec is used.
    """
    observation = Observation()
    metrics = {"row_count": F.count(F.lit(1)), **(measures or {})}
    observed_df = df.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    observed_df.write.parquet(path, compression=compression)
    return observation.get


def create_local_df(spark: SparkSession, rows: Rows, schema: StructType) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(_as_arrow(rows, schema), schema)


def write_local_rows(
    spark: SparkSession, rows: Rows, schema: StructType, path: str
) -> None:
    """Write a small set of local rows to a new Parquet directory without running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(_as_arrow(rows, schema), buffer)
    HadoopPath(spark, f"{path}/part-00000.parquet").write_bytes(buffer.getvalue())


def _as_arrow(rows: Rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
