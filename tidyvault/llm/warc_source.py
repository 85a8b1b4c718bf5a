"""The ``warc`` data source: reads and writes WARC files with one row per record.

The reader packs files into partitions by size. It parses a record's headers first and evaluates
pushed-down filters against them. The content block is decompressed only for matching records, and
only if ``http_head`` or ``payload`` is selected. A corrupt file raises an error with its path.

The writer accepts the same columns, all optional, and omits null headers. Each task attempt
writes hidden files that are renamed on job commit, so retries do not create duplicates.
"""

from __future__ import annotations

import io
import operator
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyvault.llm.task_files import resolve_filesystem
from tidyvault.llm.warc_records import Record, encode_record, read_records
from tidyvault.sources.files import HadoopPath

# Headers with a dedicated column. All others go in the ``headers`` map, keyed by lowercase name.
NAMED_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
COLUMNS = {
    **dict.fromkeys(NAMED_HEADERS, "string"),
    "content_length": "long",
    "file": "string",
    "headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}

DEFAULT_OPTIONS = {
    "maxPartitionBytes": 128 * 1024 * 1024,
    "minPartitions": 1,
    "maxFileBytes": 128 * 1024 * 1024,
    "compressionLevel": 3,
}

_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 4096
_FILE_BUFFER_BYTES = 256 * 1024

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    **options: int,
) -> DataFrame:
    """Read a WARC file, or all WARC files under a directory.

    Spark does not prune columns for Python data sources, so pass only the ``columns`` you need.
    """
    _register_data_source(spark)
    schema = ", ".join(
        f"{name} {COLUMNS[name]}" for name in dict.fromkeys([*columns, "file"])
    )
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    reader = spark.read.format("warc").schema(schema).options(**options)
    # For an unfiltered query, Spark reuses the source's last reader along with the previous
    # query's filters. An always-true filter forces every query to plan a new reader.
    always_true = F.col("file").isNotNull()
    return (
        reader.load(HadoopPath(spark, path).qualified())
        .where(always_true)
        .select(*columns)
    )


def write_warc(records: DataFrame, output_dir: str, **options: int) -> None:
    """Append ``records`` to a directory on shared storage as compressed WARC files."""
    spark = records.sparkSession
    _register_data_source(spark)
    writer = records.write.format("warc").mode("append").options(**options)
    writer.save(HadoopPath(spark, output_dir).qualified())


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    """WARC data source. Accepts ``path`` and the options in ``DEFAULT_OPTIONS``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        settings = self._number("maxPartitionBytes"), self._number("minPartitions")
        return WarcReader(self.options["path"], to_arrow_schema(schema), *settings)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        settings = self._number("maxFileBytes"), self._number("compressionLevel")
        return WarcWriter(self.options["path"], *settings)

    def _number(self, option: str) -> int:
        return int(self.options.get(option, DEFAULT_OPTIONS[option]))


@dataclass
class WarcReader(ds.DataSourceReader):
    """Reads files without splitting them, since gzip member boundaries cannot be found mid-file."""

    location: str
    columns: pa.Schema
    max_partition_bytes: int
    min_partitions: int
    filters: Sequence[ds.Filter] = ()

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[ds.InputPartition]:
        files = _list_archives(self.location)
        bytes_per_partition = sum(file.size for file in files) // self.min_partitions
        file_groups, remaining_bytes = [], -1
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = min(self.max_partition_bytes, bytes_per_partition)
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [ds.InputPartition(paths) for paths in file_groups or [[]]]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.columns)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.columns)

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        filesystem, _ = resolve_filesystem(self.location)
        needs_block = not {"http_head", "payload"}.isdisjoint(self.columns.names)
        with io.BufferedReader(
            filesystem.open_input_file(path), _FILE_BUFFER_BYTES
        ) as file:
            try:
                for record in read_records(file):
                    row = {**_extract_header_columns(record), "file": path}
                    if all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    ):
                        yield (
                            row | _extract_block_columns(record) if needs_block else row
                        )
            except (EOFError, ValueError, zlib.error) as error:
                raise ValueError(
                    f"{path} is not a sound web archive: {error}"
                ) from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The names of the files written by one task attempt."""

    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Rolls over to a new file after ``max_file_bytes`` to preserve read parallelism."""

    location: str
    max_file_bytes: int
    compression_level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self.location)
        filesystem.create_dir(output_dir)
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_member in members:
            file_names.append(
                f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex}.warc.gz"
            )
            staging_path = f"{output_dir}/.{file_names[-1]}"
            with filesystem.open_output_stream(
                staging_path, None, _FILE_BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.max_file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self.location)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _member(self, row: dict[str, Any]) -> bytes:
        named_headers = [
            (header, row.get(column)) for column, header in NAMED_HEADERS.items()
        ]
        fields = chain(named_headers, row.get("headers") or ())
        headers = {name: value for name, value in fields if value is not None}
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(headers, block, self.compression_level)


def _list_archives(location: str) -> list[fs.FileInfo]:
    """List the file at ``location``, or all non-hidden WARC files under it."""
    filesystem, path = resolve_filesystem(location)
    if (entry := filesystem.get_file_info(path)).is_file:
        return [entry]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if entry.is_file
        and entry.base_name.endswith((".warc", ".warc.gz"))
        and not entry.base_name.startswith((".", "_"))
    ]


def _extract_header_columns(record: Record) -> dict[str, Any]:
    headers = dict(record.headers)
    row = {
        column: headers.pop(header.lower(), None)
        for column, header in NAMED_HEADERS.items()
    }
    return {
        **row,
        "content_length": int(row["content_length"]),
        "headers": list(headers.items()),
    }


def _extract_block_columns(record: Record) -> dict[str, bytes]:
    """Split a block into its payload and any HTTP head, which includes the trailing blank line."""
    block = record.read_block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    head, separator, payload = block.partition(b"\r\n\r\n")
    return {"http_head": head + separator, "payload": payload}


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = isinstance(
        condition, (*_COMPARISONS, ds.IsNull, ds.IsNotNull, ds.EqualNullSafe)
    )
    return is_supported and condition.attribute[0] in (*NAMED_HEADERS, "file")


def _evaluate_filter(condition: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if compare := _COMPARISONS.get(type(condition)):
        return None if value is None else compare(value, condition.value)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    return (value is None) == isinstance(condition, ds.IsNull)
