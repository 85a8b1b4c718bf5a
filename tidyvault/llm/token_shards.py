"""Write and read a corpus as sharded matrices of packed token IDs.

Every document ends with the end-of-text token. Only documents longer than the sequence length are
split, into full sequences plus a remainder, and no tokens are dropped. Segments are packed into
size-bounded shards using best-fit decreasing. Packing runs within each partition, with no shuffle.

Each shard consists of two files:

- ``<name>.npy``: the token IDs, one padded sequence per row, ready to be memory-mapped.
- ``<name>.parquet``: per-row ``cu_seqlens`` (cumulative segment lengths starting at 0) and
  ``position_ids`` (reset for each segment, 0 for padding), plus per-segment ``doc_ids`` and
  ``doc_offsets`` (the segment's start offset in its document).

Each task attempt writes to unique file names, and only shards that Spark commits to ``manifest``
are valid. Executor loss can therefore leave orphaned files but never drops or duplicates documents.

Null or empty text becomes a single end-of-text token. Duplicate rows and null ``doc_id`` values are
preserved, empty input produces an empty manifest, and other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyvault.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from tidyvault.llm.bin_packing import best_fit_decreasing
from tidyvault.llm.task_files import resolve_filesystem
from tidyvault.llm.tokens import encode_texts
from tidyvault.session import shuffle_partitions
from tidyvault.sources.files import HadoopPath

SEQUENCE_LENGTH = 2048
SHARD_TOKENS = 2**24

MANIFEST_SCHEMA = (
    "shard string, file string, n_documents long, n_sequences long, n_tokens long"
)
SEQUENCE_SCHEMA = (
    "shard string, sequence_no long, input_ids array<int>, position_ids array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)

_BLOCK_TOKENS = 2**19

# Document IDs, concatenated token IDs and the token count per document.
_EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoding: tiktoken.Encoding,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize and pack ``doc_id, text`` rows into shards, and return the manifest.

    ``folder`` must be on shared storage and must not already contain a manifest. A shard is flushed
    once it reaches ``shard_tokens`` tokens, which bounds memory use per task.
    """
    spark = docs.sparkSession
    folder = HadoopPath(spark, folder).qualified()
    broadcast_encoding = spark.sparkContext.broadcast(encoding)

    def pack_and_write(
        shard_index: int, encoded_docs: _EncodedDocuments
    ) -> pa.RecordBatch:
        doc_ids, ids, lengths = encoded_docs
        shard = f"{TaskContext.get().partitionId():06d}-{shard_index:04d}"
        file = f"shards/{shard}-{uuid4().hex}"
        rows = _pack_segments(doc_ids, lengths, sequence_length)
        _write_shard(
            f"{folder}/{file}",
            rows,
            ids,
            sequence_length,
            broadcast_encoding.value.eot_token,
        )
        counts = {
            "n_documents": len(doc_ids),
            "n_sequences": len(rows),
            "n_tokens": len(ids),
        }
        return pa.RecordBatch.from_pylist([{"shard": shard, "file": file, **counts}])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            pack_and_write,
            count(),
            _encode_shards(batches, broadcast_encoding.value, shard_tokens),
        )
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    manifest = limit_arrow_batch_size(texts).mapInArrow(pack_partition, MANIFEST_SCHEMA)
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard in ``folder``. ``file`` is a relative path without an extension."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in ``folder``, returning one ``SEQUENCE_SCHEMA`` row per packed sequence."""
    folder = HadoopPath(spark, folder).qualified()

    def load_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(f"{folder}/{entry['file']}", entry["shard"])

    manifest = read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return manifest.mapInArrow(load_shards, SEQUENCE_SCHEMA)


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, shard_tokens: int
) -> Iterator[_EncodedDocuments]:
    """Tokenize the batches and yield the encoded documents one shard at a time."""
    buffer = []

    def flush_buffer() -> _EncodedDocuments:
        doc_ids, ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.array(sum(doc_ids, []), pa.int64()),
            np.concatenate(ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        for chunk in _split_batch(batch, min(BATCH_BYTES, shard_tokens)):
            buffer.append(
                (chunk["doc_id"].to_pylist(), *encode_texts(encoding, chunk["text"]))
            )
            if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on document boundaries into slices with about ``target_bytes`` of text."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // target_bytes,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, counts)


def _pack_segments(
    doc_ids: pa.Array, lengths: np.ndarray, sequence_length: int
) -> pa.ListArray:
    """Split documents into segments and bin-pack them, returning one segment list per sequence.

    Each segment has ``doc_id, offset, size`` and ``start``, its index in the concatenated tokens.
    """
    segment_counts = -(-lengths // sequence_length)
    doc_indices = np.repeat(np.arange(len(lengths)), segment_counts)
    doc_offsets = _concat_ranges(segment_counts) * sequence_length
    sizes = np.minimum(lengths[doc_indices] - doc_offsets, sequence_length)
    starts = (np.cumsum(lengths) - lengths)[doc_indices] + doc_offsets
    segments = pa.StructArray.from_arrays(
        [doc_ids.take(doc_indices), doc_offsets, sizes, starts],
        ["doc_id", "offset", "size", "start"],
    )
    bins = pa.array(best_fit_decreasing(sizes.tolist(), sequence_length))
    return pa.ListArray.from_arrays(bins.offsets, segments.take(bins.values))


def _write_shard(
    location: str, rows: pa.ListArray, ids: np.ndarray, width: int, pad: int
) -> None:
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    header = {
        "descr": ids.dtype.str,
        "fortran_order": False,
        "shape": (len(rows), width),
    }
    schema = _build_token_matrix(rows[:1], ids, width, pad)[1].schema
    # Position IDs are runs of consecutive integers, so delta encoding compresses them very well.
    options = {"use_dictionary": False, "column_encoding": "DELTA_BINARY_PACKED"}
    with (
        filesystem.open_output_stream(f"{path}.npy") as matrix_file,
        pq.ParquetWriter(
            f"{path}.parquet", schema, filesystem, **options
        ) as segment_file,
    ):
        np.lib.format.write_array_header_1_0(matrix_file, header)
        block_rows = max(_BLOCK_TOKENS // width, 1)
        for start in range(0, len(rows), block_rows):
            matrix, segments = _build_token_matrix(
                rows[start : start + block_rows], ids, width, pad
            )
            matrix_file.write(matrix.tobytes())
            segment_file.write(segments)


def _build_token_matrix(
    rows: pa.ListArray, ids: np.ndarray, width: int, pad: int
) -> tuple[np.ndarray, pa.Table]:
    """Build the padded token ID matrix and segment metadata table for the given sequences."""
    doc_ids, doc_offsets, sizes, starts = rows.flatten().flatten()
    sizes = sizes.to_numpy()
    starts = starts.to_numpy()
    bounds = rows.offsets.to_numpy() - rows.offsets[0].as_py()
    positions = _concat_ranges(sizes)
    is_token = np.arange(width) < np.add.reduceat(sizes, bounds[:-1])[:, None]

    matrix = np.full(is_token.shape, pad, ids.dtype)
    matrix[is_token] = ids[np.repeat(starts, sizes) + positions]
    position_ids = np.zeros(is_token.shape, np.int32)
    position_ids[is_token] = positions

    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    cu_seqlens = [
        ends[first : last + 1] - ends[first] for first, last in zip(bounds, bounds[1:])
    ]
    return matrix, pa.table(
        {
            "position_ids": _to_list_array(position_ids),
            "cu_seqlens": pa.array(cu_seqlens),
            "doc_ids": pa.ListArray.from_arrays(bounds, doc_ids),
            "doc_offsets": pa.ListArray.from_arrays(bounds, doc_offsets),
        }
    )


def _read_shard(location: str, shard: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(location)
    with (
        filesystem.open_input_stream(f"{path}.npy") as matrix_file,
        pq.ParquetFile(f"{path}.parquet", filesystem=filesystem) as segment_file,
    ):
        np.lib.format.read_magic(matrix_file)
        (_, width), _, dtype = np.lib.format.read_array_header_1_0(matrix_file)
        start = 0
        for row_group in range(segment_file.num_row_groups):
            segments = segment_file.read_row_group(row_group, use_threads=False)
            row_indices = np.arange(start, start + len(segments))
            ids = np.frombuffer(
                matrix_file.read(len(row_indices) * width * dtype.itemsize), dtype
            )
            columns = {
                "shard": pa.repeat(shard, len(row_indices)),
                "sequence_no": row_indices,
                "input_ids": _to_list_array(ids.astype(np.int32).reshape(-1, width)),
                **dict(zip(segments.column_names, segments.columns)),
            }
            yield from pa.table(columns).to_batches()
            start += len(row_indices)


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
