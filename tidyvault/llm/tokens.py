"""Batched byte-level BPE tokenization. Token IDs always decode to the exact input text."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from tidyvault.sources.files import HadoopPath

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer runs without a word boundary overflow the pre-tokenizer's stack, so they are chunked.
MAX_PIECE_CHARS = 100_000


def load_encoding(
    spark: SparkSession, rank_file: str | None = None
) -> tiktoken.Encoding:
    """Load an encoding from a ``.tiktoken`` rank file, by default from ``TOKENIZER_DIR``.

    The end-of-text token is assigned the ID after the highest rank.
    """
    if rank_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "pass a rank file, or set TOKENIZER_DIR to a folder of vocabularies"
            )
        rank_file = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
        )
    entries = (
        line.split() for line in HadoopPath(spark, rank_file).read_text().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        os.path.basename(rank_file),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: max(ranks.values()) + 1},
    )


def encode_texts(
    encoding: tiktoken.Encoding, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token IDs and per-text token counts, appending end-of-text to each text.

    A space after a visible ASCII character is always a token boundary. The batch is split at these
    boundaries and each distinct piece is encoded once, which produces the same IDs at less than
    half the cost. A literal end-of-text string in the input is encoded as ordinary text.
    """
    byte_offsets, text_bytes = _get_offsets_and_bytes(
        texts.fill_null("").cast(pa.large_string())
    )
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (text_bytes[1:] == ord(" ")) & _is_visible_ascii(
        text_bytes[:-1]
    )
    is_boundary[byte_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(text_bytes)
    ).dictionary_encode()

    encoded = _encode_pieces(encoding, pieces.dictionary).take(pieces.indices)
    token_offsets = encoded.offsets.to_numpy()[
        np.searchsorted(piece_offsets, byte_offsets)
    ]
    ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], encoding.eot_token)
    return ids, np.diff(token_offsets) + 1


def _encode_pieces(encoding: tiktoken.Encoding, pieces: pa.Array) -> pa.LargeListArray:
    """Return the token IDs of each piece.

    Pieces with a safe token boundary at both ends can be concatenated and encoded in one call.
    """
    byte_offsets, text_bytes = _get_offsets_and_bytes(pieces)
    can_batch = (text_bytes[byte_offsets[:-1]] == ord(" ")) & _is_visible_ascii(
        text_bytes[byte_offsets[1:] - 1]
    )
    can_batch &= np.diff(byte_offsets) <= MAX_PIECE_CHARS

    byte_offsets, text_bytes = _get_offsets_and_bytes(pieces.filter(can_batch))
    ids = encoding.encode_to_numpy(text_bytes.tobytes().decode(), disallowed_special=())
    token_sizes = np.bincount(ids)
    unique_ids = np.flatnonzero(token_sizes)
    token_sizes[unique_ids] = [
        len(token) for token in encoding.decode_tokens_bytes(unique_ids.tolist())
    ]
    batched = pa.LargeListArray.from_arrays(
        np.searchsorted(np.cumsum(token_sizes[ids]), byte_offsets, side="right"),
        ids.astype(np.uint16 if encoding.n_vocab <= 2**16 else np.uint32),
    )

    def encode_piece(piece: str) -> list[int]:
        chunks = (
            piece[i : i + MAX_PIECE_CHARS]
            for i in range(0, len(piece), MAX_PIECE_CHARS)
        )
        return [token for chunk in chunks for token in encoding.encode_ordinary(chunk)]

    unbatched = pa.array(
        map(encode_piece, pieces.filter(~can_batch).to_pylist()), batched.type
    )
    indices = (
        np.where(can_batch, np.cumsum(can_batch), len(batched) + np.cumsum(~can_batch))
        - 1
    )
    return pa.concat_arrays([batched, unbatched]).take(indices)


def _is_visible_ascii(text_bytes: np.ndarray) -> np.ndarray:
    return (text_bytes > ord(" ")) & (text_bytes < 0x7F)


def _get_offsets_and_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets, rebased to 0, and a zero-copy view of its bytes."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
