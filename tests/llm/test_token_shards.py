from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text
from tidyvault.llm import token_shards
from tidyvault.llm.bin_packing import best_fit_decreasing
from tidyvault.llm.queries import packed_sequences
from tidyvault.llm.token_shards import read_token_shards, write_token_shards
from tidyvault.llm.tokens import encode_texts, load_encoding


@pytest.fixture(scope="module")
def encoding(spark):
    return load_encoding(spark)


def validate_and_decode_sequences(sequences, encoding, seq_len):
    """Validate the layout of each packed sequence and return the decoded text by document ID."""
    segments = defaultdict(list)
    for row in sequences:
        bounds, padding = row.cu_seqlens, seq_len - row.cu_seqlens[-1]
        expected_positions = [
            position for size in np.diff(bounds) for position in range(size)
        ]
        assert bounds[0] == 0 and row.position_ids == expected_positions + [0] * padding
        assert row.input_ids[bounds[-1] :] == [encoding.eot_token] * padding
        for doc_id, offset, start, end in zip(
            row.doc_ids, row.doc_offsets, bounds, bounds[1:]
        ):
            segments[doc_id].append((offset, row.input_ids[start:end]))

    texts = {}
    for doc_id, doc_segments in segments.items():
        offsets, ids = zip(*sorted(doc_segments))
        *tokens, last_token = [token for segment in ids for token in segment]
        assert list(offsets) == list(range(0, len(tokens) + 1, seq_len))
        assert last_token == encoding.eot_token
        texts[doc_id] = encoding.decode(tokens)
    return texts


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_decreasing_matches_brute_force(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max((load for load in loads if load + size <= 20), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    bins = best_fit_decreasing(sizes, 20)
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("ab1.'s  \n\t \x1cé😀"), min_size=1))
def test_encode_texts_matches_whole_text_encoding(encoding, texts):
    ids, lengths = encode_texts(
        encoding, pa.array(["sliced off", *texts], pa.string())[1:]
    )
    expected = [
        [*encoding.encode_ordinary(text or ""), encoding.eot_token] for text in texts
    ]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_long_whitespace_run_is_encoded_losslessly(encoding):
    text = " " * 1_500_000 + "x"
    assert (
        encoding.decode(encode_texts(encoding, pa.array([text]))[0][:-1].tolist())
        == text
    )


def test_sample_data_round_trips_with_low_padding_overhead(
    spark, sample_data, encoding
):
    sequences = packed_sequences(spark, sample_data).collect()
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in corpus.stored(sample_data, "documents")
    }
    assert validate_and_decode_sequences(sequences, encoding, 2048) == texts
    assert sum(row.cu_seqlens[-1] for row in sequences) > 0.99 * 2048 * len(sequences)


def test_edge_case_texts_round_trip_with_small_shards_and_task_retry_after_write(
    spark, tmp_path, encoding, monkeypatch
):
    original_write_shard = token_shards._write_shard

    def write_then_fail_first_attempt(*args):
        original_write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged crash")

    monkeypatch.setattr(token_shards, "_write_shard", write_then_fail_first_attempt)
    texts = {
        None: "no id",
        **dict(enumerate(EDGE_CASE_TEXTS + [" a" * n for n in range(14, 34)])),
    }
    docs = create_df(spark, texts.items()).repartition(2)
    manifest = write_token_shards(
        docs, str(tmp_path), encoding, 16, shard_tokens=100
    ).collect()
    sequences = read_token_shards(spark, str(tmp_path)).collect()

    assert validate_and_decode_sequences(sequences, encoding, 16) == {
        n: text or "" for n, text in texts.items()
    }
    assert len(list(tmp_path.glob("shards/*.npy"))) == len(manifest) + 2 > 4
    for shard in manifest:
        rows = sorted(row[1:3] for row in sequences if row.shard == shard.shard)
        matrix = np.load(tmp_path / f"{shard.file}.npy", mmap_mode="r")
        assert (
            list(enumerate(matrix.tolist())) == rows and len(rows) == shard.n_sequences
        )


def test_write_preserves_duplicates_and_rejects_existing_output(
    spark, tmp_path, encoding
):
    docs = create_df(spark, [(1, generate_text(1, 20))] * 3)
    write_token_shards(docs, str(tmp_path), encoding)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs, str(tmp_path), encoding)
    sequences = read_token_shards(spark, str(tmp_path)).collect()
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == {1: 3}


def test_empty_input_produces_no_shards(spark, tmp_path, encoding):
    assert write_token_shards(create_df(spark, []), str(tmp_path), encoding).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
