import random

import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    generate_text,
)
from tidyvault.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tidyvault.llm.queries import benchmark_overlap
from tidyvault.sql import build_query_sql

BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_WORDS = BENCHMARK_TEXT.split()
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (3, "Two, WORDS!"),
    (4, "ÉCOLE"),
    (5, None),
    (6, "?!"),
]
BENCHMARK_ITEMS += [(7, "a a a"), (None, "word")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    starts = [rng.randrange(20) for _ in range(30)]
    overlapping_texts = [
        f"{generate_text(n + 2, 7 * n)} {'--'.join(BENCHMARK_WORDS[n : n + 11 + n % 5])} x"
        for n in starts
    ]
    return [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        "école",
        "x" + BENCHMARK_TEXT,
        BENCHMARK_TEXT.upper() * 3,
        "a " * 5000,
    ]


def test_query_matches_sql_on_sample_data(spark, sample_data):
    result = benchmark_overlap(spark, sample_data)
    assert_matches_sql(
        result, sample_data, build_query_sql("benchmark_overlap"), ["spans"]
    )
    assert 0 < result.filter("contaminated").count() < result.count() / 2
    assert "Exchange" not in corpus.get_physical_plan(result)
    assert corpus.get_physical_plan(result).count("benchmark_hits(") == 1


def test_query_matches_sql_on_edge_cases(spark, tmp_path, texts):
    docs = corpus.table(enumerate(texts))
    items = corpus.table(BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    data_dir = corpus.write_data_dir(tmp_path, documents=docs, benchmark=items)
    result = benchmark_overlap(spark, data_dir)
    assert_matches_sql(
        result, data_dir, build_query_sql("benchmark_overlap"), ["spans"]
    )


def test_sharded_benchmark_matches_single_automaton(spark, texts):
    docs = create_df(spark, enumerate(texts))
    items = create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    sharded_result = find_contamination(docs, Benchmark(items, max_pattern_bytes=1500))
    assert collect_by_id(sharded_result) == collect_by_id(
        find_contamination(docs, Benchmark(items))
    )


def test_span_offsets_refer_to_original_text(spark):
    passage = " ,\n".join(BENCHMARK_WORDS[3:19]).upper().strip(".")
    text = f"😀 größer İ... {passage}; 中文 two—words TWO  words"
    result = find_contamination(
        create_df(spark, [(1, text)]),
        Benchmark(create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
    )
    row = result.first()
    assert [text[start:end] for start, end in row.spans] == [passage, "TWO  words"]
    assert (row.n_hit, row.item_ids) == (18, ["10", "2", "3"])


def test_matches_question_and_answer_columns_separately(spark):
    schema = pa.schema(
        {"item_id": pa.string(), "question": pa.string(), "answer": pa.string()}
    )
    items = create_df(spark, [("q1", "who ate it", "the old goat")], schema)
    docs = create_df(
        spark, enumerate(["so who ate it?", "The old goat.", "ate it the old"])
    )
    result = collect_by_id(
        find_contamination(docs, Benchmark(items, ["question", "answer"]))
    )
    assert [result[n].n_hit for n in range(3)] == [3, 3, 0]


def test_drops_documents_at_five_percent_overlap_and_preserves_others(spark):
    excerpt = " ".join(BENCHMARK_WORDS[:13])
    rows = [
        (1, f"{excerpt} {generate_text(2, 247)}"),
        *[(None, f"{excerpt} {generate_text(2, 248)}")] * 2,
        (3, None),
    ]
    docs = create_df(spark, rows)
    benchmark = Benchmark(create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    clean_docs = drop_contaminated(docs, benchmark)
    assert (
        clean_docs.collect() == docs.collect()[1:]
        and clean_docs.columns == docs.columns
    )


def test_handles_empty_tables(spark):
    docs = create_df(spark, [(1, BENCHMARK_TEXT)])
    empty_benchmark = Benchmark(create_df(spark, [], BENCHMARK_SCHEMA))
    assert tuple(find_contamination(docs, empty_benchmark).first()) == (
        1,
        30,
        0,
        [],
        [],
        False,
    )
    assert find_contamination(create_df(spark, []), empty_benchmark).isEmpty()
