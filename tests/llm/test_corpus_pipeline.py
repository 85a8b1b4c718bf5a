from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import BENCHMARK_SCHEMA, EDGE_CASE_TEXTS, create_df, generate_text
from tidyvault.llm.token_shards import read_manifest
from tidyvault.sources.scratch import materialize

BENCHMARK_TEXT = generate_text(-1, 40)
CLEAN_TEXTS = {n: generate_text(n + 10, 400) for n in range(60)} | {
    60: generate_text(70, 5000)
}

# Synthetic documents, grouped by the stage expected to drop them.
LOW_QUALITY_TEXTS = dict(enumerate([*EDGE_CASE_TEXTS, "spam and eggs " * 50], 100))
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: CLEAN_TEXTS[1].lower(),
    202: f"{CLEAN_TEXTS[60]} postscript",
}
CONTAMINATED_TEXTS = {300: f"{generate_text(300, 200)} {BENCHMARK_TEXT}"}

TEXTS = CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS
ROWS = [(n, text, "xx", ("a", "b", None)[n % 3]) for n, text in TEXTS.items()]


def tables(folder, rows):
    benchmark = corpus.table([(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA)
    return corpus.write_data_dir(
        folder, documents=corpus.table(rows), benchmark=benchmark
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tables(tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def ids_by_stage(spark, folder):
    docs = create_df(spark, ROWS)
    input_columns, stage_id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == input_columns
        stage_id_counts.append(Counter(row.doc_id for row in docs.collect()))
    return stage_id_counts


def test_each_stage_drops_expected_documents(ids_by_stage):
    *filtered_ids, mixed_ids = ids_by_stage
    assert filtered_ids == [
        Counter([*CLEAN_TEXTS, *remaining])
        for remaining in (DUPLICATE_TEXTS | CONTAMINATED_TEXTS, CONTAMINATED_TEXTS, ())
    ]
    assert set(mixed_ids) < set(CLEAN_TEXTS) and set(mixed_ids.values()) == {1, 2}


def test_pipeline_packs_same_documents_under_executor_loss(
    spark, folder, ids_by_stage, losses
):
    sequences = corpus_pipeline.run(spark, folder).collect()
    packed_ids = [
        n
        for row in sequences
        for n, offset in zip(row.doc_ids, row.doc_offsets)
        if offset == 0
    ]
    assert Counter(packed_ids) == ids_by_stage[-1]


def test_writes_no_shards_when_all_documents_are_rejected(spark, tmp_path):
    corpus_pipeline.main(
        [tables(tmp_path, LOW_QUALITY_TEXTS.items()), str(tmp_path / "out")]
    )
    assert read_manifest(spark, str(tmp_path / "out")).isEmpty()
