"""Tests for blocklist learning. The toxic text and its language are synthetic."""

import random

import pyarrow as pa

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df, generate_text
from tidyvault.llm.blocklists import learn_blocklist
from tidyvault.llm.quality_rules import make_blocklist_rule, evaluate_rules
from tidyvault.llm.queries import read_corpus_table, quality_rule_results

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
SLURS = ["blörg", "grux", "खड़ूसी"]


def generate_toxic_text(seed, slurs=SLURS):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split(" ")
    for slur in slurs:
        words.insert(rng.randrange(len(words)), f"{slur.upper()}!")
    return " ".join(words)


ROWS = [
    (n, generate_toxic_text(n) if n % 10 == 0 else generate_text(n, 80))
    for n in range(100)
]
LABEL_ROWS = [(n, int(n % 10 == 0)) for n, _ in ROWS]


def test_learns_only_toxic_words_despite_duplicates_and_edge_cases(spark):
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} An innocent bystander, no. {n}")
        for n in range(100, 140)
    ]
    repetitive_row = (140, generate_toxic_text(140, ["hobbyhorse"] * 20))
    extra_rows = [
        *near_duplicates,
        repetitive_row,
        repetitive_row,
        *enumerate(EDGE_CASE_TEXTS, 141),
        (None, generate_toxic_text(1)),
    ]
    labels = (
        LABEL_ROWS + [(n, 1) for n, _ in extra_rows] + [(0, 0), (1, None), (999, 1)]
    )
    docs = create_df(spark, ROWS + extra_rows)
    labels = create_df(spark, labels, LABELS_SCHEMA)
    assert learn_blocklist(docs, labels) == SLURS
    assert learn_blocklist(docs.repartition(3), labels, max_words=2) == SLURS[:2]


def test_blocklist_is_empty_without_both_label_classes(spark):
    docs = create_df(spark, ROWS)
    labels = create_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    assert learn_blocklist(docs, labels.filter("toxic = 1")) == []
    assert learn_blocklist(docs, labels, max_labels=1) == []
    assert (
        learn_blocklist(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)) == []
    )


def test_query_and_pipeline_reject_unlabelled_toxic_docs_when_labels_exist(
    spark, tmp_path
):
    rows = [
        *ROWS,
        (200, generate_toxic_text(200)),
        (201, generate_toxic_text(201, SLURS[:1] * 3)),
    ]
    data_dir = corpus.write_data_dir(tmp_path, documents=corpus.table(rows))
    assert all(row.kept for row in quality_rule_results(spark, data_dir).collect())

    corpus.write_data_dir(tmp_path, labels=corpus.table(LABEL_ROWS, LABELS_SCHEMA))
    clean_ids = {n for n, _ in rows if n % 10}
    assert (
        set(collect_by_id(quality_rule_results(spark, data_dir).filter("kept")))
        == clean_ids
    )
    filtered_docs = corpus_pipeline.apply_quality_rules(
        spark, create_df(spark, rows), data_dir
    )
    assert set(collect_by_id(filtered_docs)) == clean_ids


def test_learned_blocklist_alone_detects_held_out_toxic_docs_in_sample_data(
    spark, sample_data
):
    docs, labels = (
        read_corpus_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    rule = make_blocklist_rule(
        "learned", learn_blocklist(docs, labels.filter("doc_id % 3 != 1"))
    )
    rule_results = collect_by_id(evaluate_rules(docs, [rule]))
    kept_by_label = {0: [], 1: []}
    for label in labels.filter("doc_id % 3 = 1").collect():
        kept_by_label[label.toxic].append(rule_results[label.doc_id].kept)
    assert all(kept_by_label[0]) and sum(kept_by_label[1]) < 0.6 * len(kept_by_label[1])
