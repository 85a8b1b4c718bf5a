import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df
from tidyvault.llm.mixing import MixConfig, allocate_copies, resample_documents
from tidyvault.llm.queries import TRAINING_MIX, source_mix


def compute_expected_targets(sizes):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            s: budget * weight / sum(weights.values()) for s, weight in weights.items()
        }
        if not (
            capped_sources := [s for s in allocations if allocations[s] > 2 * sizes[s]]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(spark, data_dir):
    result = collect_by_id(source_mix(spark, data_dir))
    docs = corpus.stored(data_dir, "documents")
    assert len(result) == len(docs)
    rows_by_source = defaultdict(list)
    for doc in docs:
        row = result[doc["doc_id"]]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        assert row.taken in (0, row["size"], 2 * row["size"])
        rows_by_source[doc["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        rows = rows_by_source[source]
        [source_stats] = {(r.source_size, r.target) for r in rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        abs_error = abs(sum(r.taken for r in rows) - target)
        assert (
            abs_error <= max(r["size"] for r in rows) / 2 and abs_error <= 0.02 * target
        )
        assert max(r.copies for r in rows) - min(r.copies for r in rows) <= 1


def make_skewed_rows():
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "é", "😀", "￿", None, None, None]
    rows = [
        (n, "w " * rng.randint(1, 60), None, rng.choice(sources)) for n in range(3000)
    ]
    edge_case_rows = [
        (n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 3000)
    ]
    return [*rows, *edge_case_rows, (-1, None, None, "wordless")]


def test_sources_meet_targets_on_sample_data(spark, sample_data):
    assert_meets_targets(spark, sample_data)


def test_skewed_null_and_zero_word_sources_meet_targets(spark, tmp_path):
    assert_meets_targets(
        spark,
        corpus.write_data_dir(tmp_path, documents=corpus.table(make_skewed_rows())),
    )


def test_resampling_matches_allocated_copies_regardless_of_partitioning(spark):
    docs = create_df(
        spark, [*make_skewed_rows(), *[(None, "said twice", None, "hot")] * 2]
    )
    expected_counts = Counter()
    for row in allocate_copies(docs, TRAINING_MIX).collect():
        expected_counts[row.doc_id] += row.copies
    resampled_docs = resample_documents(docs.repartition(5), TRAINING_MIX)
    assert resampled_docs.columns == docs.columns
    assert Counter(row.doc_id for row in resampled_docs.collect()) == expected_counts


def test_samples_by_priority_and_excludes_unweighted_sources(spark):
    rows = [(n, "w " * (1, 3)[n % 2], None, "web") for n in range(6000)]
    rows += [(-1, "w " * 20, None, "web"), (-2, "w " * 11_980, None, "other")]
    config = MixConfig({"web": 1}, budget=0.25, priority=lambda size: size)
    rates = dict(
        allocate_copies(create_df(spark, rows), config)
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert rates == pytest.approx({1: 0.2, 3: 0.6, 20: 1, 11_980: 0}, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert resample_documents(create_df(spark, []), TRAINING_MIX).isEmpty()
