import random

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_df, generate_text
from tidyvault.llm import quality_rules
from tidyvault.llm.measures import TextMetrics
from tidyvault.llm.quality_rules import RULES, Rule, RuleProfile, first_failed_rule
from tidyvault.llm.queries import quality_rule_results
from tidyvault.sql import build_query_sql

# Synthetic low-quality and abusive texts, keyed by the rule that must reject them.
REJECTED_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": "buy it now " * 40,
    "repeated_lines": "\n".join(f"{generate_text(n, 9)}\nmenu\nmenu" for n in range(9)),
    "symbols": generate_text(2, 80).replace(" ", " | "),
    "shouting": generate_text(3, 80).upper(),
    "few_letters": " ".join(str(n**3) for n in range(80)),
    "overlong_words": " ".join(generate_text(n, 5).replace(" ", "") for n in range(60)),
    "insults": f"{generate_text(4, 100)} You IDIOT, you morons.",
}


def test_counts_match_sql_on_sample_data(spark, sample_data):
    result = quality_rule_results(spark, sample_data)
    assert_matches_sql(result, sample_data, build_query_sql("text_counts"), ["kept"])
    corpus.assert_no_python_udfs(result)
    assert "Exchange" not in corpus.get_physical_plan(result)
    assert corpus.get_physical_plan(result).count("array_remove(split(") == 1


def test_counts_match_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("ab  \n", k=rng.randint(0, 300))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *REJECTED_TEXT_BY_RULE.values(),
        *random_texts,
        generate_text(5, 50),
        generate_text(6, 3000) * 2,
    ]
    data_dir = corpus.write_data_dir(tmp_path, documents=corpus.table(enumerate(texts)))
    assert_matches_sql(
        quality_rule_results(spark, data_dir),
        data_dir,
        build_query_sql("text_counts"),
        ["kept"],
    )


@pytest.mark.parametrize("vocabulary, repeated", [(400_000, 0), (7, 400_000)])
def test_repeated_word_count_in_long_text_is_exact_despite_hashing(
    spark, vocabulary, repeated
):
    docs = create_df(
        spark, [(1, " ".join(str(n % vocabulary) for n in range(400_000)))]
    )
    assert (
        docs.select(TextMetrics(F.col("text"))["n_repeat_words"]).first()[0] == repeated
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_violations_and_accepts_clean_text(spark, rule):
    benign_text = f"{generate_text(8, 90)} Trash goes with trash."
    docs = create_df(
        spark,
        enumerate(
            [REJECTED_TEXT_BY_RULE[rule.name], generate_text(7, 50), benign_text]
        ),
    )
    reasons = docs.select(
        first_failed_rule(TextMetrics(F.col("text")), [rule])
    ).collect()
    assert [row[0] for row in reasons] == [rule.name, None, None]


def test_rules_keep_clean_and_reject_low_quality_sample_documents(spark, sample_data):
    results = collect_by_id(quality_rule_results(spark, sample_data))
    assert not any(row.kept for row in results.values() if row.base_failed)
    kept_by_quality = {0: [], 1: []}
    for label in corpus.stored(sample_data, "labels"):
        if not label["toxic"] and not results[label["doc_id"]].base_failed:
            kept_by_quality[label["quality"]].append(results[label["doc_id"]].kept)
    assert sum(kept_by_quality[1]) >= 0.99 * len(kept_by_quality[1])
    assert sum(kept_by_quality[0]) <= 0.2 * len(kept_by_quality[0])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rule_stats = {
        "dear": (90, range(8)),
        "cheap": (1, [0]),
        "twin": (2, [0]),
        "fair": (10, [1, 2]),
    }
    profiles = [
        RuleProfile(Rule(k, None), cost, frozenset(r))
        for k, (cost, r) in rule_stats.items()
    ]
    ordered = quality_rules.order_rules(profiles)
    assert [rule.name for rule in ordered] == ["cheap", "fair", "dear", "twin"]


def test_profiles_measure_cost_and_selectivity(spark):
    docs = create_df(
        spark, [(n, generate_text(n, 3000 if n % 4 else 5)) for n in range(40)]
    )
    profiles = {p.rule.name: p for p in quality_rules.profile_rules(docs)}
    assert (
        len(profiles["too_short"].rejected) == 10 and not profiles["symbols"].rejected
    )
    assert profiles["repeated_phrases"].nanoseconds > 10_000


def test_rule_evaluation_short_circuits_on_first_failure(spark):
    raising_rule = Rule(
        "trap", lambda metrics: F.raise_error(metrics.text).cast("boolean")
    )
    reason_col = first_failed_rule(TextMetrics(F.col("text")), [RULES[0], raising_rule])
    assert (
        create_df(spark, [(1, "short")]).repartition(1).select(reason_col).first()[0]
        == "too_short"
    )


def test_filtering_preserves_columns_duplicates_and_null_ids(spark):
    valid_text = generate_text(9, 60)
    docs = create_df(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
            *enumerate(EDGE_CASE_TEXTS, 2),
        ],
    )
    assert quality_rules.drop_rejected(docs).collect() == docs.collect()[:3]
    assert quality_rules.evaluate_rules(create_df(spark, [])).isEmpty()
