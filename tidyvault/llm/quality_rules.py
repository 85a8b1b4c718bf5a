"""Rule-based quality filtering as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
whether the document is kept. Cost and selectivity are profiled on a sample, and rules are ordered
greedily by additional rejections per nanosecond. The cascade is a single projection over the scan,
with no shuffle or Python UDF.

Only ``doc_id`` and ``text`` are read. Null or empty text has no words and is rejected as too short.
Long text is never truncated, duplicate rows get the same result, and empty input produces empty
output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.arrays import let
from tidyvault.llm.measures import TextMetrics, extract_words

SAMPLE_ROWS = 500

# Common English insults. The ``blocklists`` module learns terms for other languages from labels.
DEFAULT_BLOCKLIST = (
    "clown",
    "cretin",
    "disgusting",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's mean cost per document and the indices of the sample documents it rejects."""

    rule: Rule
    nanoseconds: float
    rejected: frozenset[int]


def make_ratio_rule(name: str, numerator: str, denominator: str, percent: int) -> Rule:
    """Build a rule that rejects text when ``numerator`` exceeds ``percent``% of ``denominator``."""
    return Rule(
        name, lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]
    )


def make_blocklist_rule(
    name: str,
    blocklist: Sequence[str],
    min_distinct: int = 2,
    words_per_match: int = 200,
) -> Rule:
    """Build a rule that rejects text with too many blocklisted words.

    Text is rejected if it has at least ``min_distinct`` distinct matches and more than one match
    per ``words_per_match`` words. Matching ignores case and a plural "s". A single term, however
    frequent, is more likely the topic of the text than abuse. Matching uses a set lookup, so its
    cost does not depend on the blocklist size.
    """
    variants = sorted(
        {word.lower() + suffix for word in blocklist for suffix in ("", "s")}
    )

    def strip_plural(word: Column) -> Column:
        return F.rtrim(word, F.lit("s"))

    def rejects(metrics: TextMetrics) -> Column:
        return let(
            F.filter(extract_words(metrics.text), lambda word: word.isin(variants)),
            lambda matches: (
                words_per_match * F.size(matches).cast("long") > metrics["n_words"]
            )
            & (
                F.size(F.array_distinct(F.transform(matches, strip_plural)))
                >= min_distinct
            ),
        )

    return Rule(name, rejects)


BASE_RULES = (
    Rule("too_short", lambda metrics: metrics["n_words"] < 50),
    make_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 50),
)


def build_standard_rules(extra_blocklist: Sequence[str] = ()) -> tuple[Rule, ...]:
    """Return the base rules, additional quality heuristics and a blocklist rule.

    The blocklist combines ``DEFAULT_BLOCKLIST`` with ``extra_blocklist``.
    """
    return (
        *BASE_RULES,
        make_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
        make_ratio_rule("symbols", "n_symbols", "n_words", 10),
        make_ratio_rule("shouting", "n_capitals", "n_words", 250),
        make_ratio_rule("few_letters", "n_non_letters", "word_chars", 50),
        Rule(
            "overlong_words",
            lambda metrics: metrics["word_chars"] > 20 * metrics["n_words"],
        ),
        make_blocklist_rule("insults", [*DEFAULT_BLOCKLIST, *extra_blocklist]),
    )


RULES = build_standard_rules()


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleProfile]:
    """Profile every rule on a uniform sample of about ``sample_rows`` documents.

    The executor's clock is read before and after each evaluation, so one job times all rules and
    the timings exclude scan and scheduling overhead.
    """
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rules(metrics: TextMetrics) -> Column:
        return F.array(
            *[F.struct(clock, rule.rejects(metrics), clock) for rule in rules]
        )

    texts = docs.select("text")
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    timings = TextMetrics(F.col("text")).sharing(["words"], time_rules)
    timing_rows = sample.select(timings.alias("runs")).collect()

    def build_profile(rule_index: int) -> RuleProfile:
        runs = [row["runs"][rule_index] for row in timing_rows]
        mean_ns = fmean(
            [max(end_ns - start_ns, 1) for start_ns, _, end_ns in runs] or [1]
        )
        rejected_indices = frozenset(
            i for i, (_, is_rejected, _) in enumerate(runs) if is_rejected
        )
        return RuleProfile(rules[rule_index], mean_ns, rejected_indices)

    return [build_profile(rule_index) for rule_index in range(len(rules))]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules by rejections per unit cost, counting only documents that pass earlier rules.

    Ties, such as rules that reject no additional documents, go to the cheaper rule.
    """
    remaining, ordered_rules, rejected = list(profiles), [], set()
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected) / p.nanoseconds, -p.nanoseconds),
        )
        remaining.remove(best)
        ordered_rules.append(best.rule)
        rejected |= best.rejected
    return ordered_rules


def first_failed_rule(metrics: TextMetrics, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are skipped."""

    def build_cascade(shared_metrics: TextMetrics) -> Column:
        reasons = [F.when(rule.rejects(shared_metrics), rule.name) for rule in rules]
        return F.coalesce(*reasons, F.lit(None).cast("string"))

    return metrics.sharing(["words"], build_cascade)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the metrics named in ``report``, ``rejected_by`` and ``kept``.

    Reported metrics are computed for every document and reused by the rules. If a document fails
    several rules, ``rejected_by`` depends on the profiled rule order, but ``kept`` does not.
    """
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))

    def build_result(metrics: TextMetrics) -> Column:
        reason = first_failed_rule(metrics, ordered_rules).alias("rejected_by")
        return F.struct(*[metrics[name].alias(name) for name in report], reason)

    result = TextMetrics(F.col("text")).sharing(["words", *report], build_result)
    return docs.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*", F.col("verdict.rejected_by").isNull().alias("kept")
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns."""
    ordered_rules = order_rules(profile_rules(docs, rules, sample_rows))
    return docs.filter(
        first_failed_rule(TextMetrics(F.col("text")), ordered_rules).isNull()
    )
