"""Mix sources to target weights using Pareto order sampling.

Sizes are word counts. Each source's target is met with as many full passes over the source as fit,
and the remainder is sampled without replacement (Rosén, "On sampling with probability
proportional to size", 1997): each document is ranked by its random odds divided by its inclusion
odds, and the lowest ranks are selected. The sample size is fixed in words. The first document that
does not fit is either included or skipped in favor of later ones that do, whichever is closer to
the target. A source therefore misses its target by at most half a document, usually by a few words.

Only ranks and sizes are shuffled, and large sources are ranked in slices. The resulting plan holds
a cutoff rank per source and the few ranks selected beyond it. Documents are checked against this
plan without being shuffled.

Random draws are hashes of ``doc_id`` and ``text``, so results are deterministic across reruns and
task retries, and rows that match on both columns are selected or dropped together. A null
``source`` is treated as a separate source. Null or blank texts have size 0 and appear only in full
passes. Empty input produces empty output, and other columns are neither read nor modified.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.measures import TextMetrics
from tidyvault.operators.joins import lookup_join
from tidyvault.operators.ordered import add_running_measures, add_surrogate_keys, total
from tidyvault.sources.scratch import materialize

# Lookahead past the sample size, in words, when searching for documents to fill the remaining gap.
MAX_FILL_CANDIDATES = 50_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned round-robin to the sources in code point order, nulls last. A total of ``budget`` times
    the corpus size is allocated by weight. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed to the other sources. Inclusion probabilities are
    proportional to ``priority(size)``, which by default slightly favors long documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    priority: Callable[[Column], Column] = F.log1p
    seed: int = 0


def allocate_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for every document.

    ``target`` is the source's target size, and ``taken`` is the word count across all ``copies``.
    """
    sized_docs = materialize(_with_sampling_columns(docs, F.col("doc_id"), config))
    return _with_copies(sized_docs, _build_sampling_plan(sized_docs, config)).select(
        F.col("doc").alias("doc_id"),
        "key.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def resample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each document, with all its columns, as many times as ``allocate_copies`` assigns."""
    sized_docs = _with_sampling_columns(docs, F.struct("*"), config)
    allocations = _with_copies(
        sized_docs, _build_sampling_plan(materialize(sized_docs.drop("doc")), config)
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return allocations.select("doc", exploded_copies).select("doc.*")


def _with_sampling_columns(
    docs: DataFrame, payload: Column, config: MixConfig
) -> DataFrame:
    """Return ``doc, key, draw, size, priority``. The key is a struct to make joins null-safe."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 12
    )
    return docs.select(
        payload.alias("doc"),
        F.struct(F.col("source").isNull().alias("is_null"), "source").alias("key"),
        ((random_bits + 0.5) / 2**52).alias("draw"),
        TextMetrics(F.col("text"))["n_words"].alias("size"),
    ).withColumn("priority", F.when(F.col("size") > 0, config.priority(F.col("size"))))


def _build_sampling_plan(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's quota, ``cut_off`` rank and ``fillers`` (ranks selected beyond it)."""
    quotas = materialize(_compute_quotas(sized_docs, config))
    sizes_by_rank = (
        _with_rank(sized_docs, quotas)
        .filter(F.col("rank").isNotNull())
        .groupBy("key", "rank", "rest")
        .agg(F.sum("size").alias("size"))
    )
    sample_size = F.col("rest")
    preceding_size = F.col("passed")
    rank = F.col("rank")
    fits = preceding_size + F.col("size") <= sample_size
    cutoffs = (
        add_running_measures(
            materialize(sizes_by_rank),
            ["key"],
            ["rank"],
            before={"passed": total(F.col("size"))},
        )
        .filter(preceding_size <= sample_size + MAX_FILL_CANDIDATES)
        .groupBy("key")
        .agg(
            F.max(F.when(fits, rank)).alias("cut_off"),
            F.max(F.when(~fits, sample_size - preceding_size)).alias("gap"),
            F.sort_array(F.collect_list(F.when(~fits, F.struct(rank, "size")))).alias(
                "next"
            ),
        )
        .select(
            "key",
            "cut_off",
            _select_filler_ranks(F.col("gap"), F.col("next")).alias("fillers"),
        )
    )
    return materialize(quotas.join(cutoffs, "key", "left"))


def _select_filler_ranks(gap: Column, candidates: Column) -> Column:
    """Return the ranks that best fill the gap: the first candidate alone, or a greedy selection."""

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = acc.withField("gap", acc["gap"] - doc["size"])
        updated = updated.withField("ranks", F.array_append(acc["ranks"], doc["rank"]))
        return F.when(doc["size"] <= acc["gap"], updated).otherwise(acc)

    initial = F.struct(gap.alias("gap"), F.array().cast("array<double>").alias("ranks"))
    greedy_fill = F.aggregate(candidates, initial, add_if_fits)
    first = F.get(candidates, 0)
    first_is_closer = first["size"] - gap < greedy_fill["gap"]
    return F.when(first_is_closer, F.array(first["rank"])).otherwise(
        greedy_fill["ranks"]
    )


def _compute_quotas(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full ``passes`` and remaining words (``rest``).

    Capped proportional allocation has a closed form. Sort the sources by how soon they reach their
    cap. For each, divide the remaining budget by the remaining weight, assuming all earlier sources
    are capped. The maximum of these ratios is the number of words per unit of weight.
    """
    # Sum as decimals so the result does not depend on task completion order.
    mass = F.sum((F.col("priority") * F.col("size")).cast("decimal(28, 6)")).cast(
        "double"
    )
    sources = sized_docs.groupBy("key").agg(
        F.sum("size").alias("source_size"), mass.alias("mass")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * config.max_repeats
    weighted = _with_weights(materialize(sources), config)
    weighted = materialize(weighted.withColumn("fills_at", F.try_divide(cap, weight)))

    total_words, total_weight = weighted.agg(F.sum(size), F.sum(weight)).first()
    capped_sums = {"capped_words": total(cap), "capped_weight": total(weight)}
    budget_ratio = F.try_divide(
        config.budget * (total_words or 0) - F.col("capped_words"),
        (total_weight or 0) - F.col("capped_weight"),
    )
    running_totals = add_running_measures(
        weighted.filter(weight > 0), [], ["fills_at", "key"], before=capped_sums
    )
    words_per_weight = running_totals.agg(F.max(budget_ratio)).first()[0] or 0.0

    target = F.least(cap.cast("double"), weight * words_per_weight)
    passes = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return weighted.select("key", size, "mass", weight).withColumns(
        {"target": target, "passes": passes, "rest": target - passes * size}
    )


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("key.source").eqNullSafe(source), float(weight))
            for source, weight in config.weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weights = F.lit([float(weight) for weight in config.weights])
    index = (F.col("place") % len(config.weights)).cast("int")
    return add_surrogate_keys(sources, "place", ["key"], start=0).withColumn(
        "weight", weights[index]
    )


def _with_rank(sized_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join the quotas and add ``rank``: 0 if a document is always sampled, null if it never is."""

    def odds(probability: Column) -> Column:
        return probability / (1 - probability)

    inclusion_prob = F.try_divide(F.col("rest") * F.col("priority"), F.col("mass"))
    rank = F.when(inclusion_prob >= 1, 0.0).when(
        inclusion_prob > 0, odds(F.col("draw")) / odds(inclusion_prob)
    )
    return lookup_join(sized_docs, quotas, ["key"], ["draw"]).withColumn("rank", rank)


def _with_copies(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    rank = F.col("rank")
    is_sampled = (
        (rank <= F.col("cut_off")) | F.array_contains("fillers", rank)
    ).eqNullSafe(True)
    return _with_rank(sized_docs, plan).withColumn(
        "copies", F.col("passes") + is_sampled.cast("long")
    )
