"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Every word n-gram of a benchmark item is a pattern, and an item shorter than n words
is a single pattern. One broadcast automaton finds all patterns in a single pass over each text,
without a shuffle, and the matches are mapped back to offsets in the original text.

The total pattern size is computed first. If it exceeds ``max_pattern_bytes``, the patterns are
sharded across several automata, each of which takes one pass; the result is the same.

Null and empty texts have no words, in both documents and benchmark items. Duplicate items count
once, an item with a null id produces matches but is not listed, duplicate documents are
preserved, and an empty benchmark matches nothing. Other columns are neither read nor changed.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidyvault.llm.arrays import array_sum, let, merge_spans, slice_padded
from tidyvault.llm.batches import limit_arrow_batch_size
from tidyvault.operators.joins import lookup_join
from tidyvault.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Byte-level equivalent of lowercasing A-Z and matching WORD. Preserves UTF-8 byte offsets.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCH_FIELDS = {
    "item_ids": pa.list_(pa.string()),
    "word_spans": _SPANS_TYPE,
    "spans": _SPANS_TYPE,
}
_MATCH_RESULT_TYPE = pa.struct({"n_words": pa.int64(), **_MATCH_FIELDS})


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items to exclude from a corpus.

    ``items`` has ``item_id`` and the ``text_columns``, such as a question and an answer; n-grams
    never span two columns. A document is contaminated if at least ``1 / one_in`` of its words are
    matched. An automaton uses about fifty times ``max_pattern_bytes`` of memory per task.
    """

    items: DataFrame
    text_columns: Sequence[str] = ("text",)
    window_words: int = 13
    one_in: int = 20
    max_pattern_bytes: int = 4 * 1024 * 1024


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for every document.

    ``n_hit`` counts the words covered by any matching n-gram, and ``item_ids`` lists the matched
    benchmark items, sorted as strings. ``spans`` are the matched passages, as 0-based code point
    offsets into the original text with exclusive ends.
    """
    return (
        _flag_contaminated(docs.select("doc_id", "text"), benchmark)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    return (
        _flag_contaminated(docs, benchmark)
        .where(~F.col("contaminated"))
        .select("doc.*")
    )


def _flag_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    df = docs.select(
        F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text")
    )
    span_lengths = F.transform(
        merge_spans(F.col("word_spans")), lambda s: s["end"] - s["start"]
    )
    stats_df = _with_matches(limit_arrow_batch_size(df), benchmark).select(
        "doc",
        "n_words",
        array_sum(span_lengths).alias("n_hit"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
        merge_spans(F.col("spans")).alias("spans"),
    )
    n_hit = F.col("n_hit")
    return stats_df.withColumn(
        "contaminated", (n_hit > 0) & (benchmark.one_in * n_hit >= F.col("n_words"))
    )


def _with_matches(df: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add matches from all pattern shards. Additional passes materialize only matching rows."""
    patterns = _build_patterns(benchmark)
    pattern_bytes = F.octet_length(F.concat_ws("", "pattern", "item_id"))
    total_bytes = patterns.agg(F.sum(pattern_bytes)).first()[0] or 1
    num_shards = math.ceil(total_bytes / benchmark.max_pattern_bytes)
    shard_id = F.pmod(F.xxhash64("pattern", "item_id"), num_shards)
    df = df.withColumn("digest", F.sha2("text", 256))

    def materialize_matches(shard: int) -> DataFrame:
        automaton = _broadcast_automaton(patterns.where(shard_id == shard))
        matched_df = _scan(df, automaton).where(F.size("spans") > 0)
        matched_df = materialize(matched_df.select("digest", *_MATCH_FIELDS).distinct())
        automaton.destroy()
        return matched_df

    first_pass_df = _scan(df, _broadcast_automaton(patterns.where(shard_id == 0)))
    if num_shards == 1:
        return first_pass_df
    extra_matches = (
        reduce(DataFrame.union, map(materialize_matches, range(1, num_shards)))
        .groupBy("digest")
        .agg(
            *[
                F.flatten(F.collect_list(name)).alias(f"more_{name}")
                for name in _MATCH_FIELDS
            ]
        )
    )
    return lookup_join(
        first_pass_df, materialize(extra_matches), ["digest"], ["doc.doc_id"]
    ).withColumns(
        {
            name: F.coalesce(F.concat(name, f"more_{name}"), name)
            for name in _MATCH_FIELDS
        }
    )


def _build_patterns(benchmark: Benchmark) -> DataFrame:
    """Return ``item_id, pattern`` for each n-gram, space-padded so that only whole words match."""

    def build_ngrams(words: Column) -> Column:
        last_start = F.greatest(F.lit(0), F.size(words) - benchmark.window_words)
        ngrams = F.transform(
            F.sequence(F.lit(0), last_start),
            lambda start: F.array_join(
                slice_padded(words, start, benchmark.window_words), " "
            ),
        )
        return F.when(F.size(words) > 0, ngrams)

    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD), 0)
    texts = F.explode(F.array(*benchmark.text_columns))
    return (
        benchmark.items.select(F.col("item_id").cast("string"), texts.alias("text"))
        .select("item_id", F.explode(let(words, build_ngrams)).alias("window"))
        .select("item_id", F.concat(F.lit(" "), "window", F.lit(" ")).alias("pattern"))
        .distinct()
    )


def _broadcast_automaton(patterns: DataFrame) -> Broadcast:
    """Broadcast an automaton over UTF-8 bytes that maps patterns to word counts and item ids."""
    automaton = ahocorasick.Automaton()
    sorted_item_ids = F.sort_array(F.collect_set("item_id"))
    for pattern, item_ids in patterns.groupBy("pattern").agg(sorted_item_ids).collect():
        automaton.add_word(
            pattern.encode().decode("latin-1"), (pattern.count(" ") - 1, item_ids)
        )
    automaton.make_automaton()
    return patterns.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )


def _scan(df: DataFrame, automaton: Broadcast) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def benchmark_hits(texts):
        return pa.array(
            [_find_matches(automaton.value, text.as_py()) for text in texts],
            _MATCH_RESULT_TYPE,
        )

    matches = benchmark_hits(F.col("text").cast("binary"))
    return df.select("doc", "digest", matches.alias("found")).select(
        "doc", "digest", "found.*"
    )


def _find_matches(automaton: ahocorasick.Automaton | None, text: bytes) -> tuple:
    """Return a text's word count, matched item ids, and match spans in words and in code points."""
    normalised = text.translate(_NORMALISE)
    words = normalised.split()
    padded_text = b" %b " % b" ".join(words)
    matches = list(automaton.iter(padded_text.decode("latin-1"))) if automaton else []
    if not matches:
        return len(words), [], [], []

    space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
    ends = np.searchsorted(space_offsets, [last_byte for last_byte, _ in matches])
    starts = ends - [length for _, (length, _) in matches]

    word_mask = np.frombuffer(normalised, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    word_boundaries -= np.searchsorted(continuation_bytes, word_boundaries)
    return (
        len(words),
        sorted({item_id for _, (_, item_ids) in matches for item_id in item_ids}),
        list(zip(starts, ends)),
        list(zip(word_boundaries[2 * starts], word_boundaries[2 * ends - 1])),
    )
