"""Document-level text metrics as native column expressions, with no shuffle or Python UDFs.

A word is a run of characters other than ASCII whitespace. Lines are delimited by line feeds and
count only if they contain a word. Characters are code points. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyvault.llm.arrays import array_sum, let, filter_duplicates_by_key, slice_padded

WHITE_SPACE = " \t\n\x0b\x0c\r"
PHRASE_WORDS = 3


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return F.array_remove(F.split(_replace_chars(text, WHITE_SPACE[1:], " "), " "), "")


def extract_words(text: Column) -> Column:
    """Extract lowercase runs of letters (words without punctuation), preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def split_nonblank_lines(text: Column) -> Column:
    """Split text into non-blank lines, preserving order."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _hash_phrases(sequence: Column) -> Column:
    """Encode the phrase starting at each word as a long: hash in the high bits, position in the low."""

    def hash_phrase(word: Column, index: Column) -> Column:
        next_words = [
            F.get(sequence, index + offset) for offset in range(1, PHRASE_WORDS)
        ]
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(index)

    return F.transform(sequence, hash_phrase)


def _count_repeated_words(sequence: Column) -> Column:
    """Count the words covered by repeated three-word phrases, including first occurrences.

    Only phrases with a duplicate hash are compared as strings, so the count is exact and cheap for
    ordinary prose. These candidates are already sorted except for hash collisions, so sorting them
    again takes a single pass.
    """

    def unpack_hash(packed: Column) -> Column:
        return F.shiftright(packed, 32)

    def unpack_phrase(packed: Column) -> Column:
        index = packed.bitwiseAND(2**32 - 1).cast("int")
        phrase = F.array_join(slice_padded(sequence, index, PHRASE_WORDS), " ")
        return F.struct(
            unpack_hash(packed).alias("hash"), phrase.alias("phrase"), index.alias("at")
        )

    def count_newly_covered_words(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.least(F.lit(PHRASE_WORDS), start - F.get(starts, i - 1)),
        )

    sorted_hashes = F.sort_array(_hash_phrases(sequence))
    candidates = F.transform(
        filter_duplicates_by_key(sorted_hashes, unpack_hash), unpack_phrase
    )
    duplicates = filter_duplicates_by_key(
        F.sort_array(candidates), lambda item: item["phrase"]
    )
    return array_sum(let(F.sort_array(duplicates["at"]), count_newly_covered_words))


def _replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace characters with byte-wise ``replace``, which is faster than ``translate`` or a regex."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def _make_regex_counter(pattern: str) -> Callable[[TextMetrics], Column]:
    return lambda metrics: F.regexp_count(metrics.text, F.lit(pattern))


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: F.size(values) - F.size(F.array_distinct(values)))


COUNTS: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda metrics: F.size(metrics["words"]),
    "n_distinct_words": lambda metrics: F.size(F.array_distinct(metrics["words"])),
    "n_repeat_words": lambda metrics: let(metrics["words"], _count_repeated_words),
    "word_chars": lambda metrics: F.length(F.array_join(metrics["words"], "")),
    "n_symbols": _make_regex_counter("[#*$%&|<>]"),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_non_letters": _make_regex_counter(r"[^\p{L}\p{M}\s]"),
    "n_lines": lambda metrics: F.size(split_nonblank_lines(metrics.text)),
    "n_dup_lines": lambda metrics: _count_duplicates(
        split_nonblank_lines(metrics.text)
    ),
}


class TextMetrics:
    """Access a text's ``words`` and ``COUNTS`` metrics by name, reusing ``precomputed`` values."""

    def __init__(self, text: Column, **precomputed: Column):
        self.text = F.coalesce(text, F.lit(""))
        self._known = precomputed

    def __getitem__(self, name: str) -> Column:
        if name in self._known:
            return self._known[name]
        return words(self.text) if name == "words" else COUNTS[name](self).cast("long")

    def sharing(
        self, names: Sequence[str], body: Callable[[TextMetrics], Column]
    ) -> Column:
        """Evaluate ``body``, computing each metric in ``names`` once however often it is used.

        Each metric can reuse those listed before it.
        """
        if not names:
            return body(self)
        name, *remaining = names

        def bind_metric(value: Column) -> Column:
            return TextMetrics(self.text, **{**self._known, name: value}).sharing(
                remaining, body
            )

        return let(self[name], bind_metric)
