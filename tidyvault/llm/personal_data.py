"""Detect and redact personally identifiable information (PII) using only column expressions.

For each PII type, a regex finds leftmost, non-overlapping candidate spans and a validator checks
them. Invalid matches are dropped without retrying their substrings. Context words near a span then
raise or lower its score. Emails, IP addresses, card numbers, international phone numbers and IBANs
meet the default threshold in any context. The other types are ambiguous and need a context word.

Offsets are zero-based code point positions with exclusive ends. Every pattern runs in linear time
and constant stack space, so texts are never truncated. Null text is treated as empty. There is no
shuffle: duplicate rows are kept, empty input produces empty output, and other columns are unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.llm.arrays import array_sum, let, merge_spans, running, slice_padded

# Scores are percentages.
MIN_SCORE = 50
CONTEXT_BONUS = 30
NEGATIVE_CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40

# Context words that suggest a number or code is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "checksum",
    "commit",
    "example",
    "invoice",
    "isbn",
    "order",
    "serial",
    "version",
)

# Countries whose IBANs end in a full group of four characters, keyed by IBAN length (ISO 13616).
# Only the length distinguishes the last group from a following word such as BIC or EUR.
IBAN_LENGTHS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``score`` is the base score of a validated match, and ``cues`` are lowercase context words that
    raise it. Texts that do not contain ``marker`` are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: int
    cues: Sequence[str]
    marker: str = ""


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 check digits in positions 3 and 4 of an uppercase alphanumeric string."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(14, 19) & passes_luhn(digits),
    )


def _iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    country_patterns = [
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}{group}{{{length // 4 - 1}}}"
        for length, countries in IBAN_LENGTHS.items()
    ]
    fallback_pattern = f"[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?=[A-Z][A-Z][0-9])(?<!\w)(?:{'|'.join(country_patterns)}|{fallback_pattern})(?!\w)"


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _looks_random(match: Column) -> Column:
    has_enough_distinct_chars = F.size(F.array_distinct(F.split(match, ""))) >= 10
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & has_enough_distinct_chars


# The lookbehinds and possessive quantifiers do not change what matches. They stop the regex engine
# from restarting inside a run that has already failed, and from recursing once per repetition.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        90,
        ("contact", "email", "mail", "mailto"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip,
        70,
        ("address", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        _is_card,
        80,
        ("card", "credit", "debit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        75,
        ("call", "fax", "mobile", "phone", "tel"),
        marker="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban", _iban_pattern(), _is_iban, 85, ("account", "bank", "iban", "transfer")
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        40,
        ("social security", "ssn"),
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]"),
        40,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        _looks_random,
        40,
        ("bearer", "key", "password", "secret", "token"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return spans of ``start, end, kind, score`` (0 to 1), sorted by start, then recognizer order."""
    text = F.coalesce(text, F.lit(""))
    span_arrays = [
        _find_validated_spans(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    ]
    accepted_spans = F.filter(
        F.flatten(F.array_compact(F.array(*span_arrays))),
        lambda span: span["score"] >= min_score,
    )
    return F.transform(
        F.sort_array(accepted_spans),
        lambda span: span.dropFields("rank").withField("score", span["score"] / 100),
    )


def mask_spans(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans with a single ``mask``. Null text stays null."""

    def apply_mask(merged_spans: Column, characters: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = F.coalesce(F.get(merged_spans, index - 1)["end"], F.lit(0)).cast(
                "int"
            )
            end = F.coalesce(
                F.get(merged_spans, index)["start"], F.size(characters)
            ).cast("int")
            return F.array_join(slice_padded(characters, start, end - start), "")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(merged_spans)), get_gap_before),
            mask,
        )

    def mask_if_needed(merged_spans: Column) -> Column:
        masked_text = let(
            F.split(text, ""), lambda characters: apply_mask(merged_spans, characters)
        )
        return F.when(F.size(merged_spans) > 0, masked_text).otherwise(text)

    return let(merge_spans(spans), mask_if_needed)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every document."""
    spans = detect_pii_spans(F.col("text"), recognizers, min_score)
    return docs.select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the ``text`` column, preserving all other columns."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, detect_pii_spans(text, recognizers, min_score))
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer, or null if nothing matches.

    Spark has no function that returns all match offsets. Splitting on the same pattern gives the
    gaps between matches: cumulative gap and match lengths give the offsets, and the ends of the
    gaps provide the context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            match = F.get(matches, index)
            span = F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(
                    recognizer, F.get(gaps, index), F.get(gaps, index + 1)
                ).alias("score"),
            )
            return F.when(recognizer.confirms(match), span)

        offset_deltas = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.array_compact(F.transform(running(offset_deltas), build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.when(
        text.contains(recognizer.marker), let(candidates, build_spans_if_matched)
    )


def _score_match(
    recognizer: Recognizer, gap_before: Column, gap_after: Column
) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.lower(
        F.concat_ws(
            "\n", F.right(gap_before, window_size), F.left(gap_after, window_size)
        )
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    bonus = CONTEXT_BONUS * contains_any(recognizer.cues) if recognizer.cues else 0
    return F.least(
        F.lit(100),
        recognizer.score
        + bonus
        - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS),
    )
