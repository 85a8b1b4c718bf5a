"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters are stored transposed, one
language bitmask per slot, so the AND of an n-gram's slots gives all languages that contain it.
Prediction counts a text's hits per language, subtracts the expected false positives, and selects
the language that matches the largest fraction of the n-grams.

N-grams are counted over all training texts, with partial aggregation in each task before the
shuffle. The model has a fixed size per language, and prediction is a single pass with no shuffle.

Long texts are processed in chunks and never truncated. Training skips rows with a null ``lang`` and
does not deduplicate rows. Ties are broken in favor of the language with the most training text.
Other columns are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidyvault.llm.batches import limit_arrow_batch_size
from tidyvault.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
SLOT_BITS = 20
MAX_LANGUAGES = 512

# An n-gram is added to a language's filter if it meets both thresholds: a minimum frequency in that
# language (which also bounds the number of entries), and a minimum fraction of its highest
# frequency in any language.
MIN_FREQUENCY = 2e-6
MIN_RELATIVE_FREQUENCY = 0.25

# Odd multipliers: one for the rolling n-gram hash, and one per Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBE_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39)

_CHUNK_CHARS = 2**16
_MAX_BUFFERED_NGRAMS = 2**22
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``n % 8`` of ``masks[n // 8, slot]`` corresponds to ``languages[n]``.
    """

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    slot_bits: int


def fit_language_filters(
    docs: DataFrame, slot_bits: int = SLOT_BITS
) -> LanguageFilters:
    """Fit Bloom filters with ``2 ** slot_bits`` slots on the ``text`` and ``lang`` columns.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels, to bound the model size.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", _normalize_text(F.col("text"))
    )
    with scratch_scope():
        counts = materialize(
            limit_arrow_batch_size(labelled)
            .mapInArrow(_count_ngrams, "lang string, gram long, n long")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        ranked_languages = totals.orderBy(F.desc("total"), "lang").take(
            MAX_LANGUAGES + 1
        )
        if len(ranked_languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        frequencies = counts.join(F.broadcast(totals), "lang").withColumn(
            "frequency", F.col("n") / F.col("total")
        )
        bitmaps = _build_filter_bitmaps(frequencies, slot_bits).collect()

    lang_to_index = {row["lang"]: index for index, row in enumerate(ranked_languages)}
    masks = np.zeros((-(-len(lang_to_index) // 8), 2**slot_bits), np.uint8)
    fill_ratios = np.zeros(len(lang_to_index))
    for language, bucket, bitmap in bitmaps:
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        slots, index = (
            np.flatnonzero(bits) + (bucket - 1) * len(bits),
            lang_to_index[language],
        )
        masks[index // 8, slots] |= 1 << index % 8
        fill_ratios[index] += len(slots) / 2**slot_bits
    return LanguageFilters(
        list(lang_to_index), masks, fill_ratios ** len(_PROBE_MULTIPLIERS), slot_bits
    )


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id, lang_pred, score``, where the score is the fraction of n-grams matched.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model has no languages.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def identify_language(texts):
        return pa.array(
            [_detect_language(filters, text.as_py()) for text in texts],
            _PREDICTION_TYPE,
        )

    prediction = identify_language(_normalize_text(F.col("text"))).alias("found")
    return (
        limit_arrow_batch_size(docs)
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )


def _normalize_text(text: Column) -> Column:
    """Return lowercase words separated and padded by spaces, or null if there are no letters."""
    normalized = F.regexp_replace(F.lower(text), r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " ")
    return F.when(
        text.rlike(r"\p{L}"), F.concat(F.lit(" "), normalized, F.lit(" "))
    ).alias("letters")


def _build_filter_bitmaps(frequencies: DataFrame, slot_bits: int) -> DataFrame:
    """Build each language's Bloom filter as ``lang, bucket, bitmap`` rows of Spark bitmaps."""
    frequency = F.col("frequency")
    slots = [
        F.shiftright(F.col("gram") * probe % 2**32, 32 - slot_bits) + 1
        for probe in _PROBE_MULTIPLIERS
    ]
    return (
        frequencies.where(frequency >= MIN_FREQUENCY)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(frequency >= MIN_RELATIVE_FREQUENCY * F.col("highest"))
        .select("lang", F.explode(F.array(*slots)).alias("slot"))
        .groupBy("lang", F.bitmap_bucket_number("slot"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")))
    )


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hashes of all n-grams up to ``MAX_NGRAM_ORDER``, grouped by the chunk they start in."""
    for start in range(0, len(text), _CHUNK_CHARS):
        chunk = text[start : start + _CHUNK_CHARS + MAX_NGRAM_ORDER - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes_by_order = [code_points * _ROLLING_HASH_MULTIPLIER]
        for shift in range(1, MAX_NGRAM_ORDER):
            hashes_by_order.append(
                (hashes_by_order[-1][:-1] ^ code_points[shift:])
                * _ROLLING_HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:_CHUNK_CHARS] for hashes in hashes_by_order])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts, flushing once ``_MAX_BUFFERED_NGRAMS`` hashes are buffered."""
    buffers, num_buffered = defaultdict(list), 0

    def flush() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, hashes = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(hashes), return_counts=True)
            columns = [
                pa.repeat(language, len(ngrams)),
                ngrams.astype(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "gram", "n"])

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["letters"]):
            for hashes in _hash_ngrams(text.as_py() or ""):
                buffers[language].append(hashes)
                num_buffered += len(hashes)
                if num_buffered >= _MAX_BUFFERED_NGRAMS:
                    num_buffered = 0
                    yield from flush()
    yield from flush()


def _detect_language(filters: LanguageFilters, text: str | None) -> tuple[str, float]:
    if not text or not filters.languages:
        return UNDETERMINED, 0.0
    mask_counts = np.zeros((len(filters.masks), 256), np.int64)
    num_ngrams = 0
    for hashes in _hash_ngrams(text):
        num_ngrams += len(hashes)
        slots = [
            hashes * np.uint32(probe) >> 32 - filters.slot_bits
            for probe in _PROBE_MULTIPLIERS
        ]
        for counts, masks in zip(mask_counts, filters.masks):
            hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
            counts += np.bincount(hit_masks, minlength=256)

    hits = (mask_counts @ _BITS_OF_BYTE).ravel()[: len(filters.languages)]
    false_positive_rates = filters.false_positive_rates
    scores = (hits / num_ngrams - false_positive_rates) / np.maximum(
        1 - false_positive_rates, 1e-9
    )
    best_index = scores.argmax()
    return filters.languages[best_index], min(max(scores[best_index], 0.0), 1.0)
