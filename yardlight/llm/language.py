"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are stored with one bit per
language in each slot, so a few probes return every language that contains an n-gram.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc

from yardlight.errors import ConfigError
from yardlight.llm.arrays import iter_texts, iter_text_slices
from yardlight.llm.frames import unnest_input_columns, nest_input_columns
from yardlight.session import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 512

# Arbitrary odd multipliers: one to hash n-grams, and one for each Bloom filter probe.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
PROBE_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

# Process text in slices of this size so the working arrays fit in the CPU cache.
SLICE_BYTES = 2**17


def hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the 32-bit hashes and source text indices of the n-grams containing a letter.

    Letters are lowercased. All non-letters, including the padding around each text, map to the same blank value.
    """
    padding = " " * (max(orders) - 1)
    padded = [padding + text.lower() + padding for text in iter_texts(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    letters = (alphabet * np.char.isalpha(alphabet.view("<U1"))).take(code_points)
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [*map(len, padded)]
    )
    hashes = letters
    for order in range(1, max(orders) + 1):
        if order in orders:
            has_letter = hashes != 0
            yield hashes[has_letter] + np.uint32(order << 24), text_indices[
                : len(hashes)
            ][has_letter]
        hashes = hashes[:-1] * NGRAM_HASH_MULTIPLIER + letters[order:]


def _iter_probe_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    mixed = ngrams ^ (ngrams >> np.uint32(15))
    return (
        mixed * multiplier >> np.uint32(32 - slot_bits)
        for multiplier in PROBE_MULTIPLIERS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most common first. ``masks[i, slot]`` has the bits of languages 8i to 8i + 7."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slot_bits: int
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit rate per language, corrected for false positives, and its n-gram count."""
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for ngrams, text_indices in hash_ngrams(texts, self.orders):
            totals += np.diff(
                np.searchsorted(text_indices, np.arange(len(texts) + 1, dtype=np.int32))
            )
            probes = list(_iter_probe_slots(ngrams, self.slot_bits))
            for group_index, slots in enumerate(self.masks):
                language_bits = np.bitwise_and.reduce(
                    [slots.take(probe) for probe in probes]
                )
                histogram = np.bincount(
                    text_indices * 256 + language_bits, minlength=256 * len(texts)
                )
                hits[:, group_index] += histogram.reshape(-1, 256) @ byte_to_bits
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return (
            np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1),
            totals,
        )


def count_ngrams(docs_df: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count occurrences of each ``gram`` per ``lang``, pre-aggregating within each batch before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunks = (
                    ngrams
                    for text_slice in iter_text_slices(texts)
                    for ngrams, _ in hash_ngrams(texts[text_slice], orders)
                )
                ngrams, counts = zip(
                    *(np.unique(ngrams, return_counts=True) for ngrams in chunks),
                    strict=True,
                )
                ngrams, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
                counts = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": ngrams.view(np.int32),
                        "uses": counts,
                    }
                )

    labeled_df = docs_df.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    partial_counts_df = labeled_df.mapInArrow(
        count_per_batch, "lang string, gram int, uses long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


def fit_language_filters(
    docs_df: DataFrame,
    orders: Sequence[int] = (2, 4),
    min_rate: float = 1e-6,
    min_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit the Bloom filters on all rows with a ``lang`` and a ``text`` containing letters, including duplicate rows.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_rate`` and at least
    ``min_ratio`` times that in any other language. This keeps quotations and mislabeled rows from saturating the
    filters as the corpus grows, and caps each language at ``1 / min_rate`` n-grams. The driver collects
    ``2 ** slot_bits`` bits per language.
    """
    counts_df = materialize(count_ngrams(docs_df, orders))
    totals_df = materialize(counts_df.groupBy("lang").agg(F.sum("uses").alias("total")))
    languages = tuple(
        row.lang
        for row in totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ConfigError(f"the labels name more than {MAX_LANGUAGES} languages")

    def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
        slots = np.zeros(2**slot_bits, bool)
        for probe in _iter_probe_slots(
            ngrams["gram"].to_numpy().view(np.uint32), slot_bits
        ):
            slots[probe] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "slots": [np.packbits(slots).tobytes()]}
        )

    rate = col("uses") / col("total")
    ngrams_df = (
        counts_df.join(broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .withColumn("ratio", rate / F.max(rate).over(Window.partitionBy("gram")))
        .filter(col("ratio") >= min_ratio)
        .select("lang", "gram")
    )
    masks = np.zeros((math.ceil(len(languages) / 8), 2**slot_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for lang, packed in (
        ngrams_df.groupBy("lang")
        .applyInArrow(build_bloom_filter, "lang string, slots binary")
        .collect()
    ):
        slots, index = np.unpackbits(np.frombuffer(packed, np.uint8)), languages.index(
            lang
        )
        masks[index // 8] |= slots << index % 8
        fp_rates[index] = slots.mean() ** len(PROBE_MULTIPLIERS)
    return LanguageFilters(languages, tuple(orders), slot_bits, masks, fp_rates)


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language with the highest n-gram coverage of ``text``, and that coverage as ``score``.

    Ties go to the more common language. The result is ``und`` with score 0 if the text is null or has no letters, or
    if the filters contain no languages. Every row is scored without a shuffle. Other columns pass through unchanged,
    unless an output column of the same name replaces them.
    """

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        for text_slice in (
            iter_text_slices(texts, SLICE_BYTES) if filters.languages else ()
        ):
            coverage, totals = filters.coverage(texts[text_slice])
            predictions[text_slice], scores[text_slice] = np.where(
                totals > 0, coverage.argmax(axis=1) + 1, 0
            ), coverage.max(axis=1)
        labels = pa.array([UNDETERMINED_LANGUAGE, *filters.languages]).take(predictions)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return unnest_input_columns(
        nest_input_columns(docs_df, predict_language("text").alias("found")).select(
            "row", "found.*"
        ),
        "lang_pred",
        "score",
    )
