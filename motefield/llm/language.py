"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-gram profile. The filters share their hash functions and are interleaved,
with one bit per language in every slot, so ANDing an n-gram's slots gives a bitmask of the languages that contain
it. The predicted language is the one with the most hits after correcting for expected false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motefield.llm.arrays import each_value
from motefield.llm.frames import stored, to_utf8, with_struct_fields
from motefield.llm.letters import GAP, LetterChunk, letter_chunks
from motefield.shipping import runs_on_executors

UNDETERMINED = "und"

_MAX_TABLE_BYTES = 1 << 28
_MAX_LANGUAGES = 1 << 16
_MIN_SLOT_BITS = 20
_SLOTS_PER_GRAM = 16
_GRAMS_PER_BATCH = 1 << 22
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Odd multipliers, one per Bloom filter hash function.
_PROBE_MULTIPLIERS = np.array([0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@runs_on_executors
@dataclass(frozen=True)
class FilterShape:
    """Settings for Bloom filters with ``2 ** slot_bits`` slots over n-grams of the given ``orders``.

    N-grams are extracted within words, including the word boundaries. A language's profile contains all of its n-grams,
    however rare, except those over ``dominance`` times more frequent in another language. This prevents quoted foreign
    words from counting towards the quoting language. If ``slot_bits`` is unset, fitting derives it from the profile sizes.
    """

    orders: tuple[int, ...] = (2, 4)
    slot_bits: int | None = None
    dominance: float = 4.0

    def __post_init__(self):
        if (
            not self.orders
            or min(self.orders) < 1
            or not (self.slot_bits is None or 3 <= self.slot_bits <= 28)
        ):
            raise ValueError(
                "need n-gram orders of at least 1, and from 3 to 28 slot bits"
            )

    def grams(self, chunk: LetterChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the n-gram hash at every start position and a mask of the n-grams within a word."""
        size = len(chunk.codes)
        codes = np.pad(chunk.codes, (0, max(self.orders)))
        is_letter = codes != GAP
        hashes = np.ones(size, np.uint32)
        for order in range(1, max(self.orders) + 1):
            hashes = (
                hashes ^ codes[order - 1 : order - 1 + size]
            ) * _ROLLING_HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if order in self.orders:
                masks = [is_letter[offset : offset + size] for offset in range(order)]
                yield hashes, (
                    np.logical_and.reduce(masks[1:-1])
                    if order > 2
                    else masks[0] | masks[-1]
                )

    def slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Return the slot indices of the n-grams, one array per hash function."""
        return (
            hashes * multiplier >> 32 - self.slot_bits
            for multiplier in _PROBE_MULTIPLIERS
        )


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters. Row ``i`` of ``masks`` has one byte per slot, for languages ``8 * i`` to ``8 * i + 7``.

    ``languages`` is sorted by descending amount of training text, which is also the tie-break order.
    """

    shape: FilterShape
    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: Iterable[bytes], num_texts: int) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that appear in each language's profile."""
        hits = np.zeros((num_texts, len(self.languages)))
        ngram_counts = np.zeros(num_texts)
        for chunk in letter_chunks(texts):
            starts = chunk.offsets[:-1]
            for hashes, in_word in self.shape.grams(chunk):
                matches = np.bitwise_and.reduce(
                    [
                        self.masks.take(slots, axis=1)
                        for slots in self.shape.slots(hashes)
                    ]
                )
                np.add.at(
                    ngram_counts,
                    chunk.rows,
                    np.add.reduceat(in_word, starts, dtype=np.uint32),
                )
                for lang_index in range(len(self.languages)):
                    bits = matches[lang_index // 8] >> lang_index % 8 & in_word.view(
                        np.uint8
                    )
                    np.add.at(
                        hits[:, lang_index],
                        chunk.rows,
                        np.add.reduceat(bits, starts, dtype=np.uint32),
                    )
        hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        return (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)


def fit_language_filters(
    docs: DataFrame,
    config: FilterShape = FilterShape(),
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageFilters:
    """Fit one Bloom filter per language from the n-gram counts of all labelled rows that contain letters.

    The total filter size is capped at 256 MiB, enough for 2,048 languages by default. Filters that reach the cap
    still include all n-grams, at a higher false positive rate.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (counts for batch in batches for counts in _count_ngrams(batch, config))

    examples = docs.select(
        F.col(lang_column).cast("string").alias("lang"),
        to_utf8(text_column).alias("data"),
    ).dropna(subset="lang")
    partial_counts = examples.mapInArrow(
        count_partition, "lang string, gram int, count long"
    )
    counts = stored(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        "language-grams",
    )
    totals = stored(
        counts.groupBy("lang").agg(F.sum("count").alias("total")), "languages"
    )
    min_slot_bits = config.slot_bits or _MIN_SLOT_BITS
    max_languages = min(8 * (_MAX_TABLE_BYTES >> min_slot_bits), _MAX_LANGUAGES)
    languages = tuple(
        row["lang"]
        for row in totals.orderBy(F.desc("total"), "lang").take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"too many languages for filters of {min_slot_bits} slot bits")

    frequency = F.col("share")
    profiles = stored(
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("count") / F.col("total"))
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency * config.dominance >= F.col("highest"))
        .select("lang", "gram"),
        "typical-grams",
    )
    mask_rows = -(-len(languages) // 8)
    if config.slot_bits is None:
        config = replace(config, slot_bits=_choose_slot_bits(profiles, mask_rows))
    masks = np.zeros((mask_rows, 1 << config.slot_bits), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed_bits in _build_filter_bits(profiles, config).collect():
        index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        masks[index // 8] |= bits << index % 8
        fp_rates[index] = bits.mean() ** len(_PROBE_MULTIPLIERS)
    return LanguageFilters(config, languages, masks, fp_rates)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram coverage, from 0 to 1, as ``score``.

    Each text is classified as a whole. The result is undetermined with score 0 if the text is null or has no letters,
    or if no languages were fitted.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not filters.languages:
        return with_struct_fields(docs, undetermined)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        coverage = filters.coverage(each_value(texts), len(texts))
        predictions = [
            pa.array(filters.languages).take(coverage.argmax(axis=1)),
            coverage.max(axis=1).clip(0, 1),
        ]
        return pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return with_struct_fields(
        docs,
        F.when(
            F.col(text_column).rlike(r"\p{L}"), predict(to_utf8(text_column))
        ).otherwise(undetermined),
    )


def _choose_slot_bits(profiles: DataFrame, mask_rows: int) -> int:
    """Size the filters so the largest profile has a false positive rate of at most 0.5%, subject to the memory cap."""
    max_ngrams = profiles.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    required_bits = max((max_ngrams * _SLOTS_PER_GRAM - 1).bit_length(), _MIN_SLOT_BITS)
    return min(required_bits, (_MAX_TABLE_BYTES // max(mask_rows, 1)).bit_length() - 1)


def _build_filter_bits(profiles: DataFrame, config: FilterShape) -> DataFrame:
    """Build each language's Bloom filter as packed ``bits``.

    Slots are pre-aggregated into 64-bit words so that no task has to hold all of a language's n-grams.
    """

    def map_to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in config.slots(batch["gram"].to_numpy().view(np.uint32)):
                word_index, bit_offset = np.divmod(slots.astype(np.int64), 64)
                yield pa.record_batch(
                    {
                        "lang": batch["lang"],
                        "word": word_index,
                        "bits": 1 << 63 - bit_offset,
                    }
                )

    def build_bitmap(group: pa.Table) -> pa.Table:
        num_bytes = 1 << config.slot_bits - 3
        words = np.zeros(-(-num_bytes // 8), ">i8")
        words[group["word"].to_numpy()] = group["bits"].to_numpy()
        return pa.table(
            {"lang": group["lang"][:1], "bits": [words.tobytes()[:num_bytes]]}
        )

    return (
        profiles.mapInArrow(map_to_bits, "lang string, word long, bits long")
        .groupBy("lang", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("lang")
        .applyInArrow(build_bitmap, "lang string, bits binary")
    )


def _count_ngrams(
    batch: pa.RecordBatch, config: FilterShape
) -> Iterator[pa.RecordBatch]:
    for language in batch["lang"].unique():
        texts = each_value(batch["data"].filter(pc.equal(batch["lang"], language)))
        occurrences = (
            hashes[in_word]
            for chunk in letter_chunks(texts)
            for hashes, in_word in config.grams(chunk)
        )
        for hash_batch in _rebatch_arrays(occurrences):
            ngrams, counts = np.unique(hash_batch, return_counts=True)
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams.view(np.int32),
                "count": counts,
            }
            yield pa.record_batch(columns)


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _GRAMS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
