"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
stored side by side, one bit per language in each slot, so that the AND of an n-gram's slots is the
bitmask of all languages that contain it. A text is assigned the language that contains the most of
its n-grams, after correcting for expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.arrays import lengths_to_offsets, mix, list_parent_indices, list_sums
from yardbook.llm.samples import sample_per_label
from yardbook.llm.texts import (
    LETTERS,
    WordTokeniser,
    TokenisedTexts,
    iter_chunks,
    lower_all,
    map_texts,
)
from yardbook.storage import drop_materialized, materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASHES, _HASH_BITS = 3, 21
_NOISE_FRACTION = 0.05


@dataclass(frozen=True)
class LanguageFilters:
    """Sorted languages and their filters: bit ``i % 8`` of ``slices[i // 8]`` is language ``i``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram hash, a bitmask of the languages that may contain it."""
        slots = _hash_slots(ngrams, self.slices.shape[1])
        mask, *other_masks = (self.slices.take(indices, axis=1) for indices in slots)
        for other_mask in other_masks:
            mask &= other_mask
        return mask

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        fill_ratios = [
            _language_bit(self.slices, lang_idx).mean()
            for lang_idx in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** _HASHES


def _language_bit(masks: np.ndarray, lang_idx: int) -> np.ndarray:
    return masks[lang_idx // 8] >> lang_idx % 8 & 1


def _hash_slots(ngrams: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    return (
        ngrams >> _HASH_BITS * hash_idx & num_slots - 1 for hash_idx in range(_HASHES)
    )


def _hash_ngrams(words: TokenisedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the character n-grams of each distinct word, padded with a space on either side.

    Returns the hashes (one row per n-gram length, one column per start position), a mask of the
    valid n-grams, and the column offsets of each word.
    """
    offsets = lengths_to_offsets(np.diff(words.spellings) + 2)
    width = offsets[-1]
    padded = np.full(width + _MAX_NGRAM_LENGTH, ord(" "), np.uint64)
    padded[
        np.arange(len(words.letters)) + 2 * list_parent_indices(words.spellings) + 1
    ] = words.letters
    hashes = np.zeros((_MAX_NGRAM_LENGTH + 1, width), np.uint64)
    for length in range(_MAX_NGRAM_LENGTH):
        hashes[length + 1] = mix(hashes[length] + padded[length : length + width])
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(width)
    is_valid = remaining_chars > np.arange(_MAX_NGRAM_LENGTH)[:, None]
    is_valid[0] = padded[:width] != ord(" ")
    return hashes[1:].view(np.int64), is_valid, offsets


def _count_ngrams(sample: DataFrame) -> DataFrame:
    tokenise = WordTokeniser(LETTERS, lower_all)

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    words = tokenise(texts)
                    hashes, is_valid, offsets = _hash_ngrams(words)
                    weights = (
                        np.bincount(words.codes)[list_parent_indices(offsets)]
                        * is_valid
                    )[is_valid]
                    encoded = pa.array(hashes[is_valid]).dictionary_encode()
                    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(
                        np.int64
                    )
                    labels = pa.repeat(label, len(counts))
                    yield pa.record_batch(
                        {"label": labels, "gram": encoded.dictionary, "n": counts}
                    )

    partial_counts = sample.select("label", "text").mapInArrow(
        count_in_partition, "label string, gram long, n long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def fit_filters(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    min_frequency: float = 1e-5,
    slot_bits: int = 19,
) -> LanguageFilters:
    """Fit Bloom filters on (``doc_id``, ``label``) rows, at most ``max_documents`` per language.

    An n-gram of one to four letters is added to a language's filter if its relative frequency is
    at least ``min_frequency``, so a filter of ``2 ** slot_bits`` slots holds at most
    ``1 / min_frequency`` n-grams. N-grams over twenty times as frequent in another language are
    dropped as noise from quotations or wrong labels. Null labels and texts without letters are
    ignored.
    """
    if not 3 <= slot_bits <= _HASH_BITS:
        raise ValueError(f"slot_bits must be from 3 to {_HASH_BITS}.")
    counts = materialize(
        _count_ngrams(sample_per_label(documents, labels, max_documents))
    )
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    frequent_ngrams = (
        counts.join(F.broadcast(totals), "label")
        .withColumn("share", F.col("n") / F.col("total"))
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(
            F.col("share")
            >= F.greatest(F.lit(min_frequency), F.col("highest") * _NOISE_FRACTION)
        )
    )
    profiles = (
        frequent_ngrams.groupBy("label")
        .agg(F.collect_list("gram").alias("grams"))
        .toArrow()
    )
    drop_materialized(counts)

    profiles = profiles.sort_by("label")
    slices = np.zeros(((len(profiles) + 7) // 8, 1 << slot_bits), np.uint8)
    for lang_idx, ngrams in enumerate(profiles["grams"]):
        for slots in _hash_slots(ngrams.values.to_numpy(), 1 << slot_bits):
            slices[lang_idx // 8, slots] |= 1 << lang_idx % 8
    return LanguageFilters(tuple(profiles["label"].to_pylist()), slices)


def detect_language(text: Column, filters: LanguageFilters) -> Column:
    """Detect the language of the whole text, returning a struct of ``lang`` and ``score``.

    The score is the fraction of the text's n-grams found in that language. A low score indicates
    gibberish, mixed languages or a language not seen in training. Ties go to the first language in
    sort order. A text that is null or has no letters gets ``und`` with score 0, as does every text
    if ``filters`` has no languages. Identical texts get identical results.
    """
    tokenise = WordTokeniser(LETTERS, lower_all)
    letter_pattern = regex.compile(r"\p{L}")
    labels = np.array([*filters.languages, UNDETERMINED], object)
    false_positive_rates = filters.false_positive_rates()

    def detect_batch(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = tokenise(texts)
        hashes, is_valid, offsets = _hash_ngrams(words)
        masks = filters.masks(hashes) * is_valid

        def popcount(bits: np.ndarray) -> np.ndarray:
            counts_by_word = list_sums(bits.sum(axis=0, dtype=np.uint8), offsets)
            return list_sums(counts_by_word[words.codes], words.bounds)

        ngram_counts = np.maximum(popcount(is_valid), 1)
        scores = np.zeros((len(labels), len(texts)))
        for lang_idx, rate in enumerate(false_positive_rates):
            scores[lang_idx] = (
                popcount(_language_bit(masks, lang_idx)) / ngram_counts - rate
            ) / max(1 - rate, 1e-9)
        has_letters = np.array(
            [letter_pattern.search(text) is not None for text in texts]
        )
        scores = scores.clip(0, 1) * has_letters
        return labels[np.where(has_letters, scores.argmax(axis=0), -1)], scores.max(
            axis=0
        )

    return map_texts(text, detect_batch, "lang string, score double")
