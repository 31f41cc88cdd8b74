"""Text quality scoring with a weighted k-NN classifier in latent semantic space.

Texts are converted to TF-IDF vectors over hashed terms and reduced with truncated SVD. The labelled
set is small enough to broadcast, so an exact search compares every text with every example, block
by block, in a single scan without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardbook.llm.arrays import to_list_array, from_list_array, mix, list_parent_indices
from yardbook.llm.samples import sample_overall
from yardbook.llm.texts import NOT_SPACE, WordTokeniser, TokenisedTexts, map_texts

_WORD_TERMS = 768
_SHAPE_TERMS = 254
_ECHO_LENGTHS = (2, 4)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + len(_ECHO_LENGTHS)
_TEXTS_PER_BLOCK = 256
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)


@dataclass(frozen=True)
class Voters:
    """A projection from terms to latent space, with the examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _hash_word_shapes(words: TokenisedTexts) -> np.ndarray:
    """Hash the set of ASCII character classes in each word, indexed by word code."""
    class_masks = np.zeros(129, np.uint64)
    for bit, characters in enumerate(_CHARACTER_CLASSES):
        class_masks[list(characters.encode())] = 1 << bit
    return mix(
        np.bitwise_or.reduceat(
            class_masks.take(words.letters, mode="clip"), words.spellings[:-1]
        )
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int, num_texts: int
) -> np.ndarray:
    """Count the word n-grams in each text that repeat an earlier n-gram in the same text."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        ngram_hashes = mix(ngram_hashes + hashes[offset : offset + num_ngrams])
    keys = text_indices[:num_ngrams] << 44 | (ngram_hashes >> 20).view(np.int64)
    keys = np.sort(keys[text_indices[:num_ngrams] == text_indices[n - 1 :]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 44, minlength=num_texts)


def term_frequencies(words: TokenisedTexts) -> np.ndarray:
    """Return square-root-scaled counts of words, word shapes and repeated n-grams for each text."""
    num_texts = len(words.bounds) - 1
    text_indices = list_parent_indices(words.bounds)
    hashes = words.hashes()[0]

    def count_terms(hashes_by_code: np.ndarray, num_terms: int) -> np.ndarray:
        flat_indices = (
            text_indices * num_terms
            + (hashes_by_code % num_terms).view(np.int64)[words.codes]
        )
        return np.bincount(flat_indices, minlength=num_texts * num_terms).reshape(
            num_texts, num_terms
        )

    repeat_counts = [
        _count_repeated_ngrams(hashes[words.codes], text_indices, n, num_texts)
        for n in _ECHO_LENGTHS
    ]
    columns = [
        count_terms(hashes, _WORD_TERMS),
        count_terms(_hash_word_shapes(words), _SHAPE_TERMS),
        *repeat_counts,
    ]
    return np.sqrt(np.column_stack(columns), dtype=np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _split_into_blocks(texts: list[str]) -> list[list[str]]:
    return [
        texts[i : i + _TEXTS_PER_BLOCK] for i in range(0, len(texts), _TEXTS_PER_BLOCK)
    ]


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the leading right singular vectors by subspace iteration (Halko et al., 2011)."""
    gram = matrix.T @ matrix
    basis = np.random.default_rng(0).normal(size=(len(gram), 2 * dimensions))
    for _ in range(4):
        basis = np.linalg.qr(gram @ basis).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram @ basis)
    return (basis @ eigenvectors[:, eigenvalues > 1e-9])[:, -dimensions:]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    dimensions: int = 32,
) -> Voters:
    """Fit the latent space on at most ``max_documents`` of the (``doc_id``, ``label``) rows.

    Labels are 1 for good and 0 for bad. Null or invalid labels, labels without a matching document
    and blank texts are skipped. Examples are deduplicated by text and label. Executors reduce each
    text to a 4 KB vector, so driver memory use doesn't depend on text length.
    """
    tokenise = WordTokeniser(NOT_SPACE)

    def vectorise(texts: list[str]) -> list[pa.ListArray]:
        rows = np.vstack(
            [term_frequencies(tokenise(block)) for block in _split_into_blocks(texts)]
        )
        return [to_list_array(rows.ravel(), np.arange(len(rows) + 1) * _NUM_TERMS)]

    valid_labels = labels.select("doc_id", labels["label"].cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = sample_overall(documents, valid_labels, max_documents).filter(
        F.col("text").rlike(r"\S")
    )
    examples = sample.select(
        "label",
        F.xxhash64("text", "label").alias("identity"),
        map_texts(F.col("text"), vectorise, "terms array<float>")["terms"].alias(
            "terms"
        ),
    ).toArrow()
    unique_indices = np.unique(examples["identity"].to_numpy(), return_index=True)[1]
    tf = from_list_array(examples["terms"])[0].reshape(-1, _NUM_TERMS)[unique_indices]

    idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
    projection = idf[:, None] * _top_singular_vectors(
        _normalise_rows(tf * idf), dimensions
    )
    return Voters(
        projection,
        _normalise_rows(tf @ projection),
        examples["label"].to_numpy()[unique_indices],
    )


def quality(
    text: Column, quality_model: Voters, k: int = 15, sharpness: float = 16
) -> Column:
    """Score the full text from 0 to 1 by the weighted mean label of its ``k`` nearest neighbours.

    Each neighbour is weighted by its cosine similarity raised to the power ``sharpness``, and all
    ties at rank ``k`` are included. Null or blank text scores 0. A text with no similar examples
    gets the overall fraction of positive labels, or 0.5 if the model has no examples. Identical
    texts get the same score.
    """
    tokenise = WordTokeniser(NOT_SPACE)
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(quality_model))

    def score_block(texts: list[str]) -> np.ndarray:
        model = Voters(**broadcast_model.value)
        tf = term_frequencies(tokenise(texts))
        scores = np.full(len(texts), model.labels.mean() if len(model.labels) else 0.5)
        if len(model.labels):
            similarities = _normalise_rows(tf @ model.projection) @ model.vectors.T
            kth = max(len(model.labels) - k, 0)
            threshold = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth, None] - 1e-12, 1e-9
            )
            rows, neighbours = np.nonzero(similarities >= threshold)
            weights = similarities[rows, neighbours] ** sharpness
            total_weight = np.bincount(rows, weights, len(texts))
            positive_weight = np.bincount(
                rows, weights * model.labels[neighbours], len(texts)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return scores.round(9) * tf.any(axis=1)

    def score_texts(texts: list[str]) -> list[np.ndarray]:
        return [
            np.concatenate([score_block(block) for block in _split_into_blocks(texts)])
        ]

    return map_texts(text, score_texts, "score double")["score"]
