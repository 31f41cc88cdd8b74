"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

``fit_tagger`` trains on texts annotated with toxic spans. If only document-level labels are
available, ``annotate_spans`` derives the annotations first. ``toxicity`` then tags any number of
texts in a single scan, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from yardbook.llm import crf
from yardbook.llm.arrays import (
    group_by_parent,
    mix,
    list_parent_indices,
    list_positions,
    list_sums,
)
from yardbook.llm.samples import collect_texts, sample_per_label
from yardbook.llm.texts import (
    LETTERS,
    WordTokeniser,
    TokenisedTexts,
    iter_chunks,
    lower_all,
    map_texts,
)
from yardbook.storage import drop_materialized, materialize

AnnotatedText = tuple[str, Sequence[tuple[int, int]]]

_NUM_FEATURES = 1 << 20
_STEM_LENGTHS = (4, 5, 6)
_CUE_RATIO = 100
_EXPECTED_CUES = 30
_NUM_TOP_MARGINALS = 3
_DEFAULT_CALIBRATION = (-4.0, 6.0, 3.0, 3.0)


@dataclass(frozen=True)
class Tagger:
    """CRF parameters for tagging toxic words.

    ``weights`` holds the hashed word feature weights, ``bias`` applies to every toxic word, and
    ``bond`` is the toxic-to-toxic transition weight. ``calibration`` holds the logistic regression
    coefficients for the document score: an intercept, then one weight per top marginal.
    """

    weights: np.ndarray
    bias: float
    bond: float
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION


class _Chain:
    """Texts concatenated into one CRF chain, with word, stem and adjacent-word features."""

    def __init__(self, words: TokenisedTexts) -> None:
        hashes = words.hashes(_STEM_LENGTHS)
        context_hashes = mix(hashes[0] + np.array([[1], [2]], np.uint64))
        self.slots = (np.vstack([context_hashes, hashes]) % _NUM_FEATURES).astype(
            np.int64
        )
        self.codes = words.codes
        self.bounds = words.bounds
        self.follows = list_positions(words.bounds) > 0

    def marginals(self, tagger: Tagger) -> tuple[np.ndarray, np.ndarray]:
        prev_weights, next_weights, *word_weights = tagger.weights[self.slots].astype(
            np.float64
        )
        emissions = (sum(word_weights) + tagger.bias)[self.codes]
        emissions[1:] += prev_weights[self.codes[:-1]] * self.follows[1:]
        emissions[:-1] += next_weights[self.codes[1:]] * self.follows[1:]
        return crf.marginals(emissions, tagger.bond * self.follows)

    def gradient(
        self, tagger: Tagger, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature indices and their log-likelihood gradients.

        The last two entries are for the bias and the transition weight.
        """
        unary, pairwise = self.marginals(tagger)
        error = tags - unary
        vocab_size = self.slots.shape[1]
        same_text = self.follows[1:]
        code_grads = [
            np.bincount(self.codes[:-1], error[1:] * same_text, vocab_size),
            np.bincount(self.codes[1:], error[:-1] * same_text, vocab_size),
            *[np.bincount(self.codes, error, vocab_size)] * (len(self.slots) - 2),
        ]
        feature_ids, inverse = np.unique(self.slots.ravel(), return_inverse=True)
        transition_grad = ((tags[1:] * tags[:-1] - pairwise[1:]) * same_text).sum()
        grads = np.append(
            np.bincount(inverse, np.concatenate(code_grads)),
            [error.sum(), transition_grad],
        )
        return np.append(feature_ids, [_NUM_FEATURES, _NUM_FEATURES + 1]), grads


def _spans_to_tags(
    words: TokenisedTexts, examples: Sequence[AnnotatedText]
) -> np.ndarray:
    tags = np.zeros(len(words.codes), np.int8)
    ends = words.ends(np.arange(len(tags)))
    for (_, spans), first, last in zip(examples, words.bounds, words.bounds[1:]):
        for begin, end in spans:
            offset = np.searchsorted(ends[first:last], begin, "right")
            tags[
                first + offset : first + np.searchsorted(words.starts[first:last], end)
            ] = 1
    return tags


def _calibration_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one row per text: 1, then the square roots of its top marginals in descending order."""
    rows = np.zeros((len(bounds) - 1, 1 + _NUM_TOP_MARGINALS))
    rows[:, 0] = 1
    for row, probs in zip(rows, np.split(marginals, bounds[1:-1])):
        if len(probs) > _NUM_TOP_MARGINALS:
            probs = np.partition(probs, -_NUM_TOP_MARGINALS)[-_NUM_TOP_MARGINALS:]
        row[1 : 1 + len(probs)] = np.sort(probs)[::-1]
    return np.sqrt(rows)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, L2-regularised towards the defaults."""
    weights = np.zeros(len(_DEFAULT_CALIBRATION))
    l2_penalty = 0.1
    for _ in range(40):
        probs = _logistic(features @ weights)
        gradient = features.T @ (targets - probs) - l2_penalty * (
            weights - _DEFAULT_CALIBRATION
        )
        hessian = features.T * probs * (1 - probs) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(hessian, gradient) / 2
    return tuple(weights.tolist())


def _maximise_likelihood(
    chains: list[tuple[_Chain, np.ndarray]], epochs: int
) -> Tagger:
    """Train with AdaGrad, one step per chain, starting with a strong bias towards non-toxic."""
    params = np.zeros(_NUM_FEATURES + 2)
    sum_sq_grads = np.ones(_NUM_FEATURES + 2)
    params[_NUM_FEATURES] = -6.0
    for chain, tags in chains * epochs:
        feature_ids, grads = chain.gradient(
            Tagger(params, *params[_NUM_FEATURES:]), tags
        )
        sum_sq_grads[feature_ids] += grads**2
        params[feature_ids] += grads / np.sqrt(sum_sq_grads[feature_ids])
    return Tagger(
        params[:_NUM_FEATURES].astype(np.float32), *params[_NUM_FEATURES:].tolist()
    )


def fit_tagger(
    examples: Sequence[AnnotatedText], epochs: int = 4, num_batches: int = 32
) -> Tagger:
    """Fit a tagger on (text, spans) examples. They are held in memory, so pass a sample.

    A span is a (begin, end) pair of character offsets, and any word that overlaps one is toxic.
    The document score is calibrated on two-fold out-of-fold predictions to separate texts with
    spans from those without. If no word is annotated, the tagger flags nothing as toxic.
    """
    tokeniser = WordTokeniser(LETTERS, lower_all)
    chains = []
    for batch in (
        examples[i::num_batches] for i in range(min(num_batches, len(examples)))
    ):
        words = tokeniser([text for text, _ in batch])
        chains.append((_Chain(words), _spans_to_tags(words, batch)))

    features = [np.zeros((0, 1 + _NUM_TOP_MARGINALS))]
    targets = [np.zeros(0)]
    for held_out, train in (chains[::2], chains[1::2]), (chains[1::2], chains[::2]):
        fold_tagger = _maximise_likelihood(train, epochs)
        features += [
            _calibration_features(chain.marginals(fold_tagger)[0], chain.bounds)
            for chain, _ in held_out
        ]
        targets += [list_sums(tags, chain.bounds) > 0 for chain, tags in held_out]
    calibration = _calibrate(np.vstack(features), np.concatenate(targets))
    return replace(_maximise_likelihood(chains, epochs), calibration=calibration)


def _count_cue_contexts(
    words: TokenisedTexts, cue_ids: np.ndarray, num_cues: int
) -> np.ndarray:
    """Count each cue's distinct contexts, capped at ``2 * n - 1`` for a cue in ``n`` texts.

    Duplicates and near-duplicates repeat a word with the same neighbours, so they add no contexts.
    """

    def count_distinct(context: np.ndarray) -> np.ndarray:
        pairs = np.sort(cue_ids[:, words.codes] << 32 | context, axis=None)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=num_cues
        )

    n_left, n_right = (count_distinct(np.roll(words.codes, shift)) for shift in (1, -1))
    return np.minimum.reduce(
        [n_left, n_right, 2 * count_distinct(list_parent_indices(words.bounds)) - 1]
    )


def _count_cue_occurrences(
    texts: DataFrame, cues: np.ndarray, tokeniser: WordTokeniser
) -> tuple[np.ndarray, int]:
    """Return each cue's count in ``texts`` and the total word count. ``cues`` must be sorted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(cues) + 1, np.int64)
        for batch in batches:
            for words in map(tokeniser, iter_chunks(batch["text"])):
                hashes = words.hashes(_STEM_LENGTHS)
                cue_ids = np.searchsorted(cues, hashes) % len(cues)
                np.add.at(
                    counts,
                    cue_ids,
                    (cues[cue_ids] == hashes) * np.bincount(words.codes),
                )
                counts[-1] += len(words.codes)
        yield pa.record_batch({"cue": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts_df = (
        texts.select("text")
        .mapInArrow(count_partition, "cue long, n long")
        .groupBy("cue")
        .sum("n")
    )
    totals = np.zeros(len(cues) + 1, np.int64)
    for cue_id, total in counts_df.collect():
        totals[cue_id] = total
    return totals[:-1], int(totals[-1])


def _flag_toxic_words(
    words: TokenisedTexts, clean_df: DataFrame, tokeniser: WordTokeniser
) -> np.ndarray:
    """Flag each word code in the toxic texts whose word or stem is far rarer in clean texts.

    A likelihood ratio test compares two hypotheses for each cue: it is equally frequent in both
    classes, or ``_CUE_RATIO`` times more frequent in toxic texts. The prior assumes that only
    ``_EXPECTED_CUES`` cues satisfy the latter.
    """
    hashes = words.hashes(_STEM_LENGTHS)
    cues, cue_ids = np.unique(hashes, return_inverse=True)
    cue_ids = cue_ids.reshape(hashes.shape)
    toxic_counts = _count_cue_contexts(words, cue_ids, len(cues))
    is_repeated = toxic_counts > 1
    is_toxic = np.zeros(len(cues), bool)
    if is_repeated.any():
        clean_counts, num_clean_words = _count_cue_occurrences(
            clean_df, cues[is_repeated], tokeniser
        )
        toxic_share = len(words.codes) / (len(words.codes) + num_clean_words)
        log_ratio = toxic_counts[is_repeated] * log(_CUE_RATIO)
        log_ratio -= (toxic_counts[is_repeated] + clean_counts) * log(
            _CUE_RATIO * toxic_share + 1 - toxic_share
        )
        is_toxic[is_repeated] = log_ratio > log(1 + len(cues) / _EXPECTED_CUES)
    return is_toxic[cue_ids].any(axis=0)


def annotate_spans(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_characters: int = 3_000_000,
) -> list[AnnotatedText]:
    """Derive span annotations from (``doc_id``, ``label``) rows, where 1 is toxic and 0 is clean.

    For each label, up to ``max_documents`` are sampled, and complete texts totalling at most
    ``max_characters`` are returned. Words in toxic texts are annotated if they are rare or absent
    in the clean sample. Toxic texts with no such word are dropped, as are null or invalid labels,
    labels with no matching document, and duplicate texts.
    """
    valid_labels = labels.select("doc_id", labels["label"].cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = materialize(sample_per_label(documents, valid_labels, max_documents))
    clean_df = sample.filter("label = 0")
    tokeniser = WordTokeniser(LETTERS, lower_all)
    toxic_texts = collect_texts(sample.filter("label = 1"), max_characters)
    words = tokeniser(toxic_texts)
    toxic_indices = np.flatnonzero(
        _flag_toxic_words(words, clean_df, tokeniser)[words.codes]
    )
    clean_texts = collect_texts(clean_df, max_characters)
    drop_materialized(sample)

    spans_by_text: dict[str, list[tuple[int, int]]] = {}
    offsets = zip(
        words.starts[toxic_indices].tolist(), words.ends(toxic_indices).tolist()
    )
    for text_index, span in zip(
        list_parent_indices(words.bounds)[toxic_indices], offsets
    ):
        spans_by_text.setdefault(toxic_texts[text_index], []).append(span)
    return [*spans_by_text.items(), *((text, []) for text in clean_texts)]


def _extract_spans(
    words: TokenisedTexts, has_previous: np.ndarray, marginals: np.ndarray
) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    is_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~has_previous[toxic_indices]
    first_words = toxic_indices[is_start]
    last_words = toxic_indices[np.roll(is_start, -1)]
    max_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_start)
    ).round(9)
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words], words.ends(last_words), max_probs],
        ["begin", "end", "probability"],
    )
    text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
    return group_by_parent(spans, text_indices, len(words.bounds) - 1)


def toxicity(text: Column, tagger: Tagger) -> Column:
    """Return a struct of the text's toxicity ``score``, from 0 to 1, and its toxic ``spans``.

    A span is a run of words with a toxic probability of at least 0.5. It has zero-based character
    offsets ``begin`` and ``end`` (exclusive), and its maximum word ``probability``. The score uses
    the top three word marginals, so length alone neither raises nor dilutes it. A null text or one
    with no words scores 0 and has no spans. Identical texts get the same score.
    """
    tokeniser = WordTokeniser(LETTERS, lower_all)

    def tag_texts(texts: list[str]) -> tuple[np.ndarray, pa.ListArray]:
        words = tokeniser(texts)
        chain = _Chain(words)
        marginals, _ = chain.marginals(tagger)
        scores = _logistic(
            _calibration_features(marginals, words.bounds) @ tagger.calibration
        )
        return scores.round(9) * (np.diff(words.bounds) > 0), _extract_spans(
            words, chain.follows, marginals
        )

    spans_type = "array<struct<begin: long, end: long, probability: double>>"
    return map_texts(text, tag_texts, f"score double, spans {spans_type}")
