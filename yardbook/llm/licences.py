"""Detection of licence names and notices using a positional index of their rarest words.

Each template is indexed by its *anchors*, the words with the highest inverse document frequency
(IDF) in the corpus. An anchor hit in a text, combined with its posting, gives a candidate start
position for the template. The template's other postings are intersected with the text relative to
that position, and its key phrases must match exactly. Every key phrase contains an anchor, so no
match is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.llm.arrays import group_by_parent, list_parent_indices
from yardbook.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from yardbook.llm.texts import WordTokeniser, TokenisedTexts, lower_ascii, map_texts

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_NUM_ANCHORS = 3
_CELLS_PER_BATCH = 1 << 22
_MATCH_FIELDS = "label: string, is_name: boolean, word: long, begin: long, end: long, coverage: double"


@dataclass(frozen=True)
class _IndexEntry:
    """A template's word IDs, normalised IDF weights, key phrase spans and anchor positions."""

    template: Template
    words: np.ndarray
    shares: np.ndarray
    keys: tuple[slice, ...]
    anchors: tuple[int, ...]


@dataclass(frozen=True)
class LicenceIndex:
    """The vocabulary of all templates, and each template encoded against it."""

    vocabulary: tuple[str, ...]
    entries: tuple[_IndexEntry, ...]


def _tokenise(phrase: str) -> list[str]:
    return regex.findall(f"{_WORD_CHARACTER}+", lower_ascii(phrase))


def _locate_key_phrase(phrase: str, template_tokens: list[str]) -> slice:
    phrase_tokens = _tokenise(phrase)
    for start in range(len(template_tokens)):
        if (
            phrase_tokens
            and template_tokens[start : start + len(phrase_tokens)] == phrase_tokens
        ):
            return slice(start, start + len(phrase_tokens))
    raise ValueError(f"The key phrase {phrase!r} is not in its template.")


def _build_entry(
    template: Template, word_to_id: dict[str, int], idf: np.ndarray
) -> _IndexEntry:
    tokens = _tokenise(template.wording)
    key_spans = tuple(
        _locate_key_phrase(phrase, tokens)
        for phrase in template.key_phrases or [template.wording]
    )
    word_ids = np.array([word_to_id[word] for word in tokens])
    weights = idf[word_ids]
    anchors = {span.start + int(weights[span].argmax()) for span in key_spans}
    if template.key_phrases:
        anchors.update(np.argsort(-weights, kind="stable")[:_NUM_ANCHORS].tolist())
    return _IndexEntry(
        template, word_ids, weights / weights.sum(), key_spans, tuple(sorted(anchors))
    )


def build_index(
    documents: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
) -> LicenceIndex:
    """Index templates by the IDF of their words, computed over the ``text`` of all documents.

    Collects one count per template word to the driver. With no documents, all words have equal IDF.
    """
    if not templates:
        raise ValueError("Give at least one template.")
    vocabulary = sorted(
        {word for template in templates for word in _tokenise(template.wording)}
    )
    tokenise = WordTokeniser(_WORD_CHARACTER, lower_ascii)
    vocab_size = len(vocabulary)

    def find_template_words(texts: list[str]) -> list[pa.ListArray]:
        words = tokenise(texts)
        word_ids = words.places_in(vocabulary)[words.codes]
        text_indices, distinct_ids = divmod(
            np.unique(
                (list_parent_indices(words.bounds) * vocab_size + word_ids)[
                    word_ids >= 0
                ]
            ),
            vocab_size,
        )
        return [group_by_parent(distinct_ids, text_indices, len(texts))]

    doc_word_ids = map_texts(F.col("text"), find_template_words, "words array<long>")[
        "words"
    ]
    # Append a sentinel ID to every document, so the same aggregation gives the document count.
    doc_frequencies = (
        documents.select(F.explode(F.array_append(doc_word_ids, vocab_size)))
        .groupBy("col")
        .count()
    )
    counts = np.zeros(vocab_size + 1)
    for word_id, count in doc_frequencies.collect():
        counts[word_id] = count
    # Words absent from the corpus get the same IDF as the rarest observed word.
    min_count = counts[counts > 0].min(initial=counts[-1] + 1)
    idf = 1 + np.log((counts[-1] + 1) / np.maximum(counts[:-1], min_count))
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    return LicenceIndex(
        tuple(vocabulary),
        tuple(_build_entry(template, word_to_id, idf) for template in templates),
    )


def _align_template(
    entry: _IndexEntry,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    hits: np.ndarray,
    anchor: int,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align a template at each anchor hit, allowing words to shift by up to ``slop`` positions.

    For hits that match all key phrases, returns the start position of the first phrase and the
    IDF-weighted fraction of the template's words that were found.
    """
    positions = hits[:, None] - anchor + np.arange(-slop, len(entry.words) + slop)
    next_text_idx = np.searchsorted(offsets, hits, "right")[:, None]
    in_bounds = (positions >= offsets[next_text_idx - 1]) & (
        positions < offsets[next_text_idx]
    )
    context = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
    word_matches = sliding_window_view(context, len(entry.words), axis=1) == entry.words

    phrase_matches = [word_matches[:, :, span].all(axis=2) for span in entry.keys]
    verified = np.all([shifts.any(axis=1) for shifts in phrase_matches], axis=0)
    nearest = np.where(
        phrase_matches[0], abs(np.arange(-slop, slop + 1)), slop + 1
    ).argmin(axis=1)
    starts = positions[:, 0] + nearest + entry.keys[0].start
    return starts[verified], (word_matches[verified].any(axis=1) @ entry.shares).round(
        9
    )


def _find_matches(
    words: TokenisedTexts, index: LicenceIndex, min_coverage: float, slop: int
) -> dict[tuple[int, int], float]:
    """Return each match's coverage, keyed by (first key phrase's word position, entry index)."""
    word_ids = words.places_in(index.vocabulary)[words.codes]
    anchor_ids = [
        entry.words[anchor] for entry in index.entries for anchor in entry.anchors
    ]
    hit_positions = np.flatnonzero(np.isin(word_ids, anchor_ids))
    hit_ids = word_ids[hit_positions]
    postings = {
        word_id: hit_positions[hit_ids == word_id]
        for word_id in np.unique(hit_ids).tolist()
    }

    matches: dict[tuple[int, int], float] = {}
    for entry_idx, entry in enumerate(index.entries):
        entry_slop = slop if entry.template.key_phrases else 0
        batch_size = max(1, _CELLS_PER_BATCH // (len(entry.words) * (2 * slop + 1)))
        for anchor in entry.anchors:
            hits = postings.get(entry.words[anchor], ())
            for batch_start in range(0, len(hits), batch_size):
                batch = hits[batch_start : batch_start + batch_size]
                aligned = _align_template(
                    entry, word_ids, words.bounds, batch, anchor, entry_slop
                )
                for start, coverage in zip(*aligned):
                    if coverage >= matches.get((start, entry_idx), min_coverage):
                        matches[start, entry_idx] = coverage
    return matches


def scan(
    text: Column, index: LicenceIndex, min_coverage: float = 0.6, slop: int = 3
) -> Column:
    """Scan the whole text for licences, returning a struct of ``n_words`` and all ``matches``.

    Words are runs of ASCII letters, digits and non-ASCII characters; the case of A to Z is ignored.
    A notice matches if its key phrases and at least ``min_coverage`` of its words, weighted by IDF,
    are within ``slop`` words of their expected positions.

    Matches are ordered by position, then template. Each has the template's ``label``, an
    ``is_name`` flag, its ``coverage``, and the zero-based location of the first key phrase: the
    ``word`` index and the character offsets ``begin`` (inclusive) and ``end`` (exclusive). A null
    or empty text has no matches.
    """
    tokenise = WordTokeniser(_WORD_CHARACTER, lower_ascii)
    labels = pa.array([entry.template.label for entry in index.entries])
    is_name = np.array([not entry.template.key_phrases for entry in index.entries])
    phrase_lengths = np.array(
        [entry.keys[0].stop - entry.keys[0].start for entry in index.entries]
    )

    def scan_batch(texts: list[str]) -> tuple[np.ndarray, pa.ListArray]:
        words = tokenise(texts)
        sorted_matches = sorted(_find_matches(words, index, min_coverage, slop).items())
        starts, entry_indices = (
            np.array([key for key, _ in sorted_matches], np.int64).reshape(-1, 2).T
        )
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        fields = {
            "label": labels.take(entry_indices),
            "is_name": is_name[entry_indices],
            "word": starts - words.bounds[text_indices],
            "begin": words.starts[starts],
            "end": words.ends(starts + phrase_lengths[entry_indices] - 1),
            "coverage": np.array([coverage for _, coverage in sorted_matches]),
        }
        matches = pa.record_batch(fields).to_struct_array()
        return np.diff(words.bounds), group_by_parent(matches, text_indices, len(texts))

    return map_texts(
        text, scan_batch, f"n_words long, matches array<struct<{_MATCH_FIELDS}>>"
    )


def confidence(matches: Column) -> Column:
    """Return the highest match coverage, halving it for bare names, or 0 if nothing matched."""
    scores = F.transform(
        matches,
        lambda match: match["coverage"] * F.when(match["is_name"], 0.5).otherwise(1.0),
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))
