"""Apply vectorised functions to a text column in bounded chunks of complete texts."""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from yardbook.llm.arrays import lengths_to_offsets, mix, list_positions

NOT_SPACE = r"[^\x20\x09-\x0D]"
LETTERS = r"[\p{L}\p{M}]"

_CHUNK_BYTES = 1 << 20
_TEXT_SEPARATOR = "\n"


def sanitise_text(text: Column) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Batch non-null texts into chunks of about 1 MB. A text is never split, however long."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.unique(offsets // _CHUNK_BYTES, return_index=True)[1].tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end].to_pylist()


def map_texts(
    text: Column, func: Callable[[list[str]], Sequence], schema_ddl: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning one struct per text.

    ``func`` takes a chunk of texts and returns one array per field in ``schema_ddl``. Null texts
    are passed as empty strings.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(texts), arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return process_batches(sanitise_text(text))


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return regex.sub("[A-Z]+", lambda match: match[0].lower(), text)


def lower_all(text: str) -> str:
    """Lowercase Unicode text, preserving its length.

    The dotted capital I is replaced first because it is the only character that would expand.
    """
    return text.replace("İ", "i").lower()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass(frozen=True)
class TokenisedTexts:
    """The dictionary-encoded words of a chunk of texts.

    Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``, and ``starts`` holds each word's
    character offset within its text. Code ``c`` maps to the word
    ``letters[spellings[c]:spellings[c + 1]]``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    spellings: np.ndarray

    def ends(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive end offset of each given word within its text."""
        return (
            self.starts[word_indices]
            + np.diff(self.spellings)[self.codes[word_indices]]
        )

    def hashes(self, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
        """Return 64-bit hashes indexed by code: a row for full words, then one per prefix length."""
        position_keys = (
            self.letters | list_positions(self.spellings).view(np.uint64) << 21
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix(position_keys))]
        )
        starts = self.spellings[:-1]
        ends = self.spellings[1:]
        rows = [
            prefix_sums[np.minimum(starts + n, ends)] + np.uint64(n)
            for n in prefix_lengths
        ]
        return mix(np.stack([prefix_sums[ends], *rows]) - prefix_sums[starts])

    def places_in(self, vocabulary: Sequence[str]) -> np.ndarray:
        """Return the vocabulary index for each code, or -1 for out-of-vocabulary words."""
        encoded = pa.array(
            [word.encode("utf-32-le") for word in vocabulary], pa.large_binary()
        )
        return (
            pc.index_in(_to_binary_array(self.letters, self.spellings), encoded)
            .fill_null(-1)
            .to_numpy()
        )


def _to_binary_array(code_points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordTokeniser:
    """Splits texts into words, defined as runs of a character class after applying ``fold``.

    ``fold`` must map each character to exactly one character. A newline is never part of a word.
    """

    def __init__(self, char_class: str, fold: Callable[[str], str] = str) -> None:
        all_code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32).tobytes()
        folded = fold(all_code_points.decode("utf-32-le", "surrogatepass"))
        self._table = np.full(len(folded), ord(_TEXT_SEPARATOR), np.uint32)
        for match in regex.finditer(f"{char_class}+", folded):
            self._table[match.start() : match.end()] = _code_points(match[0])

    def __call__(self, texts: Sequence[str]) -> TokenisedTexts:
        code_points = self._table.take(
            _code_points(_TEXT_SEPARATOR.join(["", *texts, ""]))
        )
        in_word = code_points != ord(_TEXT_SEPARATOR)
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted(starts, text_starts)

        encoded = _to_binary_array(
            code_points[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        dict_offsets = lengths_to_offsets(
            pc.binary_length(encoded.dictionary).to_numpy() // code_points.itemsize
        )
        return TokenisedTexts(
            codes=encoded.indices.to_numpy().astype(np.int64),
            bounds=bounds,
            starts=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
            letters=np.frombuffer(
                encoded.dictionary.buffers()[2] or b"", np.uint32, dict_offsets[-1]
            ),
            spellings=dict_offsets,
        )
