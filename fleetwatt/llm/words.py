"""Split batches of text into words without allocating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fleetwatt.llm import ragged

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A ragged array of words: text ``i`` contains ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return ragged.lengths_to_segment_ids(self.counts)

    def as_lists(self) -> pa.ListArray:
        """Return one list of words per text."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def where(self, mask: np.ndarray) -> Words:
        """Return only the words where ``mask`` is true."""
        return Words(
            self.values.filter(mask), ragged.lengths_to_offsets(mask)[self.bounds]
        )


def split_on_whitespace(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split(pc.ascii_lower(texts))


def split_on_punctuation(texts: pa.StringArray) -> Words:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    data, offsets = utf8_bytes(texts)
    return _split(
        string_array(data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE), offsets)
    )


def split_casefolded_words(texts: pa.StringArray, digits: bool = True) -> Words:
    """Split texts into case-folded runs of Unicode letters, marks and, optionally, digits."""
    code_points = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    casefolded = _casefold_table(digits).take(code_points).tobytes().decode("utf-32-le")
    spans = pairwise(
        ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy()).tolist()
    )
    return _split(
        pa.array(
            [casefolded[start:end].replace("ß", "ss") for start, end in spans],
            pa.string(),
        )
    )


def split_into_chunks(
    texts: pa.StringArray, boundary_fn: Callable[[np.ndarray], np.ndarray]
) -> Words:
    """Split texts into chunks losslessly. ``boundary_fn`` flags the bytes that start a chunk."""
    data, text_offsets = utf8_bytes(texts)
    is_boundary = np.append(boundary_fn(data), True)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Words(
        string_array(data, chunk_offsets), np.searchsorted(chunk_offsets, text_offsets)
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each byte with its predecessor as ``256 * previous + current``."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in the vocabulary, or -1 if it is missing."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()


def utf8_bytes(texts: pa.StringArray | pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    width = 8 if texts.type in (pa.large_string(), pa.large_binary()) else 4
    offsets = np.frombuffer(
        offsets_buffer, f"i{width}", len(texts) + 1, width * texts.offset
    )
    content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 data and offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


class ChunkCache:
    """Caches the computed result for each distinct text chunk across batches.

    When the cache exceeds ``capacity``, the newest entries are evicted until it is half full.
    Chunks seen early tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], capacity: int = 1_500_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)

    def __call__(self, chunks: pa.StringArray) -> pa.Array:
        """Return the result for each chunk, computing only cache misses."""
        encoded = chunks.dictionary_encode()
        # Look up cached chunks in the batch so the hash table is built on the smaller side.
        batch_indices = lookup_indices(self._chunks, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        results = pa.concat_arrays([self._results, self._compute(misses)])
        new_size = (
            len(results) if len(results) <= self._capacity else self._capacity // 2
        )
        self._chunks, self._results = (
            pa.concat_arrays([self._chunks, misses])[:new_size],
            results[:new_size],
        )
        return results.take(cache_indices).take(encoded.indices)


def _split(texts: pa.StringArray) -> Words:
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return Words(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))


@cache
def _casefold_table(digits: bool) -> np.ndarray:
    """Build a code point table that case-folds word characters and maps all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.full_like(code_points, ord(" "))
    for run in regex.finditer(
        r"[\p{L}\p{M}\p{N}]+" if digits else r"[\p{L}\p{M}]+", all_chars
    ):
        table[run.start() : run.end()] = code_points[run.start() : run.end()]
    for letter in regex.findall(r"[\p{Lu}\p{Lt}\p{Ll}]", all_chars):
        casefolded = letter.casefold()
        table[ord(letter)] = ord(
            casefolded if len(casefolded) == 1 else letter.lower()[0]
        )
    return table
