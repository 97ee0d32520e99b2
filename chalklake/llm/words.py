"""Vectorised word tokenisation and shingling for batches of texts, using flat arrays inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays take about ten times the size of the input text, so process it in chunks of this size.
CHUNK_BYTES = 2 << 20

_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[bounds[i] : bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text, as 64-bit integers or floats."""
        sums = np.zeros(len(self.bounds) - 1, np.result_type(values, np.int64))
        non_empty = self.counts() > 0
        sums[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def chunk_ranges(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most `chunk_bytes` in size excluding its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(
        np.diff(byte_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS. Workers are reused and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_ranges(batch[column], chunk_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, start + 1, ...` of each range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of `texts_to_utf8`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def encode_lists(lists: pa.Array) -> EncodedWords:
    """Dictionary-encode one list of strings per text. Null lists are treated as empty."""
    encoded = lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().fill_null(0)),
    )


def split_words(
    texts: pa.Array, lower: bool = True, at_punctuation: bool = False
) -> EncodedWords:
    """Tokenise texts with `word_lists` and dictionary-encode the words."""
    return encode_lists(word_lists(texts, lower, at_punctuation))


def word_lists(
    texts: pa.Array, lower: bool = True, at_punctuation: bool = False
) -> pa.Array:
    """Split texts on ASCII whitespace, or on any non-alphanumeric ASCII character if `at_punctuation` is set.

    Texts with no words yield null. `lower` affects only A-Z, so results do not depend on locale or Unicode version.
    """
    if at_punctuation:
        data, offsets = texts_to_utf8(texts)
        texts = utf8_to_texts(data.tobytes().translate(_PUNCTUATION_AS_SPACE), offsets)
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    window_count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(window_count, np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + window_count]
        windows *= _ODD_MULTIPLIER
    return windows


def window_starts(words: EncodedWords, width: int) -> np.ndarray:
    """Return the start index of each window of `width` words that lies within a single text."""
    return expand_ranges(words.bounds[:-1], np.maximum(words.counts() - width + 1, 0))
