"""Shingling, MinHash signatures and Jaccard similarity checks, computed locally within a single task."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from chalklake.llm.words import (
    lengths_to_offsets,
    chunk_ranges,
    expand_ranges,
    split_words,
    window_hashes,
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"

# Signatures store two bytes per MinHash value. Collisions can add candidates but never cause false negatives.
HASH_VALUE_BYTES = 2

# Sized so that the matrix of shingles by hash functions fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with a configurable similarity threshold and false negative rate.

    Texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `percent` percent. The number of bands and the required number of matching signature values are
    chosen so that each filter misses a pair exactly at the threshold with probability below `miss_rate`.
    """

    percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent < 100:
            raise ValueError("percent must lie between 0 and 100")

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.percent / 100) ** self.rows_per_band))
        )

    @property
    def minima(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values: the binomial `miss_rate` quantile at the threshold."""
        n_matches = np.arange(self.minima)
        threshold = self.percent / 100
        log_ratios = np.log(
            (self.minima - n_matches) / (n_matches + 1) * threshold / (1 - threshold)
        )
        log_pmf = self.minima * math.log1p(-threshold) + np.concatenate(
            [[0], np.cumsum(log_ratios)]
        )
        return int(np.searchsorted(np.cumsum(np.exp(log_pmf)), self.miss_rate))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle is hashed whole."""
        for rows in chunk_ranges(texts):
            words = split_words(texts[rows])
            hashes = words.hashes()
            shingles = window_hashes(hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start < self.shingle_words:
                    yield window_hashes(hashes[start:end], max(end - start, 1))
                else:
                    text_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield text_shingles[
                        np.concatenate(
                            [[True], text_shingles[1:] != text_shingles[:-1]]
                        )
                    ]

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of `doc_id` and `text` into batches matching `SKETCH_SCHEMA`."""
        multipliers = self._multipliers()
        for batch in batches:
            sketches = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    _signature(shingles, multipliers).tobytes(),
                )
                for shingles in self.shingle_sets(batch["text"])
            ]
            names = ["doc_id", "n_shingles", "fingerprint", "signature"]
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, zip(*sketches))], names
            )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check element-wise whether two arrays of texts are near-duplicates, using exact Jaccard similarity."""
        pairs = zip(self.shingle_sets(left_texts), self.shingle_sets(right_texts))
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in pairs
        ]
        return pa.array(
            [
                self._similar(intersection_size, total_size)
                for intersection_size, total_size in sizes
            ],
            pa.bool_(),
        )

    def spanning_links(
        self, texts: pa.Array, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest over `components` that connects all near-duplicates in `texts`.

        Pairs that are already connected are skipped. Exact Jaccard similarity is computed only for pairs
        that pass the signature filter.
        """
        shingle_sets = list(self.shingle_sets(texts))
        multipliers = self._multipliers()
        min_matches = self.least_agreement
        signatures = np.stack(
            [_signature(shingles, multipliers) for shingles in shingle_sets]
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        last_seen_in = np.full(len(codes), -1)
        labels = components.copy()

        for i in range(len(shingle_sets) - 1):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1) >= min_matches
            ]
            last_seen_in[codes[offsets[i] : offsets[i + 1]]] = i
            is_shared = (
                last_seen_in[
                    codes[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == i
            )
            intersection_sizes = np.diff(
                lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
            )
            for j in candidates[
                self._similar(intersection_sizes, sizes[i] + sizes[candidates])
            ]:
                if labels[j] != labels[i]:
                    labels[labels == labels[j]] = labels[i]
                    yield components[i], components[j]

    def _similar(self, intersection_size, total_size):
        return (intersection_size > 0) & (
            100 * intersection_size >= self.percent * (total_size - intersection_size)
        )

    def _multipliers(self) -> np.ndarray:
        """Generate one odd multiplier per hash function in the universal multiply-shift family."""
        return np.random.PCG64(self.seed).random_raw(self.minima) | np.uint64(1)


def _signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        products = shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        np.minimum(min_hashes, products.min(axis=0), out=min_hashes)
    return (min_hashes >> np.uint64(32)).astype(f"<u{HASH_VALUE_BYTES}")
