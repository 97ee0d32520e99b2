"""Subword segmentation lattices, evaluated locally within a single task.

Each word is encoded as UTF-8 bytes with a leading space, the vocabulary's word-start marker. No piece
crosses that marker, so a text's lattice is the concatenation of its word lattices.
"""

from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view

from chalklake.llm.words import texts_to_utf8

_NO_PIECE = -1


class Vocabulary(NamedTuple):
    """Subword pieces and their natural-log probabilities."""

    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_vocabulary(model_path: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model that can occur in lowercased words, plus all single bytes.

    Unigram scores are used directly as log probabilities. BPE scores are negated merge ranks and are converted
    to probabilities using Zipf's law. Bytes with no piece of their own get the rarest piece's probability.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes()
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in regular_ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.minimum(-scores, len(scores)))

    encoded_pieces = (
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in regular_ids
    )
    piece_scores = {
        piece: score
        for piece, score in zip(encoded_pieces, scores)
        if piece == piece.lower()
    }
    piece_scores = {bytes([byte]): scores.min() for byte in range(256)} | piece_scores
    piece_scores = {
        piece: score
        for piece, score in piece_scores.items()
        if not set(piece[1:]) & set(b" \n")
    }
    weights = np.array(list(piece_scores.values()))
    return Vocabulary(list(piece_scores), weights - np.logaddexp.reduce(weights))


class Lattice:
    """Log-space forward-backward algorithm over all subword segmentations of words."""

    def __init__(self, vocabulary: Vocabulary):
        prefixes = sorted(
            {
                piece[:end]
                for piece in vocabulary.pieces
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Store the trie as a hash index: the next state is the position of the key `state * 256 + byte`.
        self._steps = pd.Index(
            [-1] + [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(prefixes), _NO_PIECE, np.int32)
        self._piece_at[[states[piece] for piece in vocabulary.pieces]] = range(
            len(vocabulary.pieces)
        )
        self._weights = np.append(vocabulary.log_probabilities, -np.inf)
        self._longest = max(map(len, vocabulary.pieces))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over its segmentations."""
        data, word_starts, word_ends = _encode_words(words)
        return self._forward(*self._edges(data), word_starts, word_ends, len(data))[
            word_ends
        ]

    def expected_counts(self, words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability and word frequency."""
        data, word_starts, word_ends = _encode_words(words)
        starts, ends, pieces = self._edges(data)
        size = len(data)
        log_alpha = self._forward(starts, ends, pieces, word_starts, word_ends, size)
        log_beta = self._forward(
            size - ends,
            size - starts,
            pieces,
            size - word_ends,
            size - word_starts,
            size,
        )[::-1]
        word_idx = np.repeat(np.arange(len(words)), word_ends - word_starts + 1)[starts]
        posteriors = np.exp(
            log_alpha[starts]
            + self._weights[pieces]
            + log_beta[ends]
            - log_alpha[word_ends][word_idx]
        )
        return np.bincount(
            pieces, posteriors * frequencies[word_idx], len(self._weights) - 1
        )

    def _edges(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start offsets, end offsets and piece ids of all vocabulary matches in `data`."""
        starts = np.flatnonzero(data != ord("\n"))
        states = np.zeros(len(starts), np.int64)
        edges = []
        for length in range(1, self._longest + 1):
            states = self._steps.get_indexer(states * 256 + data[starts + length - 1])
            starts = starts[states >= 0]
            states = states[states >= 0]
            pieces = self._piece_at[states]
            is_match = pieces != _NO_PIECE
            edges.append(
                (starts[is_match], starts[is_match] + length, pieces[is_match])
            )
        return [np.concatenate(column) for column in zip(*edges)]

    def _forward(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        sources: np.ndarray,
        sinks: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Compute the log probability of reaching each node from its word's source node, vectorised across words."""
        max_length = (ends - starts).max()
        incoming = np.full((size + 1, max_length), _NO_PIECE, np.int32)
        incoming[ends, max_length - (ends - starts)] = pieces
        padded = np.full(max_length + size + 1, -np.inf)
        log_probs = padded[max_length:]
        preceding = sliding_window_view(padded, max_length)
        log_probs[sources] = 0.0
        nodes = sources
        while len(nodes):
            nodes = nodes + 1
            log_probs[nodes] = np.logaddexp.reduce(
                preceding[nodes] + self._weights[incoming[nodes]], axis=1
            )
            nodes, sinks = nodes[nodes < sinks], sinks[nodes < sinks]
        return log_probs


def _encode_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each word between a space and a newline. Return the bytes and each word's first and last node."""
    data, offsets = texts_to_utf8(
        pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"\n", b"")
    )
    return data, offsets[:-1], offsets[1:] - 1
