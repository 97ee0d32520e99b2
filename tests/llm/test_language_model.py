"""Test lattice marginals against brute-force segmentation, and document scores against a count-based reference."""

import math
import struct
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chalklake.llm import queries
from chalklake.llm.language_model import score_documents
from chalklake.llm.lattice import Lattice, read_vocabulary
from chalklake.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, lower, split_words
from tests.support.compare import assert_same_rows

WORDS = ["a", "the", "unrelated", "école", "字😀", "\x00"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.tokenizer_path(queries.SCORING_VOCABULARY))


def segmentations(word_bytes, piece_ids):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in piece_ids:
            yield from (
                [piece_ids[word_bytes[:end]], *rest]
                for rest in segmentations(word_bytes[end:], piece_ids)
            )


def test_lattice_matches_brute_force_segmentation(vocabulary):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    marginals = []
    expected_counts = np.zeros(len(piece_ids))
    for frequency, word in enumerate(WORDS, 1):
        paths = list(segmentations(f" {word}".encode(), piece_ids))
        probabilities = [
            math.exp(vocabulary.log_probabilities[path].sum()) for path in paths
        ]
        marginals.append(math.log(sum(probabilities)))
        for path, probability in zip(paths, probabilities):
            np.add.at(
                expected_counts, path, frequency * probability / sum(probabilities)
            )

    lattice = Lattice(vocabulary)
    assert np.exp(vocabulary.log_probabilities).sum() == pytest.approx(1)
    assert lattice.log_marginals(pa.array(WORDS)) == pytest.approx(marginals)
    assert np.allclose(
        lattice.expected_counts(pa.array(WORDS), np.arange(1, 7)), expected_counts
    )


def test_unigram_model_weights_segmentations_by_piece_scores(tmp_path):
    def encode_piece(piece, probability, piece_type=1):
        """Encode one piece of a SentencePiece model as protobuf. Type 2 is the unknown piece."""
        piece_bytes = piece.encode()
        score = struct.pack("<f", math.log(probability))
        fields = bytes(
            [0x0A, len(piece_bytes), *piece_bytes, 0x15, *score, 0x18, piece_type]
        )
        return bytes([0x0A, len(fields), *fields])

    pieces = {"▁": 0.1, "a": 0.2, "b": 0.3, "▁a": 0.15, "ab": 0.25, "z": 1e-12}
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        encode_piece("<unk>", 1, piece_type=2)
        + b"".join(encode_piece(*piece) for piece in pieces.items())
    )
    (marginal,) = Lattice(read_vocabulary(str(model_path))).log_marginals(
        pa.array(["ab"])
    )
    assert math.exp(marginal) == pytest.approx(
        0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25
    )


@pytest.mark.parametrize("common_words", [0, 5, 100_000])
def test_document_scores_sum_word_log_probabilities(spark, vocabulary, common_words):
    rng = Random(0)
    rows = [
        *(
            (doc_id, " ".join(rng.choices([*WORDS, "THE"], k=doc_id)))
            for doc_id in range(30)
        ),
        *EDGE_CASE_ROWS,
    ]
    tokenized_docs = [
        (doc_id, doc_id is not None and doc_id % 4 == 0, split_words(lower(text)))
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, words in tokenized_docs
        if not held_out
        for token in [*words, None]
    )
    total = counts.total()
    eos_prob = (counts[None] + 1) / (counts.total() + 2)
    distinct_words = sorted({word for *_, words in tokenized_docs for word in words})
    marginals = dict(
        zip(
            distinct_words,
            Lattice(vocabulary).log_marginals(pa.array(distinct_words)).tolist(),
        )
    )

    expected = []
    for doc_id, held_out, words in tokenized_docs:
        train_counts = [counts[token] for token in [*words, None]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in train_counts
        )
        score = math.log10(eos_prob) + sum(
            marginals[word] / math.log(10) + math.log10(1 - eos_prob) for word in words
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(train_counts),
                sum(map(bool, train_counts)),
                total,
                base_score,
                score,
            )
        )
    actual = score_documents(
        make_documents_df(spark, rows),
        vocabulary,
        col("doc_id") % 4 == 0,
        0,
        common_words,
    )
    assert_same_rows(actual, expected)


def test_training_improves_held_out_likelihood(spark, small_dir, vocabulary):
    trained = (
        queries.document_likelihoods(spark, small_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    untrained = score_documents(
        read_table(spark, small_dir, "documents"), vocabulary, lit(False), passes=0
    )
    untrained = untrained.toPandas().set_index("doc_id").sort_index()
    assert trained.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in trained.index
    ]
    assert (
        untrained.score[trained.held_out].sum()
        < 1.25 * trained.score[trained.held_out].sum()
        < 0
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "never seen")]])
def test_scores_are_finite_without_training_data(spark, vocabulary, rows):
    actual = score_documents(
        make_documents_df(spark, rows), vocabulary, lit(True), passes=1
    ).collect()
    assert [(row.n_known, row.base_score, -50 < row.score < 0) for row in actual] == [
        (0, 0.0, True)
    ] * len(rows)
