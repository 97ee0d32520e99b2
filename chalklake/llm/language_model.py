"""Score documents with a unigram language model, marginalising over all subword segmentations.

The pieces and their initial weights come from an existing vocabulary. Expectation-maximisation (EM) fits
the weights to the training texts while the pieces stay fixed. A text is modelled as a sequence of words
with a fixed end-of-text probability, so its marginal factorises over its words and each distinct word's
lattice is evaluated only once for the whole corpus.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    zeroifnull,
)

from chalklake.execution import materialize
from chalklake.llm.grouping import with_unique_ids
from chalklake.llm.lattice import Lattice, Vocabulary
from chalklake.llm.words import lengths_to_offsets, iter_chunks, split_words

# Maximum number of frequent words to broadcast, and the average byte budget per word.
COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64

# Total pseudo-count given to the initial weights. This smoothing keeps every piece's probability above zero.
_PRIOR_PIECES = 10_000

_COUNTING_BYTES = 4 << 20
_LATTICE_BYTES = 128 << 10
_SUMS = {"n_known": "long", "base_score": "double", "score": "double"}


class _TokenTotals(NamedTuple):
    """Total, distinct and end-of-text token counts for the training set."""

    tokens: int
    distinct: int
    ends: int

    def add_one_score(self, count: Column) -> Column:
        return log10((count + 1) / (self.tokens + self.distinct + 1))

    @property
    def end_probability(self) -> float:
        return (self.ends + 1) / (self.tokens + 2)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    passes: int = 2,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not `held_out` for `passes` EM iterations, then score every row.

    Tokens are words, split on ASCII whitespace with A-Z lowercased, plus one end-of-text token per text.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `base_score`, a word-count baseline with add-one smoothing, and `score`, from the lattice.

    A null text is treated as empty, so only its end-of-text token is scored. Rows where `held_out` is null are
    used for training. Rows with null or duplicate ids are counted and scored separately. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        "text",
    )
    words = materialize(count_words(texts))
    n_train_docs = texts.filter(~col("held_out")).count()
    n_words, n_distinct = words.agg(
        zeroifnull(F.sum("trained")), count_if(col("trained") > 0)
    ).first()
    totals = _TokenTotals(
        n_words + n_train_docs, n_distinct + (n_train_docs > 0), n_train_docs
    )

    train_words = words.filter(col("trained") > 0).select("word", "trained")
    word_scores = materialize(
        _word_scores(words, adapt_weights(vocabulary, train_words, passes), totals)
    )
    return _sum_over_words(texts, word_scores, common_words).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).alias("n_known"),
        lit(totals.tokens).cast("long").alias("train_tokens"),
        (col("base_score") + totals.add_one_score(lit(n_train_docs))).alias(
            "base_score"
        ),
        (col("score") + math.log10(totals.end_probability)).alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each `word` in all texts (`seen`) and in the training texts (`trained`)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, chunk_bytes=_COUNTING_BYTES):
            words = split_words(batch["text"])
            train_codes = words.codes[
                np.repeat(
                    ~batch["held_out"].to_numpy(zero_copy_only=False), words.counts()
                )
            ]
            counts = [
                np.bincount(codes, minlength=len(words.distinct))
                for codes in (words.codes, train_codes)
            ]
            yield pa.record_batch(
                [words.distinct, *counts], ["word", "seen", "trained"]
            )

    counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "word string, seen long, trained long"
    )
    return counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def adapt_weights(vocabulary: Vocabulary, words: DataFrame, passes: int) -> Vocabulary:
    """Fit piece weights by EM to each `word` and its `trained` count. Only per-piece sums reach the driver."""
    prior = _PRIOR_PIECES * np.exp(vocabulary.log_probabilities)
    for _ in range(passes):
        piece_counts = prior + _expected_piece_counts(vocabulary, words)
        vocabulary = Vocabulary(
            vocabulary.pieces, np.log(piece_counts / piece_counts.sum())
        )
    return vocabulary


def _expected_piece_counts(vocabulary: Vocabulary, words: DataFrame) -> np.ndarray:
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary)
        counts = np.zeros(len(vocabulary.pieces))
        for batch in iter_chunks(batches, "word", _LATTICE_BYTES):
            counts += lattice.expected_counts(
                batch["word"], batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["piece", "uses"]
        )

    sums = (
        words.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(vocabulary.pieces))


def _word_scores(
    words: DataFrame, vocabulary: Vocabulary, totals: _TokenTotals
) -> DataFrame:
    """Compute each word's per-occurrence contribution to a text's `n_known`, `base_score` and `score`."""

    @arrow_udf("double")
    def log_marginal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(vocabulary)
        for batch in batches:
            chunks = iter_chunks(
                [pa.record_batch([batch], ["word"])], "word", _LATTICE_BYTES
            )
            yield pa.array(
                np.concatenate(
                    [lattice.log_marginals(chunk["word"]) for chunk in chunks]
                )
            )

    return words.select(
        "word",
        "seen",
        (col("trained") > 0).cast("long").alias("n_known"),
        totals.add_one_score(col("trained")).alias("base_score"),
        (
            log_marginal("word") / math.log(10) + math.log10(1 - totals.end_probability)
        ).alias("score"),
    )


def most_common(word_scores: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect the most frequent words by `seen`, in whole frequency tiers, up to `limit` words and their byte budget.

    The byte budget is shared, so a frequent word is included even if it is long. A word is excluded only when
    many words, or many bytes of words, are at least about as frequent, so it cannot be a large share of the corpus.
    """
    tiered = word_scores.withColumn("tier", floor(4 * log2("seen")))
    tiers = tiered.groupBy("tier").agg(F.count("*"), F.sum(octet_length("word")))
    words_left = limit
    bytes_left = limit * _COMMON_WORD_BYTES
    cutoff = -1
    for tier, n_words, n_bytes in sorted(tiers.collect(), reverse=True):
        words_left = words_left - n_words
        bytes_left = bytes_left - n_bytes
        if min(words_left, bytes_left) < 0:
            cutoff = tier
            break
    common = tiered.filter(col("tier") > cutoff).drop("seen", "tier").toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in common.columns], common.column_names
    )


def _sum_over_words(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    """Replace `text` with `n_words` and the sums of its per-word scores.

    Common words are resolved map-side from a broadcast lookup table. Only the remaining words are joined
    to the full word table, which keeps the shuffle small and free of hot keys.
    """
    lookup = texts.sparkSession.sparkContext.broadcast(
        most_common(word_scores, common_words)
    )

    def score_common_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = [np.append(lookup.value[name].to_numpy(), 0) for name in _SUMS]
        for batch in iter_chunks(batches, chunk_bytes=_COUNTING_BYTES):
            words = split_words(batch["text"])
            indices = (
                pc.index_in(words.distinct, lookup.value["word"])
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            sums = [words.sum_per_text(column[indices]) for column in columns]
            unmatched = words.distinct.take(words.codes[indices < 0])
            rare_words = pa.ListArray.from_arrays(
                lengths_to_offsets(words.sum_per_text(indices < 0)), unmatched
            )
            names = ["doc_id", "held_out", "n_words", "rare", *_SUMS]
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], words.counts(), rare_words, *sums],
                names,
            )

    sum_fields = ", ".join(f"{name} {dtype}" for name, dtype in _SUMS.items())
    schema = (
        f"doc_id long, held_out boolean, n_words long, rare array<string>, {sum_fields}"
    )
    partial_sums = with_unique_ids(texts.mapInArrow(score_common_words, schema))
    rare_scores = partial_sums.select("serial", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_scores.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUMS)
    )
    joined = partial_sums.drop("rare").join(rare_sums, "serial", "left")
    return joined.withColumns(
        {name: col(name) + zeroifnull(f"rare_{name}") for name in _SUMS}
    )
