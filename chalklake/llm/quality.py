"""Quality filtering based on a table of per-document metrics and rule failures.

Texts are scanned once. The metrics table stores their metrics and one failure bit per rule, so evaluating
another policy, or measuring the impact of each rule, only takes bitwise operations on a small table.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    inline,
    lit,
    shiftleft,
    struct,
)

from chalklake.llm.words import (
    EncodedWords,
    chunk_ranges,
    encode_lists,
    split_words,
    window_hashes,
    window_starts,
)

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words within a run of five that the text has more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_doubled_words": "words that equal the word before them",
}

# Failure condition for each rule. A rule's position is its bit index in persisted bitmasks, so append new rules.
RULES: dict[str, Callable[[Column], Column]] = {
    "fragment": lambda metrics: metrics.n_words < 10,
    "repetitive": lambda metrics: 100 * metrics.n_repeat_words > 20 * metrics.n_words,
    "symbol_heavy": lambda metrics: 100 * metrics.n_symbols > 25 * metrics.n_words,
    "few_letters": lambda metrics: 100 * metrics.n_letter_words < 60 * metrics.n_words,
    "shouting": lambda metrics: 100 * metrics.n_upper_words > 50 * metrics.n_words,
    "odd_word_length": lambda metrics: ~metrics.word_chars.between(
        2 * metrics.n_words, 15 * metrics.n_words
    ),
    "short": lambda metrics: metrics.n_words < 50,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines > 30 * metrics.n_lines,
    "bullet_list": lambda metrics: 100 * metrics.n_bullet_lines > 90 * metrics.n_lines,
    "teasers": lambda metrics: 100 * metrics.n_ellipsis_lines > 30 * metrics.n_lines,
    "stuttering": lambda metrics: 100 * metrics.n_doubled_words > 35 * metrics.n_words,
}

_REPEAT_WINDOW = 5


def rules_to_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a text that fails any `hard` rule, or more than `tolerated` of the `soft` rules."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_soft_failures = bit_count(failures.bitwiseAND(rules_to_bitmask(self.soft)))
        return (failures.bitwiseAND(rules_to_bitmask(self.hard)) == 0) & (
            n_soft_failures <= self.tolerated
        )


BASE = Policy("base-1", ("fragment", "repetitive"))
STANDARD = Policy(
    "standard-2",
    hard=(
        *BASE.hard,
        "symbol_heavy",
        "few_letters",
        "shouting",
        "odd_word_length",
        "stuttering",
    ),
    soft=("short", "repeated_lines", "bullet_list", "teasers"),
    tolerated=1,
)
STRICT = Policy("strict-2", (*STANDARD.hard, *STANDARD.soft))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` columns and the `failures` bitmask for every row of `docs`.

    Persist the result to compare policies. A null text has zero words. Rows are processed independently,
    so null and duplicate ids pass through. Other columns are ignored.
    """
    metrics_df = docs.select(
        "doc_id", _text_metrics_column(col("text")).alias("measured")
    )
    return metrics_df.select(
        "doc_id", "measured.*", _failure_mask(col("measured")).alias("failures")
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a `kept` flag and a `policy` column with the version of the applied policy."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def ablations(
    metrics_df: DataFrame, policies: Iterable[Policy] = (BASE, STANDARD, STRICT)
) -> DataFrame:
    """Count documents per policy and rule: `kept`, `failing` the rule, and `regained` if it is disabled."""
    failures = col("failures")
    scenarios = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            policy.keeps(failures).alias("kept"),
            (failures.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("failing"),
            (
                policy.keeps(failures.bitwiseAND(~rules_to_bitmask([rule])))
                & ~policy.keeps(failures)
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]
    outcomes_df = (
        metrics_df.groupBy("failures")
        .count()
        .select("count", inline(array(*scenarios)))
    )
    sums = [
        F.sum(col(name).cast("long") * col("count")).alias(name)
        for name in ("kept", "failing", "regained")
    ]
    return outcomes_df.groupBy("policy", "rule").agg(*sums)


def drop_rejected(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Filter `docs` to the rows that pass the policy. Preserves all columns and needs no shuffle."""
    return docs.where(policy.keeps(_failure_mask(_text_metrics_column(col("text")))))


def _failure_mask(metrics: Column) -> Column:
    bits = [
        shiftleft(predicate(metrics).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _text_metrics_column(text: Column) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_metrics(texts[chunk]) for chunk in chunk_ranges(texts)]
        )

    return measure_texts(text)


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, lower=False)
    lines = encode_lists(pc.split_pattern(texts, "\n"))
    trimmed = pc.ascii_trim_whitespace(lines.distinct)
    is_nonblank = pc.not_equal(trimmed, "")
    is_duplicate = pd.Index(
        lines.owners() * len(lines.distinct) + lines.codes
    ).duplicated()

    def gather(encoded: EncodedWords, values_by_code: pa.Array) -> np.ndarray:
        return values_by_code.to_numpy(zero_copy_only=False)[encoded.codes]

    def gather_sum(encoded: EncodedWords, values_by_code: pa.Array) -> np.ndarray:
        return encoded.sum_per_text(gather(encoded, values_by_code))

    columns = {
        "n_words": words.counts(),
        "word_chars": gather_sum(words, pc.utf8_length(words.distinct)),
        "n_symbols": gather_sum(
            words, pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.sum_per_text(is_duplicate & gather(lines, is_nonblank)),
        "n_repeat_words": words.sum_per_text(_repeated_window_mask(words)),
        "n_lines": gather_sum(lines, is_nonblank),
        "n_letter_words": gather_sum(
            words, pc.match_substring_regex(words.distinct, r"\pL")
        ),
        "n_upper_words": gather_sum(words, pc.utf8_is_upper(words.distinct)),
        "n_bullet_lines": gather_sum(
            lines, pc.match_substring_regex(trimmed, "^[-*•‣◦▪·]")
        ),
        "n_ellipsis_lines": gather_sum(
            lines, pc.or_(pc.ends_with(trimmed, "..."), pc.ends_with(trimmed, "…"))
        ),
        "n_doubled_words": words.sum_per_text(_consecutive_duplicate_mask(words)),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def _consecutive_duplicate_mask(words: EncodedWords) -> np.ndarray:
    mask = words.codes == np.roll(words.codes, 1)
    mask[words.bounds[:-1][words.counts() > 0]] = False
    return mask


def _repeated_window_mask(words: EncodedWords) -> np.ndarray:
    starts = window_starts(words, _REPEAT_WINDOW)
    # Add the text index to each hash so that windows only match within the same text.
    window_keys = window_hashes(words.hashes(), _REPEAT_WINDOW)[
        starts
    ] + words.owners()[starts].astype(np.uint64)
    repeated_starts = starts[pd.Index(window_keys).duplicated(keep=False)]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return mask
