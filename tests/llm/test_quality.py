"""Test quality metrics against a reference implementation, and filter policies against labelled data."""

from collections import Counter
from random import Random

import pytest

from chalklake.execution import materialize
from chalklake.llm import quality, queries
from chalklake.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text, split_words
from tests.support.compare import assert_same_rows, collect_sorted_rows

# Each text is constructed to fail only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "repetitive": f"{random_text(1, 10)} {random_text(2, 60)} {random_text(1, 10)}",
    "symbol_heavy": random_text(3, 60).replace(" ", "## "),
    "few_letters": " ".join([random_text(4, 20), *map(str, range(100, 140))]),
    "shouting": random_text(5, 60).upper(),
    "odd_word_length": " ".join(word * 6 for word in random_text(6, 60).split()),
    "short": random_text(7, 10),
    "repeated_lines": "\nmenu\n".join(
        random_text(f"line {line}", 15) for line in range(5)
    ),
    "bullet_list": "\n".join(
        f"• {random_text(f'item {line}', 15)}" for line in range(5)
    ),
    "teasers": "...\n".join(random_text(f"teaser {line}", 15) for line in range(5)),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    two_soft_failures_text = "...\n".join(
        random_text(f"brief {line}", 10) for line in range(3)
    )
    return materialize(
        quality.compute_quality_metrics(
            make_documents_df(
                spark,
                enumerate(
                    [
                        *LOW_QUALITY_TEXTS.values(),
                        random_text(0, 60),
                        two_soft_failures_text,
                    ]
                ),
            )
        )
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "A ", "é<", "\n", "\r\n", "\xa0"], k=size))
        for size in range(0, 300, 3)
    ]
    rows = [*enumerate(random_texts), *EDGE_CASE_ROWS]
    metrics_df = quality.compute_quality_metrics(make_documents_df(spark, rows))
    assert_same_rows(
        metrics_df.select(metrics_df.columns[:6]),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_has_its_own_bit(ledger):
    failures = dict(collect_sorted_rows(ledger.select("doc_id", "failures")))
    assert [failures[doc_id] for doc_id in range(len(LOW_QUALITY_TEXTS) + 1)] == [
        *(quality.rules_to_bitmask([r]) for r in LOW_QUALITY_TEXTS),
        0,
    ]


def test_rejects_doubled_words_without_repeated_5grams(spark):
    # A word repeated across a document boundary must not count as doubled.
    doubled_text = " ".join(
        word for word in random_text(8, 30).split() for _ in range(2)
    )
    texts = [
        f"so {doubled_text} so",
        None,
        f"so that that {random_text(9, 60)} so",
        "so",
    ]
    docs_df = (
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = quality.apply_policy(quality.compute_quality_metrics(docs_df))
    expected = [(0, 30, 0, False), (1, 0, 0, False), (2, 1, 0, True), (3, 0, 0, False)]
    assert_same_rows(
        result_df.select("doc_id", "n_doubled_words", "n_repeat_words", "kept"),
        expected,
    )


def test_stricter_policies_keep_fewer_documents(ledger):
    def collect_kept_ids(policy):
        return sorted(
            row.doc_id
            for row in quality.apply_policy(ledger, policy).where("kept").collect()
        )

    assert collect_kept_ids(quality.BASE) == list(range(1, 11))
    assert collect_kept_ids(quality.STANDARD) == [5, 6, 7, 8, 9]
    assert collect_kept_ids(quality.STRICT) == [9]


def test_ablations_report_per_rule_impact(ledger):
    counts_by_rule = {
        row.rule: row[2:]
        for row in quality.ablations(ledger, [quality.STANDARD]).collect()
    }
    assert counts_by_rule.keys() == quality.RULES.keys()
    assert (counts_by_rule["fragment"], counts_by_rule["shouting"]) == (
        (5, 0, 0),
        (5, 1, 1),
    )
    assert (counts_by_rule["short"], counts_by_rule["bullet_list"]) == (
        (5, 2, 1),
        (5, 1, 0),
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_drop_rejected_leaves_accepted_rows_unchanged(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert_same_rows(
        quality.drop_rejected(docs_df), docs_df.where("size(split(text, ' ')) >= 30")
    )


def test_filter_decisions_match_labels(spark, medium_dir):
    labelled_df = queries.document_quality(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    labelled_df = labelled_df.toPandas()
    assert (
        labelled_df.base_failed
        == (
            (labelled_df.n_words < 10)
            | (5 * labelled_df.n_repeat_words > labelled_df.n_words)
        )
    ).all()
    assert not labelled_df.kept[labelled_df.base_failed].any()
    assert (
        labelled_df.kept[(labelled_df.quality == 1) & ~labelled_df.base_failed].mean()
        >= 0.99
    )
    assert labelled_df.kept[labelled_df.quality == 0].mean() <= 0.05
