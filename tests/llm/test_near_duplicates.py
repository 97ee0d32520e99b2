"""Test near-duplicate groups against exact all-pairs Jaccard similarity."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from chalklake.llm import grouping, near_duplicates, queries
from chalklake.llm.components import star_components
from chalklake.llm.minhash import MinHash
from chalklake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    lower,
    random_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.plans import get_physical_plan


def make_shingles(text):
    words = split_words(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_duplicate_groups(rows, percent):
    doc_shingles = [(doc_id, make_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [row for row in doc_shingles if row[0] is not None and row[1]], 2
    ):
        if 100 * len(shingles_a & shingles_b) >= percent * len(shingles_a | shingles_b):
            merged_group = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def make_adversarial_corpus():
    """Generate duplicates, a long chain, a near-threshold cluster, shared boilerplate, and pairs at and just below 85%."""
    rng = Random(0)
    base_text = random_text("base", 120)
    boilerplate = random_text("boilerplate", 100)
    texts = [random_text("copy", 40)] * 30 + [
        random_text("copy", 40).upper().replace(" ", "\n\t"),
        "a b",
        "A  B",
        "b a",
        "É",
        "é",
    ]
    texts += [
        " ".join(random_text("chain", 400).split()[i : i + 100])
        for i in range(0, 300, 6)
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(0, 120, 15), rng.randint(2, 4)))
        for _ in range(50)
    ]
    texts += [f"{boilerplate} {random_text(seed, 25)}" for seed in range(30)]
    texts += [
        random_text(seed, length)
        for seed, prefix_length in (("at", 89), ("below", 88))
        for length in (104, prefix_length)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9100, random_text("other", 31)),
        (9101, random_text("no id", 30)),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_rows"),
    [(near_duplicates.BLOCK_BYTES, 10_000), (8_000, 0)],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, block_bytes, broadcast_rows
):
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    rows = make_adversarial_corpus()
    actual = near_duplicate_groups(
        make_documents_df(spark, rows), MinHash(percent=85), block_bytes
    )
    assert_same_rows(actual, reference_duplicate_groups(rows, 85))


def test_near_duplicate_documents_match_reference_sql(spark, medium_dir):
    expected = run_sql(queries.reference_sql("near_duplicate_documents"), medium_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_documents(spark, medium_dir), expected)


def test_keeps_one_complete_row_per_group(spark):
    rows = [
        (2, random_text(0, 100)),
        (1, replace_words(random_text(0, 100), 50)),
        (3, random_text(0, 100)),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    expected_dropped = {
        (2, random_text(0, 100)),
        (3, random_text(0, 100)),
        (9008, random_text("one", 30)),
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated,
        {row for row in collect_sorted_rows(docs) if row[:2] not in expected_dropped},
    )


def test_tasks_use_at_most_one_python_worker(spark, monkeypatch):
    python_nodes_per_plan = []
    original_write = DataFrame.write.fget

    def spy_write(df):
        python_nodes_per_plan.append(
            re.findall(r"(?:ArrowEvalPython|InArrow) .{0,30}", get_physical_plan(df))
        )
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(spy_write))
    near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS))
    assert any(python_nodes_per_plan) and not [
        nodes for nodes in python_nodes_per_plan if len(nodes) > 1
    ]


def test_star_components_finds_min_node_of_shuffled_chain_and_hub(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 300)),
        (7, 7),
        (None, 900),
        (901, 901),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 300), 500]
    ]
    assert_same_rows(
        star_components(spark.createDataFrame(edges * 2, "a long, b long")), expected
    )


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_minhash_bands_and_agreement_threshold_meet_target_miss_rate(percent):
    minhash = MinHash(percent)
    assert (
        1 - (percent / 100) ** minhash.rows_per_band
    ) ** minhash.bands <= minhash.miss_rate
    assert (
        minhash.minima / 2
        < minhash.least_agreement
        < minhash.minima * (percent - 8) / 100
    )
