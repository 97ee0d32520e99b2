"""Tests that compare the distributed algorithms with brute-force results."""

import math
import tracemalloc
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sort_array

from chalklake.operators import matrices
from chalklake.operators.graph import connected_components
from chalklake.operators.itemsets import mine_frequent_itemsets
from chalklake.operators.neighbours import nearest_neighbours
from chalklake.operators.ranking import rank_by_percentage
from chalklake.operators.sets import collect_distinct_strings
from chalklake.plans.schools import indicator_correlations
from chalklake.plans.statements import load_statement
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import settings


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(1100, node) for node in range(1000, 1100)]
    pairs = [(2001, 2000), (2000, 2001), (2000, 2000), (3000, 3000), (None, 2000)]
    components_df = connected_components(
        spark.createDataFrame(chain + star + pairs, "a long, b long")
    )
    groups = [range(201), range(1000, 1101), range(2000, 2002)]
    assert_same_rows(
        components_df,
        [(node, group[0], len(group)) for group in groups for node in group],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(0)
    baskets = [sorted(rng.sample("abcdef", rng.randint(1, 6))) for _ in range(60)] + [
        ["g"]
    ] * 20
    counts = Counter(
        items
        for basket in baskets
        for size in range(1, 7)
        for items in combinations(basket, size)
    )
    items_df = spark.createDataFrame(
        [(idx, item) for idx, basket in enumerate(baskets) for item in basket]
    )
    itemsets_df = mine_frequent_itemsets(items_df, 15).select(
        sort_array("items"), "freq"
    )
    assert_same_rows(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 15],
    )


def _make_point_sets():
    rng = Random(0)
    scattered = [[rng.gauss(50, 10) for _ in range(3)] for _ in range(300)]
    return {
        "scattered": scattered,
        "a third at one point": scattered[:100]
        + [scattered[0]] * 50
        + [[0.0, 0.0, 1e6]],
        "a grid of ties": [
            [float(x), float(y), 0.0] for x in range(10) for y in range(10)
        ],
        "fewer than asked": scattered[:3],
        "alone": scattered[:1],
    }


@pytest.mark.parametrize("shape", _make_point_sets())
def test_nearest_neighbours_are_exact(spark, shape):
    points = {
        f"{idx:03d}": point for idx, point in enumerate(_make_point_sets()[shape])
    }
    expected = []
    for point_id, point in points.items():
        neighbours = sorted(
            (math.dist(point, points[other]), other)
            for other in points
            if other != point_id
        )
        expected += [
            (point_id, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], 1)
        ]
    actual = nearest_neighbours(
        spark.createDataFrame(points.items(), ["id", "point"]),
        k=5,
        dimensions=3,
        capacity=16,
    )
    assert_same_rows(actual, expected)


def test_ties_share_a_rank_and_leave_gaps(spark):
    rng = Random(0)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(301) / 3) for _ in range(400)
    ] + [("a", 50.0)] * 200

    def rank(value, peers):
        return 1 + sum(other > value for _, other in peers)

    ranked_df = rank_by_percentage(
        spark.createDataFrame(rows, ["team", "pct"]), "pct", inner=["team"], overall=[]
    )
    expected = [
        (team, pct, rank(pct, [row for row in rows if row[0] == team]), rank(pct, rows))
        for team, pct in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_collect_distinct_strings_combines_common_and_rare_values(spark):
    df = spark.createDataFrame(
        [(1, "d"), (1, "b"), (1, "d"), (2, "c"), (2, "d"), (2, ""), (2, "b"), (3, None)]
    )
    result_df = collect_distinct_strings(df, ["_1"], {"b", "d"}, letters=col("_2"))
    assert_same_rows(
        result_df.select("_1", "letters", "letters_count"),
        [(1, "b|d", 2), (2, "|b|c|d", 4), (3, None, 0)],
    )


def test_correlations_are_independent_of_batch_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(matrices, "CELLS_PER_MATRIX", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = indicator_correlations(spark, awkward_dir).toArrow()
    assert_same_rows(
        actual, run_sql(load_statement("indicator_correlations"), awkward_dir)
    )


def test_high_cardinality_codes_fit_in_task_memory():
    cells = [
        (school, code, 1.0)
        for school in range(10_000)
        for code in ("A.1", f"stray {school}")
    ]
    batch = pa.record_batch(list(zip(*cells)), names=["owner", "item", "value"])
    tracemalloc.start()
    pair_count = sum(
        len(paired_items) for _, paired_items, _ in matrices._iter_matrix_rows(batch)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pair_count == 20_001
    assert peak_bytes < 20_000_000
