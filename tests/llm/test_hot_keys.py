"""Test skew handling: a key with a third of all rows is spread across tasks without changing the result."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from chalklake.execution import materialize
from chalklake.llm import near_duplicates
from chalklake.llm.grouping import hot_keys, join_salted
from chalklake.llm.language_model import most_common
from tests.llm.corpus import make_documents_df, random_text
from tests.support.compare import assert_same_rows
from tests.support.plans import settings

NUM_TASKS = 16


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    """Disable auto-broadcast joins to simulate large tables, and AQE so it cannot split skewed partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**overrides, "spark.sql.shuffle.partitions": str(NUM_TASKS)}):
        yield


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def skewed_df(spark):
    """Build a DataFrame in which a third of the keys are 0, a third are null and the rest are unique."""
    row_id = col("id")
    return spark.range(3000).select(
        when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id).alias("key"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, how):
    left_df = skewed_df(spark)
    right_df = spark.range(4000).select(
        (col("id") % 2000).alias("key"), col("id").alias("value")
    )
    unsalted = left_df.join(right_df, "key", how)
    salted = join_salted(left_df, right_df, ["key"], ["id"], how)
    assert_same_rows(salted, unsalted)
    assert max_partition_share(salted) < 0.2 < 0.33 < max_partition_share(unsalted)


def test_only_hot_keys_are_salted(spark):
    assert_same_rows(hot_keys(skewed_df(spark), ["key"]), [(0, 22), (None, 22)])
    assert_same_rows(hot_keys(skewed_df(spark).limit(0), ["key"]), [])


def test_large_near_duplicate_group_is_verified_across_tasks(spark, monkeypatch):
    partition_shares = []
    star_components = near_duplicates.star_components

    def spy_star_components(edges):
        partition_shares.append(max_partition_share(edges))
        return star_components(edges)

    monkeypatch.setattr(near_duplicates, "star_components", spy_star_components)
    docs = materialize(
        make_documents_df(
            spark,
            [
                (doc_id, f"{random_text('crowd', 200)} {doc_id}")
                for doc_id in range(400)
            ],
        )
    )
    groups = near_duplicates.near_duplicate_groups(docs)
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 400)])
    assert partition_shares[0] < 0.2


@pytest.mark.parametrize(
    "rest", [[(f"w{i}", 2) for i in range(500)], [("y" * 10_000, 2)]]
)
def test_most_common_includes_long_frequent_words_and_bounds_broadcast_size(
    spark, rest
):
    frequent_words = [("the", 3000), ("=" * 200, 2000)]
    actual = most_common(
        spark.createDataFrame(frequent_words + rest, ["word", "seen"]), limit=100
    )
    assert set(actual["word"].to_pylist()) == {word for word, _ in frequent_words}
