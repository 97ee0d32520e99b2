"""Frequent itemset mining with MLlib's parallel FP-growth."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, count

from chalklake.execution import materialize, task_count


def mine_frequent_itemsets(df: DataFrame, min_baskets: int) -> DataFrame:
    """Return every itemset (`items`) with a `freq` of at least `min_baskets`, given distinct (basket, item) rows."""
    df = df.toDF("basket", "item").dropna()
    frequent_items = materialize(
        df.groupBy("item")
        .agg(count("*").alias("freq"))
        .filter(col("freq") >= min_baskets)
    )
    if frequent_items.isEmpty():
        return frequent_items.select(array("item").alias("items"), "freq")

    # Frequent itemsets contain only frequent items, so prune the rest to bound the basket size.
    grouped = (
        df.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    baskets = materialize(grouped.select("items"))
    # FP-growth takes support as a fraction; subtracting 0.5 makes it round up to exactly `min_baskets`.
    min_support = (min_baskets - 0.5) / baskets.count()
    return (
        FPGrowth(minSupport=min_support, numPartitions=task_count(baskets.sparkSession))
        .fit(baskets)
        .freqItemsets
    )
