"""Shards are balanced, contiguous, deterministic and stratified by source."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from chalklake.llm import queries
from chalklake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_physical_plan, settings


@pytest.fixture(scope="module")
def mixture(spark):
    """Return skewed data with one hot source, a null source, seven medium sources and 300 single-row sources."""
    source_expr = "CASE WHEN id < 2000 THEN -1 WHEN id < 2300 THEN NULL WHEN id < 4703 THEN id % 7 ELSE id END"
    return spark.range(5003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_preserve_source_distribution(mixture):
    rows = assign_shards(mixture, 16).collect()
    assert_balanced_and_contiguous(rows, 16)
    source_counts = Counter(row.source for row in rows)
    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    assert all(
        abs(source_shard_counts[source, shard] - n / 16) <= 2 + n / 400
        for source, n in source_counts.items()
        for shard in range(16)
    )
    assert (
        max(
            Counter(
                row.shard for row in rows if source_counts[row.source] == 1
            ).values()
        )
        < 40
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark, mixture):
    baseline = collect_sorted_rows(assign_shards(mixture, 5))
    with settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert collect_sorted_rows(assign_shards(mixture.repartition(7), 5)) == baseline
    assert collect_sorted_rows(assign_shards(mixture, 5, seed=1)) != baseline


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_get_slots_and_preserve_columns(spark, rows):
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("stale")), 16)
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)


def test_written_shards_are_sorted_by_slot(mixture, tmp_path):
    write_shards(assign_shards(mixture, 3), str(tmp_path / "shards"))
    for shard, size in enumerate([1668, 1668, 1667]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


def test_documents_are_sharded_without_python_udfs(spark, small_dir):
    sharded_df = queries.document_shards(spark, small_dir)
    assert "Python" not in get_physical_plan(sharded_df)
    texts = collect_sorted_rows(
        pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    rows = sharded_df.collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_and_contiguous(rows, 16)
