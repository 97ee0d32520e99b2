"""Tests for scratch storage and concurrent Spark actions."""

from pathlib import Path
from threading import Barrier

import pytest

from chalklake import execution
from chalklake.errors import ChalklakeError
from chalklake.execution import (
    materialize,
    scratch_scope,
    shared_folder,
    run_concurrently,
)
from chalklake.sources import database
from tests.support.plans import list_data_files


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    shared_dir = shared_folder(spark)
    before = set(Path(shared_dir).iterdir()), list_data_files(shared_dir)
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert scoped_df.count() == 5
        assert list_data_files(shared_dir) > before[1]
    assert (set(Path(shared_dir).iterdir()), list_data_files(shared_dir)) == before
    assert outer_df.count() == 3


def test_actions_run_concurrently_and_return_results_in_order(spark):
    start_barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(2), lambda: count_rows(1)) == [
        2,
        1,
    ]


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    for module in (execution, database):
        monkeypatch.setattr(module, "is_local", lambda session: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    for get_shared_resource in (shared_folder, database.Database.embedded):
        with pytest.raises(ChalklakeError, match="every executor"):
            get_shared_resource(spark)
