"""Jobs with exact results must match their reference SQL on typical, edge-case and empty tables."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from chalklake.execution import materialize
from chalklake.plans.statements import load_statement
from tests.support.plans import get_physical_plan

UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|InMemoryTableScan"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, original_write = [], DataFrame.write.fget

    def write_spy(df):
        plans.append(df._jdf.queryExecution().simpleString())
        return original_write(df)

    monkeypatch.setattr(DataFrame, "write", property(write_spy))
    return plans


def find_unscalable_operators(result_df, written_plans):
    return re.findall(
        UNSCALABLE_OPERATOR_PATTERN,
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


def test_detects_cross_join_before_write(spark, written_plans):
    assert find_unscalable_operators(
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))),
        written_plans,
    )
