"""Operators return the same rows when the tasks reading their input fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext

from chalklake.llm import queries
from chalklake.llm.personal_data import replace_personal_data
from chalklake.llm.sharding import assign_shards
from chalklake.sources.tables import read_table
from tests.support.compare import assert_same_rows

OPERATORS = {
    "sharding": lambda docs_df: assign_shards(docs_df, 4),
    "packing": queries.packing_manifest,
    "surrogates": lambda docs_df: replace_personal_data(
        docs_df, b"made up for the test"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_output(spark, small_dir, name):
    def read_documents(failures):
        def fail_initial_attempts(batches):
            yield from batches
            if TaskContext.get().attemptNumber() < failures:
                raise OSError("executor lost")

        docs_df = read_table(spark, small_dir, "documents")
        return docs_df.repartition(3, "doc_id").mapInArrow(
            fail_initial_attempts, docs_df.schema
        )

    assert_same_rows(
        OPERATORS[name](read_documents(failures=1)),
        OPERATORS[name](read_documents(failures=0)),
    )
