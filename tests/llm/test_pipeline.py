"""End-to-end tests for the corpus pipeline stages. The secret token in the corpus is fake."""

import pyarrow as pa

import corpus_pipeline
from chalklake.execution import materialize
from chalklake.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import table, write_tables

BENCHMARK = table([(1, random_text("item", 20))], item_id=pa.int64(), text=pa.string())
SECRET_TEXT_TEMPLATE = random_text(5, 60) + ' token = "{}"'
ROWS = [
    (1, random_text(1, 100).upper()),
    (2, random_text(1, 100)),
    (3, replace_words(random_text(1, 100), 40)),
    (4, f"{random_text(4, 60)} {random_text('item', 12)}"),
    (5, SECRET_TEXT_TEMPLATE.format("9b0f3c6a41eb78aa29cbd7049c5e2391524f37a8")),
    *EDGE_CASE_ROWS,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=make_documents_df(spark, ROWS).toArrow(),
        benchmark=BENCHMARK,
    )
    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    (
        input_df,
        filtered_df,
        deduplicated_df,
        decontaminated_df,
        redacted_df,
        packed_df,
    ) = results

    def collect_ids(df):
        return sorted(row.doc_id or 0 for row in df.select("doc_id").collect())

    assert all(
        df.dtypes == input_df.dtypes
        for df in (filtered_df, deduplicated_df, decontaminated_df, redacted_df)
    )
    assert collect_ids(filtered_df) == [0, 2, 3, 4, 5, 9005, 9007, 9007, 9008, 9008]
    assert collect_ids(deduplicated_df) == [0, 2, 4, 5, 9005, 9007, 9008]
    assert (
        collect_ids(decontaminated_df)
        == collect_ids(packed_df.filter("piece = 0"))
        == [0, 2, 5, 9005, 9007, 9008]
    )
    text = SECRET_TEXT_TEMPLATE.format("[SECRET]")
    assert_same_rows(
        redacted_df.exceptAll(decontaminated_df).select("doc_id", "text", "n_chars"),
        [(5, text, len(text))],
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=make_documents_df(spark, []).toArrow(), benchmark=BENCHMARK
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir)) == []
