"""Test the prefix-filtered join against a brute-force sliding-window search."""

from random import Random

import pyarrow as pa
import pytest

from chalklake.llm import grouping, queries, sieve
from chalklake.llm.decontamination import (
    benchmark_passages,
    contamination_report,
    drop_contaminated,
    find_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import table, write_tables

BENCHMARK_TEXT = random_text("item", 30)


def items(*rows):
    return table(rows, item_id=pa.int64(), text=pa.string())


def benchmark_excerpt(start, end):
    return " ".join(BENCHMARK_TEXT.split()[start:end])


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = Random(0)
    repetitive_texts = [" ".join(rng.choices("xy", k=40)) for _ in range(20)]
    texts = [
        f"{random_text(1, 5)} {BENCHMARK_TEXT.upper().replace(' ', ',_')} {random_text(2, 5)} {benchmark_excerpt(3, 14)}",
        benchmark_excerpt(0, 9),
        f"{benchmark_excerpt(0, 10)} break {benchmark_excerpt(10, 25)}",
        "Très COURT, très court; TRÈS court",
        *repetitive_texts[2:],
    ]
    benchmark = items(
        *[(10, BENCHMARK_TEXT)] * 2,
        (9, benchmark_excerpt(5, 20)),
        (2, "très court"),
        (None, random_text("twice", 12)),
        (4, random_text("no id", 11)),
        (5, random_text("other", 3)),
        (6, None),
        (7, "?!"),
        *enumerate(repetitive_texts[:2], 100),
    )
    docs = make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]).toArrow()
    return write_tables(
        tmp_path_factory.mktemp("odd"), documents=docs, benchmark=benchmark
    )


@pytest.mark.parametrize(
    ("folder", "broadcast_rows", "cell_bits"),
    [("medium_dir", 100_000, 22), ("odd_dir", 0, 1)],
)
def test_benchmark_overlap_matches_reference_sql(
    spark, request, monkeypatch, folder, broadcast_rows, cell_bits
):
    monkeypatch.setattr(sieve, "MAX_CELL_BITS", cell_bits)
    monkeypatch.setattr(grouping, "BROADCAST_ROWS", broadcast_rows)
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(queries.reference_sql("benchmark_overlap"), data_dir)
    assert {True, False} == set(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_finds_all_windows_meeting_containment_threshold(spark):
    def make_shingles(words):
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}

    texts = [
        f"{random_text(1, 40)} {replace_words(BENCHMARK_TEXT, 7, 20)} {random_text(2, 9)}",
        benchmark_excerpt(0, 24),
        benchmark_excerpt(0, 20),
    ]
    texts.append(f"{benchmark_excerpt(15, 30)} {benchmark_excerpt(0, 15)}")
    expected = []
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(max(len(words) - 29, 1)):
            containment = (
                len(
                    make_shingles(words[start : start + 30])
                    & make_shingles(BENCHMARK_TEXT.split())
                )
                / 28
            )
            expected += [(doc_id, start, containment, False)] * (containment >= 0.7)
    passages = benchmark_passages(spark.createDataFrame(items((1, BENCHMARK_TEXT))))
    matches = find_passages(
        make_documents_df(spark, enumerate(texts)),
        passages,
        percent=70,
        shingle_words=3,
    )
    assert {row[0] for row in expected} == {0, 1, 3}
    assert_same_rows(
        matches.select("doc_id", "start", "containment", "verbatim"), expected
    )


def test_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_texts = [random_text("other", 31), random_text("no id", 30)]
    matches = find_passages(
        docs,
        benchmark_passages(
            spark.createDataFrame(items(*enumerate(benchmark_texts))), 10
        ),
    )
    decontaminated = drop_contaminated(docs, matches)
    assert decontaminated.columns == docs.columns
    assert_same_rows(
        decontaminated,
        [row for row in collect_sorted_rows(docs) if row[1] not in benchmark_texts],
    )


def test_empty_benchmark_reports_no_contamination(spark):
    docs = make_documents_df(spark, [(1, BENCHMARK_TEXT), (2, None)])
    passages = benchmark_passages(spark.createDataFrame(items()))
    report = contamination_report(docs, passages, find_passages(docs, passages))
    assert_same_rows(report, [(1, 30, 0, [], False), (2, 0, 0, [], False)])
