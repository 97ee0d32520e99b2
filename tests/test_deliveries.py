"""Tests for parsing, landing and loading delivered CSV files."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chalklake.errors import NothingToLoadError
from chalklake.layers import deliveries
from chalklake.layers.silver import read_silver
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import list_province_partitions
from tests.support.tables import csv_drops


def make_csv_drops_df(spark, *csv_texts):
    return spark.createDataFrame(csv_drops(*csv_texts))


_CSV_FIELD_STRATEGY = st.text('a ,"\\\r\né', max_size=6)
_CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.tuples(_CSV_FIELD_STRATEGY, _CSV_FIELD_STRATEGY), max_size=8),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_CSV_FILE_STRATEGY, min_size=10, max_size=20))
def test_csv_writer_output_round_trips(spark, files):
    csv_texts, expected = [], []
    for drop_id, (records, quoting) in enumerate(files, 1):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerows(
            [("b", "a"), *records]
        )
        csv_texts.append(buffer.getvalue())
        expected += [
            (drop_id, row_number, a or None, b or None)
            for row_number, (b, a) in enumerate(records, 1)
        ]
    assert_same_rows(
        deliveries.union_by_name(make_csv_drops_df(spark, *csv_texts), ["a", "b"]),
        expected,
    )


def test_columns_are_aligned_by_exact_header_name(spark):
    files_df = make_csv_drops_df(
        spark, "\ufeffa,A,a,b\n\n1,2,3\n4,5,6,7,8", "a,b", "", None
    )
    assert collect_sorted_rows(deliveries.union_by_name(files_df, ["a", "b"])) == [
        (1, 1, "1", None),
        (1, 2, "4", "7"),
    ]


def test_large_fields_and_files_are_not_truncated(spark):
    value = 'x"\n,' * 100_000
    long_field = 'a\n"' + value.replace('"', '""') + '"\nend'
    long_file = "a\r\n" + "".join(
        f'"{idx}\n""{idx}"""\r\n\r\n' for idx in range(30_000)
    )
    expected = [
        (1, 1, value),
        (1, 2, "end"),
        *((2, idx + 1, f'{idx}\n"{idx}"') for idx in range(30_000)),
    ]
    assert_same_rows(
        deliveries.union_by_name(
            make_csv_drops_df(spark, long_field, long_file), ["a"]
        ),
        expected,
    )


def test_malformed_quoting_does_not_affect_other_files(spark):
    # The first two files are intentionally malformed.
    records_df = deliveries.union_by_name(
        make_csv_drops_df(spark, 'a\n"never closed\n1', 'a\nx"y\n"', "a\nwhole"), ["a"]
    )
    assert collect_sorted_rows(records_df.filter("drop_id = 3")) == [(3, 1, "whole")]


def test_landing_preserves_bytes_and_overwrites_only_with_newer_file(spark, lake):
    csv_texts = ["old", '\ufeffa,"b\r\né', None]
    files_df = make_csv_drops_df(spark, *csv_texts).withColumn(
        "file_name", lit("../same name.csv")
    )
    for delivery_df in (files_df, files_df.filter("drop_id = 1"), files_df):
        deliveries.land_files(delivery_df, lake)
        landed_df = deliveries.landing_table(spark, lake).lookup("../same name.csv")
        assert collect_sorted_rows(landed_df.select("drop_id", "content")) == [
            (2, csv_texts[1].encode())
        ]
    assert spark.read.parquet(lake.landing, recursiveFileLookup=True).count() == 1


def test_load_keeps_extra_columns_and_quarantines_invalid_files(spark, lake):
    csv_texts = [
        "provinsi,No.\nUtara,1\nUtara,2",
        "No.,provinsi,catatan\n1,Utara,\n3, ,x",
        "Provinsi\nTimur",
        "",
        None,
    ]
    assert deliveries.load_silver(make_csv_drops_df(spark, *csv_texts), lake) == 2
    assert collect_sorted_rows(
        read_silver(spark, lake).select("provinsi", "`No.`")
    ) == [("utara", "1"), ("utara", "2")]
    assert list_province_partitions(lake.silver) == {"utara"}
    rejected_df = spark.read.parquet(lake.quarantine("csv_files")).select(
        "drop_id", "reason"
    )
    assert collect_sorted_rows(rejected_df) == [
        (3, "no_province_column"),
        (4, "empty_file"),
        (5, "empty_file"),
    ]


def test_nothing_is_written_if_no_file_is_accepted(spark, lake):
    with pytest.raises(NothingToLoadError):
        deliveries.load_silver(make_csv_drops_df(spark, "Provinsi\nTimur", None), lake)
    assert not Path(lake.root).exists()
