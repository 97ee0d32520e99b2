"""Tests for the row, column and reshape operators."""

import pytest
from pyspark.sql.functions import lit

from chalklake.errors import SchemaError
from chalklake.functions.text import heading_to_column_name
from chalklake.operators import cleaning, columns, reshape
from chalklake.operators.joins import join_null_safe
from tests.support.compare import assert_same_rows, collect_sorted_rows


def test_cleaning_skips_missing_and_unrelated_columns(spark):
    df = spark.createDataFrame(
        [(" É\t ", " X "), ("  ", ""), (None, None)], ["provinsi", "catatan"]
    )
    cleaned_df = df.transform(cleaning.standardize_text).transform(
        cleaning.fill_missing
    )
    assert_same_rows(
        cleaned_df, [("é\t", " X "), ("tidak diketahui", ""), ("tidak diketahui", None)]
    )
    assert collect_sorted_rows(cleaning.drop_unknown_keys(cleaned_df)) == [
        ("é\t", " X ")
    ]


def test_dedupe_treats_nulls_as_equal_but_distinct_from_empty_strings(spark):
    rows = [("a", None), (None, "a"), ("a", "")]
    assert_same_rows(
        cleaning.dedupe_rows(spark.createDataFrame(rows * 2, "x string, y string")),
        rows,
    )


def test_dedupe_distinguishes_rows_by_dropped_columns(spark):
    dropped_values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = spark.createDataFrame(
        [("k", *pair) for pair in dropped_values * 2],
        "`k.1` string, x string, `y``z` string",
    )
    assert_same_rows(
        cleaning.dedupe_rows(df, keep=["k.1"]), [("k",)] * len(dropped_values)
    )
    assert cleaning.dedupe_rows(df, keep=df.columns).count() == len(dropped_values)


def test_invalid_casts_return_null(spark):
    df = spark.createDataFrame([("007", "1,5"), ("x", "1.5")], ["a.b", "c"])
    assert_same_rows(
        cleaning.cast_columns(df, {"a.b": "int", "c": "double"}),
        [(7, None), (None, 1.5)],
    )


def test_column_names_and_headings_normalize_identically(spark):
    names = {
        "Label Capaian 2025": "label_capaian",
        "Kab./Kota": "kab._kota",
        "-Nilai 2025 Akhir": "nilai__akhir",
    }
    assert columns.normalize_names(
        spark.createDataFrame([(1, 2, 3)], list(names))
    ).columns == list(names.values())
    headings_df = spark.createDataFrame(list(names), "string")
    assert (
        dict(
            collect_sorted_rows(
                headings_df.select("value", heading_to_column_name("value"))
            )
        )
        == names
    )


def test_column_name_collision_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="label"):
        columns.normalize_names(
            spark.createDataFrame([(1, 2)], ["Label", "Label 2025"])
        )


def test_ensure_column_applies_default_only_when_column_is_missing(spark):
    df = spark.createDataFrame([(None,)], "provinsi string")
    assert collect_sorted_rows(columns.ensure_column(df, "provinsi", lit("x"))) == [
        (None,)
    ]
    assert collect_sorted_rows(columns.ensure_column(df, "other", lit("x"))) == [
        (None, "x")
    ]


def test_extract_code_splits_on_first_space_only(spark):
    cases = [
        ("A.1 Literasi dasar", "A.1"),
        ("A.1\nLiterasi dasar", "A.1\nLiterasi"),
        ("A.1", "A.1"),
        (None, None),
    ]
    assert_same_rows(
        columns.extract_code(
            spark.createDataFrame([case[:1] for case in cases], ["indikator"])
        ),
        cases,
    )


def test_union_matches_columns_by_name_and_casts_conflicting_types_to_string(spark):
    first_df = spark.createDataFrame([(1, 5)], ["a", "b"])
    second_df = spark.createDataFrame([("x",)], ["b"])
    assert_same_rows(
        columns.union_sheets([first_df, second_df, first_df]),
        [(1, "5"), (None, "x"), (1, "5")],
    )


def test_unpivot_keeps_nulls_and_splits_names_on_first_pipe(spark):
    wide_df = spark.createDataFrame(
        [("k", 1.5, None)], "`No.` string, `A.1|Nilai` double, `A.2|a|b` string"
    )
    long_df = reshape.split_key(
        reshape.unpivot_measures(wide_df, ["No."], wide_df.columns[1:])
    )
    assert_same_rows(long_df, [("k", "1.5", "A.1", "Nilai"), ("k", None, "A.2", "a|b")])


@pytest.mark.parametrize("partitions", [1, 5])
def test_pivot_takes_first_non_null_value_regardless_of_partitioning(spark, partitions):
    valid_rows = [
        ("k", "x", "z", 2),
        ("k", "x", None, 1),
        ("k", "x", "a", 3),
        ("k", "y", "b", 3),
    ]
    dropped_rows = [(None, "x", "c", 1), ("valueless", "unused", None, 1)]
    long_df = spark.createDataFrame(
        valid_rows + dropped_rows, ["k.1", "name", "value", "at"]
    ).repartition(partitions)
    wide_df = reshape.pivot_first(long_df, ["k.1"], "name", "value", "at")
    assert (wide_df.columns, collect_sorted_rows(wide_df)) == (
        ["k.1", "x", "y"],
        [("k", "z", "b")],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df, right_df = (
        spark.createDataFrame([(None, 1), ("a", 2)], ["key", name]) for name in "lr"
    )
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"]), [(None, 1, 1), ("a", 2, 2)]
    )
