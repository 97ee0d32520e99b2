"""Round-trip tests for CSV, Parquet, keyed table and JDBC storage."""

import csv
import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from chalklake.errors import ChalklakeError
from chalklake.layers.bronze import read_bronze, store_bronze
from chalklake.layers.deliveries import land_bronze, landing_table
from chalklake.sources import files
from chalklake.sources.database import SETTING_PREFIX, Database, read_jdbc, write_jdbc
from chalklake.sources.keyed_table import KeyedTable
from chalklake.sources.storage import (
    LINE_END,
    read_csv,
    read_partitioned,
    write_csv,
    write_parquet,
    write_partitioned,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import list_data_files, list_province_partitions, settings

TEXTS = [
    "007",
    " padded ",
    'a,"b"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "é\xa0\t",
    "z" * 9000,
    "",
    None,
]


def test_csv_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, text) for text in TEXTS], "first string, last string"
    )
    assert write_csv(df, str(tmp_path)) == len(TEXTS)
    assert_same_rows(
        read_csv(spark, str(tmp_path), line_end=LINE_END, keep_empty=True), df
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), line_end=LINE_END), df.replace("", None)
    )


def test_bronze_round_trips_as_gzipped_csv(spark, lake):
    df = spark.createDataFrame(
        [(text, text) for text in TEXTS], "first string, last string"
    )
    assert store_bronze(df.coalesce(1), lake) == len(TEXTS)
    assert_same_rows(read_bronze(spark, lake, keep_empty=True), df)
    (file_name,) = list_data_files(lake.bronze)
    with gzip.open(
        f"{lake.bronze}/{file_name}", "rt", encoding="utf-8", newline=""
    ) as file:
        assert list(csv.reader(file)) == [
            ["first", "last"],
            *([text or ""] * 2 for text in TEXTS),
        ]


def test_read_bronze_supports_uncompressed_csv(spark, lake):
    df = spark.createDataFrame(
        [(text, text) for text in TEXTS], "first string, last string"
    )
    write_csv(df, lake.bronze)
    assert all(file_name.endswith(".csv") for file_name in list_data_files(lake.bronze))
    assert_same_rows(read_bronze(spark, lake, keep_empty=True), df)


def test_csv_type_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'code,share,comma\r\n007,1.10,"1,5"\r\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        ("007", "1.10", "1,5")
    ]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), infer_types=True)) == [
        (7, 1.1, "1,5")
    ]


def test_land_bronze_preserves_csv_values(spark, tmp_path, lake):
    (tmp_path / "raw.csv").write_text('provinsi,catatan\n 01 ,"a ""b""\nc"\n')
    assert land_bronze(spark, str(tmp_path / "raw.csv"), lake) == 1
    assert collect_sorted_rows(read_bronze(spark, lake)) == [(" 01 ", 'a "b"\nc')]


def test_quoted_newlines_and_ragged_records_are_landed_byte_for_byte(
    spark, tmp_path, lake
):
    # The last file intentionally contains invalid UTF-8.
    file_contents = {
        "a 50%.csv": b'provinsi,catatan\r\nx,"a\r\nb"\r\ny,c,surplus\r\n',
        "empty.csv": b"",
        "z.csv": b"\xff",
    }
    (tmp_path / "inbox").mkdir()
    for file_name, content in file_contents.items():
        (tmp_path / "inbox" / file_name).write_bytes(content)
    assert land_bronze(spark, str(tmp_path / "inbox"), lake) == 2
    assert (
        dict(
            collect_sorted_rows(
                landing_table(spark, lake).read().select("file_name", "content")
            )
        )
        == file_contents
    )
    assert collect_sorted_rows(
        read_bronze(spark, lake).select("provinsi", "catatan")
    ) == [("x", "a\r\nb"), ("y", "c")]
    assert collect_sorted_rows(spark.read.parquet(lake.report("ragged_records"))) == [
        ("a 50%.csv", 2, 2, ["y", "c", "surplus"])
    ]


@pytest.mark.parametrize("read", [read_csv, read_partitioned])
def test_reading_missing_dataset_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException):
        read(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(
    "keys", [["01", "1", "2"], ["a/b", "d.i. y", "é", "50%", "x=y", "tab\t"], []]
)
def test_partition_values_round_trip_as_strings(spark, tmp_path, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "number int, provinsi string")
    assert write_partitioned(df, str(tmp_path)) == len(keys)
    assert_same_rows(read_partitioned(spark, str(tmp_path)), df)


def test_non_ascii_partitions_require_utf8_locale(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame([(1, "é")], ["number", "provinsi"])
    write_partitioned(df, str(tmp_path))
    monkeypatch.setattr(files, "_file_name_encoding", lambda session: "US-ASCII")
    with pytest.raises(ChalklakeError, match="UTF-8"):
        read_partitioned(spark, str(tmp_path))
    with pytest.raises(ChalklakeError, match="UTF-8"):
        write_partitioned(df, str(tmp_path))
    assert list_province_partitions(str(tmp_path)) == {"é"}


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for keys in ("ab", "bc"):
            write_partitioned(
                spark.createDataFrame(list(enumerate(keys)), ["number", "provinsi"]),
                str(tmp_path),
            )
    assert list_province_partitions(str(tmp_path)) == {"b", "c"}
    assert len(list_data_files(str(tmp_path))) == 2


def test_write_parquet_overwrites_existing_data(spark, tmp_path):
    assert [write_parquet(spark.range(count), str(tmp_path)) for count in (5, 2)] == [
        5,
        2,
    ]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_write_jdbc_overwrites_table_and_preserves_strings(spark):
    database = Database.embedded(spark)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "number long, text string")
    write_jdbc(spark.range(3), database, "texts")
    write_jdbc(df, database, "texts")
    assert_same_rows(read_jdbc(spark, database, "texts"), df)
    assert read_jdbc(spark, database, "texts").filter("text = '007'").count() == 1


def test_write_jdbc_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    database = Database.embedded(spark)
    original_jdbc = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def write_and_retry_once(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if retry_modes:
            original_jdbc(writer, url, table, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_and_retry_once)
    write_jdbc(spark.range(3), database, "numbers")
    assert collect_sorted_rows(read_jdbc(spark, database, "numbers")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_database_loads_from_session_config_and_repr_hides_password(spark):
    assert Database.from_session(spark) is None
    # The JDBC URL and password are dummy test values.
    with settings(
        spark,
        {
            f"{SETTING_PREFIX}url": "jdbc:none:db",
            f"{SETTING_PREFIX}password": "made-up",
        },
    ):
        database = Database.from_session(spark)
    assert database == Database("jdbc:none:db", {"password": "made-up"})
    assert "made-up" not in repr(database)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        "name string, version int, value string",
        ["name"],
        ["version"],
    )


def upsert(table, *rows):
    table.upsert(table.spark.createDataFrame(rows, table.schema))


def test_upsert_keeps_highest_version_per_key(keyed):
    assert collect_sorted_rows(keyed.read()) == []
    upsert(keyed, ("a", 2, "second"), ("a", None, "undated"), ("b", 1, "first"))
    for _ in range(2):
        upsert(keyed, ("a", 1, "stale"), ("b", 2, "second"), ("c", None, "undated"))
    assert collect_sorted_rows(keyed.read()) == [
        ("a", 2, "second"),
        ("b", 2, "second"),
        ("c", None, "undated"),
    ]
    assert collect_sorted_rows(keyed.lookup("b")) == [("b", 2, "second")]


def test_upsert_does_not_rewrite_existing_files(keyed):
    upsert(keyed, *((str(i), 1, "old") for i in range(100)))
    files_before = list_data_files(keyed.path)
    upsert(keyed, *((str(i), 2, "new") for i in range(0, 100, 5)))
    assert files_before < list_data_files(keyed.path)
    assert keyed.versions_of(keyed.read()).count() == 120


def test_compaction_is_atomic(keyed, monkeypatch):
    for version in range(3):
        upsert(keyed, ("a", version, "value"), (str(version), 1, "value"))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "write_text", lambda *args: 1 / 0)
            keyed.compact()
        upsert(keyed, ("b", version, "value"))
        keyed.compact()
    assert collect_sorted_rows(keyed.versions_of(keyed.read())) == [
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("a", 2),
        ("b", 2),
    ]
