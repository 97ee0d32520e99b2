"""Parse whole CSV files stored in a string column, each with its own header.

Spark's CSV reader applies one header to all files and cannot number records, so the files are split
into records and fields with regular expressions, inside the JVM. The dialect is RFC 4180 with LF
or CRLF line endings; a byte-order mark and empty lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from chalklake.execution import prevent_inlining, is_small_scan
from chalklake.operators.alignment import ColumnSet

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def with_header(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Add a `header` array with the fields of each file's first record. It is empty for a null or empty file."""
    first_record = col("header")
    header = when(first_record != "", _split_fields(first_record)).otherwise(array())
    return files.withColumn("header", regexp_extract(text_col, _RECORD, 1)).withColumn(
        "header", prevent_inlining(header)
    )


def explode_records(files: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Explode each file's text into one row per record, with `record_no` and `fields`.

    The header is record 0. A file with no records produces one row with both columns null.
    """
    passthrough = [name for name in files.columns if name != text_col]
    records = files.select(
        *passthrough,
        posexplode_outer(regexp_extract_all(text_col, lit(_RECORD))).alias(
            "record_no", "record"
        ),
    )
    if is_small_scan(files):
        records = records.repartition(
            files.sparkSession.sparkContext.defaultParallelism
        )
    return records.select(
        *passthrough,
        "record_no",
        prevent_inlining(_split_fields(col("record"))).alias("fields"),
    )


def align_records(
    files: DataFrame, columns: ColumnSet, text_col: str = "csv_text"
) -> DataFrame:
    """Return one row per data record, mapping fields to `columns` by exact header name.

    The other columns of `files` and `record_no` come first. Short records are padded with nulls and
    extra fields are dropped. If a header name is duplicated, its first occurrence is used.
    """
    passthrough = [name for name in files.columns if name != text_col]
    positions = transform("header", lambda _, index: index)
    located = columns.locate(
        with_header(files, text_col), col("header"), positions
    ).select(*passthrough, text_col, "located")
    records = explode_records(located, text_col).filter(col("record_no") > 0)
    return columns.read(records, "fields", keep=[*passthrough, "record_no"])
