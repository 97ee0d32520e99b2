"""Small synthetic corpora for tests."""

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tests.support.tables import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    before bucket component count ends failures gaps kept length measured mentions n_words path rank row salt score
    scores serial shingle text_hash total values
""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int) -> str:
    """Generate `num_words` random words. Each seed gives a different, reproducible text."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, suffix: object = "") -> str:
    """Alter the words at `positions` by appending "x" and `suffix`."""
    return " ".join(
        f"{word}x{suffix}" if i in positions else word
        for i, word in enumerate(text.split())
    )


# Nulls, blanks, special characters, a very long text and word, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "ÉCOLE École\xa0école \x00 \x1c\x85 😀 字字\u3000 \u2028x \n\n"),
    (9005, random_text("long", 20_000)),
    (9006, "ab" * 10_000),
    (9007, random_text("twice", 30)),
    (9007, random_text("twice", 30)),
    (9008, random_text("one", 30)),
    (9008, random_text("other", 31)),
    (None, random_text("no id", 30)),
    (None, None),
    (-(2**63), "a"),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build documents from (id, text) pairs, with nulls in standard columns and extra columns to expose name collisions."""
    docs = spark.createDataFrame(table(rows, doc_id=pa.int64(), text=pa.string()))
    standard_columns = {
        "lang": lit(None).cast("string"),
        "source": when(col("doc_id") % 3 > 0, "web"),
        "n_chars": length("text").cast("long"),
    }
    return docs.withColumns(
        standard_columns
        | dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], lit("mine"))
    ).repartition(3)
