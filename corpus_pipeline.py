"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output and the input table directory. All stages but
the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from chalklake.execution import scratch_folder, scratch_scope
from chalklake.llm import (
    decontamination,
    near_duplicates,
    quality,
    queries,
    secret_scan,
)
from chalklake.session import create_session
from chalklake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the default quality policy, including null and empty texts. Rules apply per row."""
    return quality.drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id or no words are not grouped."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item. Keep null texts."""
    _, matches = queries.find_benchmark_matches(docs, sf_dir)
    return decontamination.drop_contaminated(docs, matches)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for redacted texts. No rows are dropped."""
    redacted = secret_scan.redact_secrets(docs, queries.train_starter_forest(spark))
    redacted_length = when(
        col("text").contains(secret_scan.PLACEHOLDER), length("text")
    )
    return redacted.withColumn("n_chars", coalesce(redacted_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. A null text yields only the EOS token."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        # Clean up each stage's intermediate tables as soon as its output is written.
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.data_dir).write.parquet(arguments.output)
