"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from chalklake.execution import materialize
from chalklake.llm import (
    decontamination,
    language_model,
    packing,
    quality,
    secret_scan,
    starter_labels,
)
from chalklake.llm.lattice import read_vocabulary
from chalklake.llm.minhash import MinHash
from chalklake.llm.near_duplicates import near_duplicate_groups
from chalklake.llm.personal_data import replace_personal_data
from chalklake.llm.sharding import assign_shards
from chalklake.llm.url_filter import Rule, classify_urls, train_url_model
from chalklake.sources.tables import read_table

SHARDS = 16
SEQUENCE_TOKENS = 1024
END_ID = 2
WINDOW_WORDS = 10
NEAR_DUPLICATE_MINHASH = MinHash(percent=85)

# File names relative to the directory in the TOKENIZER_DIR environment variable.
PACKING_TOKENIZER = "byte_bpe_50k.json"
SCORING_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Spark redacts configs with `secret` in their name from its logs. The demo key is public and provides no security.
SURROGATE_KEY_SETTING = "spark.chalklake.surrogates.secret"
DEMO_SURROGATE_KEY = "for trials only"


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by row count and stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    checksums_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(checksums_df, SHARDS).withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )
    return sharded_df.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "source"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a subword language model trained on 6/7 of the documents."""
    is_holdout = crc32(col("doc_id").cast("string")) % 7 == 2
    vocabulary = read_vocabulary(tokenizer_path(SCORING_VOCABULARY))
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, is_holdout
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical document."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_MINHASH
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the secrets in each document and report their offsets."""
    scanned_df = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), train_starter_forest(spark)
    )
    return scanned_df.withColumn("n_secrets", size("secrets"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    model = train_url_model(starter_labels.generate_labelled_urls(spark))
    return classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each document by replacing its PII with surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY).encode()
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), key
    )
    return pseudonymized_df.withColumn("n_replaced", size("surrogates"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule failures, and results under the base and standard policies."""
    metrics_df = materialize(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    evaluated_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.BASE.keeps(col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents")
    report_df = decontamination.contamination_report(
        docs, *find_benchmark_matches(docs, data_dir)
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def find_benchmark_matches(
    docs: DataFrame, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark's word n-grams and their verbatim matches in `docs`."""
    passages_df = decontamination.benchmark_passages(
        read_table(docs.sparkSession, data_dir, "benchmark"), WINDOW_WORDS
    )
    return passages_df, decontamination.find_passages(docs, passages_df).filter(
        "verbatim"
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize, chunk and pack `docs`, replacing each chunk's token ids with a checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_starter_forest(spark: SparkSession) -> secret_scan.Forest:
    return secret_scan.train_forest(starter_labels.generate_labelled_findings(spark))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the expected output of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
