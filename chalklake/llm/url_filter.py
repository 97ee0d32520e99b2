"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams of host and path.

The model is fitted with MLlib and its weights are embedded in the query plan as a literal, so classifying
URLs takes a single pass of built-in functions, without a shuffle.
"""

import json
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from chalklake.execution import prevent_inlining, materialize
from chalklake.llm.expressions import array_sum, ascii_lower, training_sample

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class UrlModel(NamedTuple):
    """Linear model of the log odds of blocking a URL: an intercept and one weight per n-gram hash bucket."""

    intercept: float
    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = from_json(
            lit(json.dumps(self.weights, separators=(",", ":"))), "array<double>"
        )
        terms = transform(
            _ngram_hashes(host, path),
            lambda ngram: weights[pmod(F.hash(ngram), lit(len(self.weights)))],
        )
        return 1 / (1 + exp(-self.intercept - array_sum(terms, "double")))


def train_url_model(
    labelled_urls: DataFrame,
    buckets: int = 1 << 15,
    penalty: float = 1e-4,
    max_rows: int = 200_000,
    seed: int = 0,
) -> UrlModel:
    """Fit the model with an L2 `penalty` on at most `max_rows` rows of `url` and its `blocked` label.

    Rows with a null in either column are ignored. If either class is missing, the model predicts the
    smoothed fraction of blocked rows for every URL, which is 0.5 for an empty table.
    """
    sample = training_sample(
        labelled_urls.select("url", "blocked").dropna(), max_rows, seed
    )
    ngrams = sample.select(
        _ngram_hashes(*split_url("url")).alias("grams"),
        col("blocked").cast("double").alias("label"),
    )
    # For numeric terms, HashingTF picks the same bucket as Spark SQL's `hash`.
    examples = materialize(
        HashingTF(
            numFeatures=buckets, inputCol="grams", outputCol="features"
        ).transform(ngrams)
    )
    blocked_count, allowed_count = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not blocked_count or not allowed_count:
        return UrlModel(math.log((blocked_count + 1) / (allowed_count + 1)), [0.0])
    model = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=60, tol=1e-4
    ).fit(examples)
    return UrlModel(model.intercept, model.coefficients.toArray().round(4).tolist())


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matching `rule`, `verdict` and `block_probability` for every row.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, the
    verdict is `block` above `threshold` and `allow` otherwise. Rows are classified independently, so null
    and duplicate ids are preserved. Other columns are ignored.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted_rules
    ]
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.select("page_id", *split_url("url"))
        .withColumn(
            "block_probability", prevent_inlining(model.block_probability(host, path))
        )
        .withColumn("fit", coalesce(*rule_matches, lit(None).cast("array<string>")))
        .withColumns(
            {"rule": col("fit")[0], "verdict": coalesce(col("fit")[1], model_verdict)}
        )
        .select("page_id", "host", "path", "rule", "verdict", "block_probability")
    )


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` after the first `://`, and the `path`. Both are empty without a `://`."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash each distinct character n-gram, using separate namespaces for the host and the path."""
    parts = {
        "host": concat(lit("."), host, lit(".")),
        "path": concat(lower(path), lit("/")),
    }

    def hash_ngrams(part: str, length: int) -> Column:
        ngrams = regexp_extract_all(parts[part], lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    return array_distinct(
        concat(
            *(hash_ngrams(part, length) for part in parts for length in NGRAM_LENGTHS)
        )
    )
