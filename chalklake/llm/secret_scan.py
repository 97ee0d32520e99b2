"""Secret detection: a broad regex extracts candidates, and a random forest filters out false positives.

The forest is trained with MLlib and compiled to a column expression, so a scan is a single pass of built-in
functions with no shuffle. A finding consists of a `value`, the context `before` and `after` it, and
the `path` of its document.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from chalklake.execution import prevent_inlining, materialize
from chalklake.functions.text import named
from chalklake.llm.expressions import cumulative_sum, training_sample

CONTEXT_CHARS = 40
PLACEHOLDER = "[SECRET]"

# Context keywords that indicate the type of a nearby value.
CREDENTIAL_KEYWORDS = "auth bearer credential key login pass pwd secret token".split()
IDENTIFIER_KEYWORDS = "build checksum commit digest etag hash id integrity md5 order request revision sha trace".split()
SAMPLE_KEYWORDS = "dummy example fake placeholder replace sample".split()

# Path keywords that distinguish sample files from real configuration.
SAMPLE_PATH_KEYWORDS = "doc example fixture mock readme sample spec test".split()
CONFIG_PATH_KEYWORDS = "conf credential deploy env prod secret setting".split()

# Words that are common in identifiers and placeholders but almost never occur in random keys.
DICTIONARY = """
    access account admin api application auth builder change client config connection context controller data
    default dummy environ example factory file get handler here index insert item key local main manager message
    model name password path private process project provider public read replace request response result sample
    secret server service session set settings string system test text token type update user util value your
""".split()

# Key prefixes of well-known providers.
ISSUER_PREFIXES = r"-----BEGIN|A[KS]IA[A-Z0-9]{16}$|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|hf_|[rs]k_live_|sk-|xox[abp]-"

# Match a private key through its END marker, even in a string literal. A truncated key ends with its Base64 body.
_KEY_MARKER_SUFFIX = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = (
    r"(?:Charset|Comment|DEK-Info|Proc-Type|Version): (?:(?!-----)[^\r\n\\])*+"
)
_BASE64 = "[A-Za-z0-9+/=]"
_WHITESPACE = r"(?:\s|\\++[rn])"
_COMPLETE_KEY_BODY = rf"(?:{_WHITESPACE}|{_KEY_HEADER}|{_BASE64}++|[\"']|\\++)*+-----END {_KEY_MARKER_SUFFIX}"
_TRUNCATED_KEY_BODY = rf"(?:{_WHITESPACE}++(?:{_KEY_HEADER}|{_BASE64}{{32,}}+))*+"
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_MARKER_SUFFIX}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})"
)

# The first lookbehind in _ASSIGNED_VALUE is a cheap precheck that skips the second for most words.
_CREDENTIAL_NAME = r"(?i:key|passwd|password|pwd|secret|token)"
_ASSIGNMENT_OPERATOR = r"[\"']?[ \t]{0,24}(?::=|=>|[=:])[ \t]{0,4}[\"']?"
_VALUE = r"(?<=\")[^\s\"]{8,}+(?=\")|(?<=')[^\s']{8,}+(?=')|(?![=>])[^\s\"',;]{8,}+"
_ASSIGNED_VALUE = rf"(?<=[\"']|[=:>][ \t]{{0,4}})(?<={_CREDENTIAL_NAME}{_ASSIGNMENT_OPERATOR})(?!{_WHITESPACE}*+-----BEGIN )(?:{_VALUE})"

_TOKEN_CHAR = "[A-Za-z0-9_+/-]"
_LONG_TOKEN = rf"(?={_TOKEN_CHAR}{{16}})(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++(?:==?(?![^\s\"',;]))?"
_URL_USER = r"://[^\s:/@]{0,32}:"
_URL_PASSWORD = rf"(?<=:)(?<={_URL_USER})[^\s/@]++(?=@)"
_JWT = rf"eyJ{_TOKEN_CHAR}{{8,}}+(?:\.{_TOKEN_CHAR}++){{2}}"
CANDIDATE_PATTERN = rf"{_PRIVATE_KEY}|(?<!{_TOKEN_CHAR})(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_JWT}|{_LONG_TOKEN})"


class Forest(NamedTuple):
    """A random forest whose trees are SQL expressions over a `features` array, returning 1 for a secret, else 0."""

    trees: Sequence[str]

    def scores(self, column: str) -> Column:
        """Return the fraction of positive votes for each feature array in an array-of-arrays column."""
        return expr(
            f"transform({column}, features -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def train_forest(
    findings_df: DataFrame,
    num_trees: int = 25,
    max_depth: int = 10,
    max_rows: int = 200_000,
    seed: int = 0,
) -> Forest:
    """Train a random forest on at most `max_rows` findings, using `is_secret` as the label.

    Findings with a null value or label are dropped, and a null path or context is treated as empty. If there
    is no training data, the returned forest classifies every candidate as a secret.
    """
    valid_df = findings_df.select(
        "path", "before", "value", "after", "is_secret"
    ).dropna(subset=["value", "is_secret"])
    train_df = training_sample(valid_df.fillna(""), max_rows, seed).select(
        array_to_vector(
            build_finding_features(*map(col, ("path", "before", "value", "after")))
        ).alias("features"),
        col("is_secret").cast("double").alias("label"),
    )
    train_df = materialize(train_df)
    if train_df.isEmpty():
        return Forest(["1"])
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(train_df)
    return Forest(
        [
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        ]
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the redacted `text`, `n_candidates` and the detected `secrets` for every row.

    A secret is a candidate that scores above `threshold`. It is reported as its zero-based `start` and
    `length` in code points of the original text, plus its `score`. A null text stays null and has no
    candidates, and a null path is treated as empty. Rows are scanned independently, so null and duplicate
    ids pass through. Other columns are ignored.
    """
    end_offsets = cumulative_sum(
        transform("values", lambda value, i: F.length(get("gaps", i)) + F.length(value))
    )

    def build_span(value: Column, i: Column) -> Column:
        start = get("ends", i) - F.length(value)
        length = F.length(value)
        return struct(
            start.alias("start"),
            length.alias("length"),
            get("scores", i).alias("score"),
        )

    return (
        _score_and_redact(docs, forest, path_col, threshold)
        .withColumn("ends", prevent_inlining(end_offsets))
        .select(
            "row.doc_id",
            "text",
            zeroifnull(array_size("values")).alias("n_candidates"),
            coalesce(
                F.filter(
                    transform("values", build_span), lambda span: span.score > threshold
                ),
                array(),
            ).alias("secrets"),
        )
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Return all rows and columns of `docs`, with `text` redacted as in `scan_secrets`."""
    columns = [
        col(name) if name == "text" else col("row")[name].alias(name)
        for name in docs.columns
    ]
    return _score_and_redact(docs, forest, path_col, threshold).select(*columns)


def build_finding_features(
    path: Column, before: Column, value: Column, after: Column
) -> Column:
    """Build the numeric feature array used to classify a finding."""
    length = greatest(F.length(value), lit(1))
    # Treat a preceding URL username or Basic auth header as equivalent to the keyword "password".
    before = regexp_replace(
        before, rf"(?:{_URL_USER}|(?i:authorization\W{{1,4}}basic ))\z", " password:"
    )
    before = regexp_replace(regexp_replace(before, ":=|=>", "="), r"[ \t]+", " ")

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_keyword(
        text: Column, keywords: Sequence[str], suffix: str = ""
    ) -> Column:
        return text.rlike(f"(?i)(?:{'|'.join(keywords)}){suffix}")

    adjacent_suffix = r"[a-z0-9]{0,4}[^a-z0-9]{1,6}\z"
    shape_features = [
        length,
        size(array_distinct(split(value, ""))) / least(length, lit(64)),
        *map(matches_per_char, ("[0-9]", "[A-Z]", "[_./-]", "(?i)[aeiou]")),
        value.rlike(r"\A[0-9a-fA-F]+\z"),
        value.rlike(rf"\A(?:{ISSUER_PREFIXES})"),
        value.rlike(r"\A[$<{%\[]"),
    ]
    transition_features = [
        matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        matches_per_char(r"(.)(?=\1)"),
    ]
    non_dictionary_text = regexp_replace(
        value, f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}", ""
    )
    path_features = [
        contains_keyword(path, SAMPLE_PATH_KEYWORDS),
        contains_keyword(path, CONFIG_PATH_KEYWORDS),
    ]
    context_features = [
        contains_keyword(before, CREDENTIAL_KEYWORDS),
        contains_keyword(before, CREDENTIAL_KEYWORDS, adjacent_suffix),
        contains_keyword(before, IDENTIFIER_KEYWORDS, adjacent_suffix),
        before.rlike(r"[=:] ?[\"']?\z"),
        contains_keyword(concat(before, after), SAMPLE_KEYWORDS, r"(?!\.[a-z])"),
    ]
    features = [
        *shape_features,
        *transition_features,
        1 - F.length(non_dictionary_text) / length,
        *path_features,
        *context_features,
    ]
    return array(*(feature.cast("double") for feature in features))


def _score_and_redact(
    docs: DataFrame, forest: Forest, path_col: str, threshold: float
) -> DataFrame:
    """Return each `row` with its candidate `values`, the `gaps` around them, their `scores` and the redacted `text`."""

    def build_features(value: Column, i: Column) -> Column:
        before = concat_ws("", get("gaps", i - 1), get("values", i - 1), get("gaps", i))
        after = concat_ws("", get("gaps", i + 1), get("values", i + 1))
        context_len = lit(CONTEXT_CHARS)
        return build_finding_features(
            col("path"), right(before, context_len), value, left(after, context_len)
        )

    def redact_segment(gap: Column, i: Column) -> Column:
        return concat_ws(
            "",
            gap,
            when(get("scores", i) > threshold, PLACEHOLDER).otherwise(get("values", i)),
        )

    passthrough = struct(*(named(name) for name in docs.columns if name != "text"))
    redacted = when(
        array_max("scores") > threshold,
        array_join(transform("gaps", redact_segment), ""),
    )
    return (
        docs.select(
            passthrough.alias("row"),
            "text",
            coalesce(named(path_col), lit("")).alias("path"),
        )
        .withColumn(
            "values",
            prevent_inlining(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0)),
        )
        .withColumn(
            "gaps",
            prevent_inlining(
                when(size("values") > 0, split("text", CANDIDATE_PATTERN))
            ),
        )
        .withColumn("findings", transform("values", build_features))
        .withColumn("scores", prevent_inlining(forest.scores("findings")))
        .withColumn("text", coalesce(redacted, "text"))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert one subtree of an MLlib debug string to SQL: a `Predict` leaf, or an `If`/`Else` with two subtrees."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
