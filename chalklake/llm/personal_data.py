"""Pseudonymise personal data (PII) with surrogates that keep texts natural and individuals distinguishable.

Covers email and IP addresses, names, and phone, card, bank account and social security numbers. Each entity
maps to the same surrogate throughout the corpus, regardless of formatting, and no two entities share one.
"""

from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from chalklake.execution import materialize
from chalklake.llm.entities import PREFILTER_PATTERN, find_mentions
from chalklake.llm.grouping import join_salted, with_unique_ids
from chalklake.llm.surrogates import match_format, generate_surrogate

_ENTITY_KEY = ["kind", "value"]
_SPAN = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_SPANS = pa.list_(pa.struct(_SPAN))
_MENTIONS = pa.list_(pa.struct({**_SPAN, "value": pa.string()}))
_REWRITTEN = pa.struct({"text": pa.string(), "surrogates": _SPANS})

# After this many attempts, assume real values exhaust the format's value space and allow collisions with them.
_MAX_STRICT_ATTEMPTS = 32


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in every row, returning `doc_id`, the rewritten `text` and `surrogates`.

    `surrogates` holds the `start`, `end` and `kind` of each replacement in the rewritten text.

    Output is deterministic for a given key and corpus. Keep the key secret, since it can be used to verify
    guesses of the original values. Null texts and texts without PII are returned unchanged. Rows with
    null or duplicate ids are each rewritten, and other columns are ignored.
    """

    @arrow_udf("boolean")
    def matches_prefilter(batch: pa.Array) -> pa.Array:
        return pc.match_substring_regex(batch, PREFILTER_PATTERN).fill_null(False)

    @arrow_udf(from_arrow_type(_MENTIONS))
    def extract_mentions(batch: pa.Array) -> pa.Array:
        return pa.array((find_mentions(text.as_py()) for text in batch), _MENTIONS)

    @arrow_udf(from_arrow_type(_REWRITTEN))
    def rewrite_texts(batch: pa.Array, replacements: pa.Array) -> pa.Array:
        pairs = zip(batch, replacements)
        return pa.array(
            (
                _apply_replacements(text.as_py(), spans.as_py() or [])
                for text, spans in pairs
            ),
            _REWRITTEN,
        )

    # Only texts that match the PII prefilter are fully scanned, materialized and shuffled.
    texts = docs.select("doc_id", "text")
    is_candidate = matches_prefilter("text")
    candidates = texts.where(is_candidate).withColumn("text", make_valid_utf8("text"))
    annotated = with_unique_ids(
        candidates.withColumn("mentions", extract_mentions("text"))
    )
    mentions = annotated.select("serial", inline("mentions"))
    replacements = (
        join_salted(mentions, assign_surrogates(mentions, key), _ENTITY_KEY, ["serial"])
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("start", "end", "kind", "surrogate"))).alias(
                "replacements"
            )
        )
    )
    rewritten = annotated.join(replacements, "serial", "left")
    rewritten = rewritten.select(
        "doc_id", rewrite_texts("text", "replacements").alias("new")
    )
    unchanged = texts.where(~is_candidate).withColumn(
        "surrogates", array().cast(from_arrow_type(_SPANS))
    )
    return rewritten.select("doc_id", "new.*").unionByName(unchanged)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a `surrogate` to each distinct (`kind`, `value`), checking for collisions across the whole table.

    A candidate is rejected if it is already assigned, is also generated for a smaller value, or equals a real
    value in the table. Given names do not identify an individual, so they may match any real value except
    their own. Rejected entities are retried with a new candidate.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = materialize(entities.select(*_ENTITY_KEY).dropna().distinct())
    real_values = pending.where(~col("kind").isin("female", "male")).toDF(
        "kind", "surrogate"
    )
    assigned = pending.withColumn("surrogate", col("value")).limit(0)
    for attempt in count():
        reserved = assigned.drop("value").union(
            real_values if attempt < _MAX_STRICT_ATTEMPTS else real_values.limit(0)
        )
        candidates = materialize(
            pending.withColumn(
                "surrogate", generate_candidates("kind", "value", lit(attempt))
            )
        )
        valid = candidates.where(col("surrogate") != col("value")).join(
            reserved, ["kind", "surrogate"], "anti"
        )
        accepted = materialize(
            valid.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "anti"))
        if pending.isEmpty():
            return assigned


def _apply_replacements(
    text: str, replacements: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, replacements):
        formatted = match_format(text[start:end], kind, surrogate)
        parts += [text[prev_end:start], formatted]
        spans.append((start + shift, start + shift + len(formatted), kind))
        prev_end = end
        shift = shift + len(formatted) - (end - start)
    return "".join(parts) + text[prev_end:], spans
