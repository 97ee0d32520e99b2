"""Record linkage across releases for schools that have no code.

Names are matched through their deletion neighbourhoods: two names differ by a word or a letter if
they are equal once it is deleted. Matching is therefore an equi-join, and candidates are aggregated
to one row per key first, so schools are never compared pairwise, even for very common names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substr,
    to_json,
    when,
)

from chalklake.analysis.identity import IDENTITY
from chalklake.analysis.releases import IS_NEW, union_releases
from chalklake.execution import materialize
from chalklake.functions.text import empty_to_null, fold
from chalklake.operators.ranking import top_k_per_group
from chalklake.schema import (
    DISTRICT,
    PROVINCE,
    SCHOOL_CODE,
    SCHOOL_NAME,
    SCHOOL_TYPE,
    UNKNOWN,
)

# Name matching rules, highest priority first.
RULES = ("same_name", "word_added_or_dropped", "one_typo")

_RECORD = (IS_NEW, *IDENTITY)
_MAX_DISTRICT_EDITS = 3
_ANY_TYPE = "*"

# Match on province and district, or on either alone, because provinces get split and district names get misspelled.
_OWN_REGION, _SAME_DISTRICT, _SAME_PROVINCE = range(3)

# Name variants: the full name, one word deleted, or one letter deleted.
_WHOLE, _LESS_WORD, _LESS_LETTER = range(3)
# Candidate variants that each variant may match. Names that both need a word deleted are different schools.
_COMPATIBLE_VARIANTS = [
    [_WHOLE, _LESS_WORD, _LESS_LETTER],
    [_WHOLE],
    [_WHOLE, _LESS_LETTER],
]


def _most_frequent(col_name: str) -> Column:
    return F.max(when(col(col_name).isNotNull(), struct("count", col_name)))[
        col_name
    ].alias(col_name)


def _school_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per release, location and name, with its most frequent code and type and name tokens (`words`)."""
    # Expand abbreviations such as 'SDN' and 'SMPN' to the school type followed by 'Negeri'.
    expanded_name = regexp_replace(
        SCHOOL_NAME, r"\b(sd|smp|sma|smk|slb)n\b", "$1 negeri"
    )
    return (
        union_releases(old, new)
        .filter(col(SCHOOL_NAME) != UNKNOWN)
        .groupBy(
            *_RECORD, SCHOOL_CODE, empty_to_null(fold(SCHOOL_TYPE)).alias(SCHOOL_TYPE)
        )
        .count()
        .groupBy(*_RECORD)
        .agg(
            _most_frequent(SCHOOL_CODE),
            _most_frequent(SCHOOL_TYPE),
            F.sum("count").alias("row_count"),
        )
        .withColumn("words", regexp_extract_all(expanded_name, lit(r"(\p{L}+|\p{N}+)")))
    )


def _explode_name_variants(records: DataFrame) -> DataFrame:
    """Return one row per record and name variant, with its `form` and space-free `text`. Numbers are never deleted."""
    base_df = records.withColumn("text", array_join("words", "")).filter(
        col("text") != ""
    )
    position = col("at")
    word_deletions = (
        base_df.select("*", posexplode("words").alias("at", "word"))
        .filter(~col("word").rlike(r"\p{N}"))
        .withColumn(
            "text",
            array_join(F.filter("words", lambda _, index: index != position), ""),
        )
    )
    letter_deletions = (
        base_df.withColumn("at", explode(sequence(lit(1), length("text"))))
        .filter(~substr("text", position, lit(1)).between("0", "9"))
        .withColumn("text", overlay("text", lit(""), position, 1))
    )
    variants = {
        _WHOLE: base_df,
        _LESS_WORD: word_deletions,
        _LESS_LETTER: letter_deletions,
    }
    full_names, *deletions = [
        df.select(*base_df.columns, lit(form).alias("form"))
        for form, df in variants.items()
    ]
    return full_names.union(deletions[0]).union(deletions[1]).drop("words")


def _explode_location_scopes(records: DataFrame) -> DataFrame:
    """Return one row per record and `scope`, skipping scopes whose location key (`place`) is unknown."""

    def location_key(col_name: str) -> Column:
        normalized = regexp_replace(
            col_name, r"\Aprov(?:insi)?\b|(?<=\Akab)upaten|[^\p{L}\p{N}]", ""
        )
        return when(col(col_name) != UNKNOWN, normalized)

    keys = array(
        concat(location_key(PROVINCE), lit("/"), location_key(DISTRICT)),
        location_key(DISTRICT),
        location_key(PROVINCE),
    )
    return records.select("*", posexplode(keys).alias("scope", "place")).filter(
        col("place").isNotNull()
    )


def link_uncoded_schools(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per school without a code in either release, with its match in the other release.

    A candidate must have the same type and a name that matches under one of `RULES`. Candidates in the
    same province and district are preferred. The fallback is a district of the same name, or the same
    province with an unknown or similarly spelled district. The highest-priority rule with candidates
    determines `status`: 'linked' for one school and 'ambiguous' for several. Schools with no candidates
    are 'unmatched'. The `linked_` columns are populated only for linked schools.
    """
    records = materialize(_school_records(old, new))
    uncoded = records.filter(col(SCHOOL_CODE).isNull())
    name_keys = ["in_new", "sought_form", "text"]
    join_keys = [*name_keys, "scope", "place", "type"]

    lookups = materialize(
        _explode_name_variants(uncoded)
        .withColumn("sought_form", explode(get(lit(_COMPATIBLE_VARIANTS), "form")))
        .select(
            *_RECORD,
            (~col(IS_NEW)).alias("in_new"),
            "sought_form",
            "text",
            coalesce(SCHOOL_TYPE, lit(_ANY_TYPE)).alias("type"),
            greatest("form", "sought_form").alias("rule"),
        )
    )
    # Treat records that share a code as spelling variants of the same school.
    school_id = coalesce(SCHOOL_CODE, to_json(array(*IDENTITY)))
    candidates = materialize(
        _explode_name_variants(records)
        .withColumnsRenamed({IS_NEW: "in_new", "form": "sought_form"})
        .join(lookups, name_keys, "left_semi")
        .transform(_explode_location_scopes)
        .withColumn("type", explode(array_compact(array(SCHOOL_TYPE, lit(_ANY_TYPE)))))
        .groupBy(*join_keys, col(DISTRICT).alias("found_district"))
        .agg(
            F.min(school_id).alias("first_school"),
            F.max(school_id).alias("last_school"),
            F.max(struct("row_count", *IDENTITY, SCHOOL_CODE)).alias("found"),
        )
    )

    districts = (col(DISTRICT), col("found_district"))
    is_district_compatible = (
        (col("scope") != _SAME_PROVINCE)
        | array_contains(array(*districts), UNKNOWN)
        | (levenshtein(*districts, _MAX_DISTRICT_EDITS) >= 0)
    )
    matches = (
        _explode_location_scopes(lookups)
        .join(candidates, join_keys)
        .filter(is_district_compatible)
        .groupBy(*_RECORD, "rule", "scope")
        .agg(
            (F.min("first_school") == F.max("last_school")).alias("is_single"),
            F.max("found").alias("found"),
        )
    )
    best_matches = top_k_per_group(
        matches, _RECORD, [col("scope") != _OWN_REGION, "rule", "scope"], 1, "strength"
    )
    unique_match = when(col("is_single"), col("found"))
    status = (
        when(col("is_single"), "linked")
        .when(~col("is_single"), "ambiguous")
        .otherwise("unmatched")
    )
    return uncoded.join(best_matches, list(_RECORD), "left").select(
        when(col(IS_NEW), "new").otherwise("old").alias("release"),
        *IDENTITY,
        SCHOOL_TYPE,
        "row_count",
        status.alias("status"),
        get(lit(list(RULES)), "rule").alias("rule"),
        *(
            unique_match[name].alias(f"linked_{name}")
            for name in (*IDENTITY, SCHOOL_CODE)
        ),
    )
