"""Match reported locations and indicators to the official reference tables.

Only distinct names are compared, so the cost of matching does not grow with the row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    sequence,
    struct,
    when,
)

from chalklake.functions.labels import TOTAL, label_counts, summed_label_counts
from chalklake.functions.text import fold, leading_code, strip
from chalklake.layers.gold import with_good_share
from chalklake.operators.cleaning import dedupe_rows, fill_missing, standardize_text
from chalklake.schema import (
    DISTRICT,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    REGION_KEY,
    UNKNOWN,
)

MAX_EDITS = 3


def _with_nearest_district(
    locations: DataFrame, province_col: str, register: DataFrame, max_edits: int
) -> DataFrame:
    """Add `district_id`, `official_name` and `edit_distance` to distinct locations, matching within `province_col`.

    A name is compared only with official names whose length differs by at most `max_edits`.
    """
    length = F.length(fold(DISTRICT))
    official_districts = register.select(
        fold(PROVINCE).alias(province_col),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
        "district_id",
        col(DISTRICT).alias("official_name"),
    )
    distance = levenshtein(DISTRICT, fold("official_name"), max_edits)
    candidate = when(
        distance >= 0,
        struct(distance.alias("edit_distance"), "district_id", "official_name"),
    )
    return (
        locations.withColumn("length", F.length(nullif(DISTRICT, lit(UNKNOWN))))
        .join(official_districts, [province_col, "length"], "left")
        .groupBy(*locations.columns)
        .agg(F.min(candidate).alias("match"))
        .select(
            *locations.columns,
            "match.district_id",
            "match.official_name",
            "match.edit_distance"
        )
    )


def match_district_names(
    silver: DataFrame, register: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Fuzzy match each reported district to the closest official name in its province, within `max_edits`.

    Ties are broken by the smallest `district_id`.
    """
    reported = (
        silver.filter(col(DISTRICT) != UNKNOWN)
        .groupBy(*REGION_KEY)
        .agg(count("*").alias("row_count"))
    )
    return _with_nearest_district(reported, PROVINCE, register, max_edits)


def _label_counts_by_location(bronze: DataFrame) -> DataFrame:
    """Count labels per location as in Silver, but keep unknown provinces and strip any whitespace from labels."""
    cleaned = (
        dedupe_rows(bronze, [*REGION_KEY, LABEL])
        .transform(standardize_text)
        .transform(fill_missing)
    )
    return (
        cleaned.withColumn(LABEL, strip(LABEL))
        .groupBy(*REGION_KEY)
        .agg(*label_counts())
    )


def _strip_province_prefix() -> Column:
    return regexp_replace(strip(PROVINCE), r"\Aprov(?:insi)?[. ]+", "")


def _with_official_province(locations: DataFrame, register: DataFrame) -> DataFrame:
    """Add `official_province` and the `rule` that matched it to each location."""
    reference = standardize_text(register)
    unique_province = when(F.min(PROVINCE) == F.max(PROVINCE), F.min(PROVINCE))
    name_lookup = reference.groupBy(_strip_province_prefix().alias("untitled")).agg(
        unique_province.alias("by_name")
    )
    district_lookup = reference.groupBy(DISTRICT).agg(
        unique_province.alias("by_district")
    )
    rule = (
        when(col("by_name") == col(PROVINCE), "official")
        .when(isnotnull("by_name"), "by_name")
        .when(isnotnull("by_district"), "by_district")
    )
    return (
        locations.withColumn("untitled", _strip_province_prefix())
        .join(name_lookup, "untitled", "left")
        .join(district_lookup, DISTRICT, "left")
        .select(
            *locations.columns,
            coalesce("by_name", "by_district").alias("official_province"),
            rule.alias("rule")
        )
    )


def match_province_names(bronze: DataFrame, register: DataFrame) -> DataFrame:
    """Match each reported location to its `official_province`, including those Silver drops for a missing province.

    `rule` is 'official' for a name in the register, and 'by_name' for one that differs only by a
    prefix such as 'Prov.' or by whitespace. It is 'by_district' for a code, a blank or any other
    name whose district exists in exactly one province. Otherwise both columns are null.
    """
    locations = _label_counts_by_location(bronze).select(
        *REGION_KEY, col(TOTAL).alias("row_count")
    )
    return _with_official_province(locations, register)


def official_performance(
    bronze: DataFrame, register: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Recompute the region performance mart with misspelled and missing location names corrected.

    Each distinct Bronze row is counted under its matching official district. `repaired_rows` counts
    the rows that the stored mart assigns elsewhere or omits. Unmatched rows are aggregated into one
    row with a null `district_id`. Extra whitespace in labels is ignored.
    """
    locations = _with_official_province(_label_counts_by_location(bronze), register)
    matched = _with_nearest_district(
        locations, "official_province", register, max_edits
    )
    is_repaired = isnotnull("district_id") & (
        (col("rule") != "official") | (col("edit_distance") > 0)
    )
    counts = matched.groupBy("district_id").agg(
        F.sum(when(is_repaired, col(TOTAL)).otherwise(0)).alias("repaired_rows"),
        *summed_label_counts()
    )
    return with_good_share(
        register.select("district_id", *REGION_KEY).join(counts, "district_id", "right")
    )


def match_indicators(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match reported codes and headings to the catalog, since the critical issue mart groups each variant separately.

    `status` is 'official', 'reworded' (correct code, different heading), 'malformed_code' (the code
    had to be extracted from a longer string) or 'not_in_catalog'.
    """
    official = catalog.select(
        col(INDICATOR_CODE).alias("official_code"),
        col(INDICATOR).alias("official_heading"),
    )
    code = coalesce(
        leading_code(INDICATOR_CODE), leading_code(INDICATOR), INDICATOR_CODE
    )
    status = (
        when(isnull("official_code"), "not_in_catalog")
        .when(~equal_null(INDICATOR_CODE, "official_code"), "malformed_code")
        .when(~equal_null(INDICATOR, "official_heading"), "reworded")
        .otherwise("official")
    )
    reported = silver.groupBy(INDICATOR_CODE, INDICATOR).agg(
        count("*").alias("row_count")
    )
    return reported.join(official, code == col("official_code"), "left").withColumn(
        "status", status
    )
