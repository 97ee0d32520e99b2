"""Data quality metrics for a release, and the impact of quality issues on the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    length,
    lit,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from chalklake.functions.labels import GOOD_PCT, is_good, is_red
from chalklake.functions.numbers import percentage
from chalklake.functions.text import fold, named, strip
from chalklake.layers.silver import (
    build_silver,
    clean_rows,
    coded_rows,
    has_province,
    silver_order,
)
from chalklake.operators.cleaning import (
    COPY_COUNT,
    fingerprint_other_columns,
    dedupe_with_counts,
    dedupe_rows,
)
from chalklake.operators.columns import add_percentage
from chalklake.operators.reshape import unpivot_measures
from chalklake.operators.sets import collect_distinct_strings
from chalklake.schema import (
    CLEANED_COLUMNS,
    FACT_KEY,
    GOOD_LABELS,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    RED_LABELS,
    REGION_KEY,
    SCHOOL_CODE,
    SCHOOL_TYPE,
    UNKNOWN,
    KNOWN_LABELS,
)


def validity_rate(bronze: DataFrame) -> DataFrame:
    """Return a one-row summary of how many distinct Bronze rows have a province and therefore reach Silver."""
    counts = dedupe_rows(bronze, [PROVINCE]).agg(
        count("*").alias("distinct_rows"),
        count_if(has_province()).alias("valid_rows"),
        (count("*") - count_if(has_province())).alias("invalid_rows"),
    )
    return add_percentage(counts, "valid_rows", "distinct_rows", "validity_pct")


def dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return the raw rows excluded from Silver, with the `reason` and the number of `dropped_rows`.

    Of n duplicate rows, n - 1 are dropped as 'repeat'. The last is dropped as 'no_province' if it has no province.
    """
    drop_counts = create_map(
        lit("repeat"),
        col(COPY_COUNT) - 1,
        lit("no_province"),
        (~has_province()).cast("bigint"),
    )
    columns = [named(name) for name in bronze.columns]
    return (
        dedupe_with_counts(bronze, silver_order(bronze))
        .filter((col(COPY_COUNT) > 1) | ~has_province())
        .select(*columns, explode(drop_counts).alias("reason", "dropped_rows"))
        .filter(col("dropped_rows") > 0)
        .select("reason", *columns, "dropped_rows")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null, blank and exact distinct counts, maximum length and most frequent value.

    The table is scanned once, and only each task's partial counts per distinct value are shuffled.
    """
    value, frequency = col("value"), col("count")
    counts = (
        unpivot_measures(df, [], df.columns)
        .toDF("column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return counts.groupBy("column_name").agg(
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def duplicate_inflation(bronze: DataFrame) -> DataFrame:
    """Compare each district's Silver row count and good share with and without duplicates introduced by cleaning."""
    silver = build_silver(fingerprint_other_columns(bronze, CLEANED_COLUMNS))
    deduped = silver.groupBy(*silver.columns).count()
    copy_count = col("count")
    return deduped.groupBy(*REGION_KEY).agg(
        F.sum(copy_count).alias("silver_rows"),
        count("*").alias("distinct_rows"),
        (F.sum(copy_count) - count("*")).alias("surplus_rows"),
        percentage(
            F.sum(when(is_good(), copy_count).otherwise(0)), F.sum(copy_count)
        ).alias(GOOD_PCT),
        percentage(count_if(is_good()), count("*")).alias(f"{GOOD_PCT}_distinct"),
    )


def label_conflicts(bronze: DataFrame) -> DataFrame:
    """Find Silver facts with two or more known labels, and flag those labelled both good and red.

    Duplicates cannot create or hide a conflict, so detection needs only three columns. Conflicts are
    joined to per-fact counts rather than to rows, so a fact with many rows does not become a hot key.
    """
    is_labelled = col(LABEL) != UNKNOWN
    facts = collect_distinct_strings(
        coded_rows(clean_rows(bronze)).filter(is_labelled),
        FACT_KEY,
        KNOWN_LABELS,
        label=col(LABEL),
    )
    conflicts = facts.filter(col("label_count") > 1).withColumnRenamed(
        "label", "label_list"
    )
    return (
        coded_rows(build_silver(bronze, [*FACT_KEY, LABEL]))
        .filter(is_labelled)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("row_count"),
            (bool_or(is_good()) & bool_or(is_red())).alias("good_and_red"),
        )
        .join(conflicts, list(FACT_KEY))
        .select(*FACT_KEY, "row_count", "label_count", "label_list", "good_and_red")
    )


def label_vocabulary(bronze: DataFrame) -> DataFrame:
    """Return each Silver label with its row count, number of raw spellings and classification in the marts.

    A label is flagged as `missed` if only extra whitespace prevents it from counting as good or bad.
    """
    silver = clean_rows(
        dedupe_rows(bronze, [PROVINCE, LABEL]).withColumn("spelling", col(LABEL))
    )
    category = when(is_good(), "good").when(is_red(), "bad").otherwise("neither")
    return silver.groupBy(LABEL).agg(
        count("*").alias("row_count"),
        count_distinct("spelling").alias("spelling_count"),
        category.alias("counted_as"),
        ((category == "neither") & strip(LABEL).isin(*GOOD_LABELS, *RED_LABELS)).alias(
            "missed"
        ),
    )


def coverage_gaps(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find indicators that are required for a school's types but are 'absent' or 'unlabelled'."""
    applicable_types = array_distinct(transform("jenis_berlaku", fold))
    indicators_by_type = catalog.select(
        INDICATOR_CODE, explode(applicable_types).alias("type")
    )
    school_types = (
        silver.select(SCHOOL_CODE, fold(SCHOOL_TYPE).alias("type")).dropna().distinct()
    )
    required = school_types.join(indicators_by_type, "type").select(
        *FACT_KEY, lit(True).alias("required")
    )
    reported = coded_rows(silver).select(
        *FACT_KEY, (col(LABEL) != UNKNOWN).alias("labelled")
    )

    # Union and aggregate instead of an outer join, so partial aggregation reduces hot keys before the shuffle.
    has_label = bool_or("labelled")
    gaps = (
        required.unionByName(reported, allowMissingColumns=True)
        .groupBy(*FACT_KEY)
        .agg(
            bool_or("required"),
            when(has_label.isNull(), "absent")
            .when(~has_label, "unlabelled")
            .alias("gap"),
        )
        .dropna()
    )
    return gaps.join(catalog, INDICATOR_CODE).select(*FACT_KEY, INDICATOR, "gap")
