"""Entity resolution for schools: group codes that refer to the same school and detect reassigned codes."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, isnotnull, struct

from chalklake.analysis.releases import IS_NEW, union_releases, in_new, in_old
from chalklake.execution import materialize
from chalklake.functions.text import clean
from chalklake.operators.graph import with_components
from chalklake.operators.ranking import top_k_per_group
from chalklake.schema import REGION_KEY, SCHOOL_CODE, SCHOOL_NAME, UNKNOWN

IDENTITY = (*REGION_KEY, SCHOOL_NAME)


def _has_identity() -> Column:
    return ~array_contains(array(*IDENTITY), UNKNOWN)


def identity_groups(tables: Sequence[DataFrame]) -> DataFrame:
    """Return every school code in the given raw or cleaned tables, with its group's smallest code and size.

    Codes are linked when they share a province, district and name, and each group is a connected
    component. Each code is linked only to the smallest code for its identity, so n codes with the
    same identity produce n edges rather than n * n.
    """
    combined = reduce(
        DataFrame.union, (table.select(SCHOOL_CODE, *IDENTITY) for table in tables)
    )
    school_codes = materialize(
        combined.filter(col(SCHOOL_CODE).isNotNull())
        .withColumns({name: clean(name) for name in IDENTITY})
        .distinct()
    )
    shared_identities = (
        school_codes.filter(_has_identity())
        .groupBy(*IDENTITY)
        .agg(F.min(SCHOOL_CODE).alias("first_code"), count("*").alias("codes"))
        .filter(col("codes") > 1)
    )
    edges = school_codes.join(materialize(shared_identities), list(IDENTITY)).select(
        SCHOOL_CODE, "first_code"
    )
    return with_components(
        school_codes.select(SCHOOL_CODE).distinct(),
        SCHOOL_CODE,
        edges,
        "group_code",
        "group_size",
    )


def _map_new_to_old_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Map each code in the new release to its school's identity and `old_code`, if any.

    Conflicts from erroneous rows and rare spellings are resolved by frequency: each identity takes
    its most frequent code, and each code takes its most frequent identity.
    """
    code_counts = (
        union_releases(old, new)
        .filter(isnotnull(SCHOOL_CODE) & _has_identity())
        .groupBy(*IDENTITY, IS_NEW, SCHOOL_CODE)
        .count()
    )
    sort_key = struct((-col("count")).alias("rarity"), SCHOOL_CODE)
    identities = (
        code_counts.groupBy(*IDENTITY)
        .agg(
            F.min(in_new(sort_key)).alias("new"),
            F.min(in_old(sort_key))[SCHOOL_CODE].alias("old_code"),
        )
        .filter(isnotnull("new"))
        .select(*IDENTITY, "new.*", "old_code")
    )
    return top_k_per_group(
        identities, [SCHOOL_CODE], ["rarity", *IDENTITY], 1, "place"
    ).drop("rarity", "place")


def find_reassigned_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find schools whose code in the old release belongs to a different school in the new release.

    Recoded schools whose old code is no longer in use are excluded. When a code column is misaligned,
    each school gets the next school's code, forming a chain. `chain_code` is the smallest code in the
    chain and `chain_size` is its number of codes.
    """
    schools = materialize(_map_new_to_old_codes(old, new))
    in_use = schools.select(col(SCHOOL_CODE).alias("old_code"))
    recoded = materialize(
        schools.filter(col("old_code") != col(SCHOOL_CODE)).join(
            in_use, "old_code", "left_semi"
        )
    )
    chains = with_components(
        recoded,
        SCHOOL_CODE,
        recoded.select(SCHOOL_CODE, "old_code"),
        "chain_code",
        "chain_size",
    )
    return chains.select(SCHOOL_CODE, *IDENTITY, "old_code", "chain_code", "chain_size")
