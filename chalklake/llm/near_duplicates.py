"""Near-duplicate detection with MinHash LSH, without materializing all pairs in a bucket.

1. Texts with identical shingle sets are linked to the one with the lowest id, and only that one proceeds.
2. Each text is compared with the representative (lowest id, `first`) of each of its LSH buckets, first by
   signature and then by exact Jaccard similarity. This resolves a bucket of near-duplicates of any size
   in linear time, distributed across tasks.
3. Buckets with the same representative form a candidate group (`circle`). Groups that still span several
   connected components are split into block pairs of bounded size, in which the remaining pairs are
   compared. No candidate is dropped and no bucket is capped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from chalklake.execution import materialize, task_count
from chalklake.functions.text import named
from chalklake.llm.components import star_components
from chalklake.llm.grouping import (
    broadcast_if_small,
    hot_keys,
    join_salted,
    with_group_aggregates,
    with_unique_ids,
)
from chalklake.llm.minhash import HASH_VALUE_BYTES, SKETCH_SCHEMA, MinHash
from chalklake.operators.ranking import top_k_per_group

# Approximate limits on the bytes of text and the number of texts in each block of a block pair.
BLOCK_BYTES = 2 << 20
_BLOCK_TEXTS = 128


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign every row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's lowest id) and `kept` (true if the row has that id).

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts with no words are
    never matched. Rows with a null id are not matched either: they get a null component and are kept.
    Rows that share an id are treated as one document, linked to the matches of any of its texts. Other
    columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    exact_duplicates = materialize(
        _duplicates_by_key(
            valid_sketches.select("doc_id", "fingerprint"), "fingerprint"
        )
    )
    deduplicated = valid_sketches.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "fingerprint"], "anti"
    )
    bucket_members = _duplicates_by_key(
        deduplicated.select("doc_id", _lsh_buckets(minhash)), "bucket"
    )
    candidate_pairs = materialize(bucket_members.select("doc_id", "first").distinct())
    endpoints = candidate_pairs.select(
        explode(array("doc_id", "first")).alias("doc_id")
    )
    candidate_ids = broadcast_if_small(materialize(endpoints.distinct()))
    signatures = (
        valid_sketches.select("doc_id", "signature")
        .join(candidate_ids, "doc_id", "semi")
        .distinct()
    )
    candidates = with_unique_ids(texts.join(candidate_ids, "doc_id", "semi").distinct())

    edges = _verify_pairs(
        candidate_pairs, signatures, candidates.drop("serial"), minhash
    )
    resolved = star_components(edges.union(exact_duplicates.select("doc_id", "first")))
    unresolved = _unresolved_members(_with_component(candidate_pairs, resolved))
    components = star_components(
        resolved.union(
            _find_component_edges(unresolved, candidates, minhash, block_bytes)
        )
    )

    return _with_component(sketches.select("doc_id", "n_shingles"), components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns.

    If several rows share the group's lowest id, the one with the longest text is kept.
    """
    groups = near_duplicate_groups(docs, minhash).filter(col("doc_id").isNotNull())
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "anti"
    )

    tied = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    order_by = [length("row.text").desc(), xxhash64(col("row").cast("string"))]
    top_rows = top_k_per_group(
        tied.select("doc_id", struct("*").alias("row")),
        ["doc_id"],
        order_by,
        1,
        "choice",
    )
    return unique_docs.unionByName(top_rows.select("row.*")).select(
        *map(named, docs.columns)
    )


def _lsh_buckets(minhash: MinHash) -> Column:
    width = minhash.rows_per_band * HASH_VALUE_BYTES
    keys = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    return explode(array(*keys)).alias("bucket")


def _duplicates_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return rows that share `key` with a lower `doc_id`, adding the lowest id for that key as `first`."""
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicates = with_group_aggregates(
        rows, key, "doc_id", *id_bounds, having=col("first") < col("last")
    )
    return duplicates.filter(col("doc_id") > col("first")).drop("last")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column with each document's root id, defaulting to its own id."""
    joined = rows.join(
        broadcast_if_small(components.toDF("doc_id", "root")), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _verify_pairs(
    pairs: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (`doc_id`, `first`) pairs that are near-duplicates, filtering by signature before joining texts."""
    skewed_keys = hot_keys(pairs, ["first"])

    def join_both_sides(df: DataFrame, values: DataFrame) -> DataFrame:
        with_left = df.join(values.toDF("doc_id", "one"), "doc_id")
        return join_salted(
            with_left,
            values.toDF("first", "other"),
            ["first"],
            ["doc_id"],
            hot=skewed_keys,
        )

    def matches_at(pos: Column) -> Column:
        return substring("one", pos, lit(HASH_VALUE_BYTES)) == substring(
            "other", pos, lit(HASH_VALUE_BYTES)
        )

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return minhash.confirm(left, right)

    positions = sequence(
        lit(1), lit(minhash.minima * HASH_VALUE_BYTES), lit(HASH_VALUE_BYTES)
    )
    filtered = join_both_sides(pairs, signatures).filter(
        size(F.filter(positions, matches_at)) >= minhash.least_agreement
    )
    return (
        join_both_sides(filtered.select("doc_id", "first"), texts)
        .filter(is_similar("one", "other"))
        .select("doc_id", "first")
    )


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span more than one component."""
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    unresolved = with_group_aggregates(
        members, "first", "doc_id", spans_components, having=col("mixed")
    )
    return materialize(
        unresolved.select(col("first").alias("circle"), "doc_id", "component")
    )


def _prune_unmatchable_texts(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop texts that have too many unshared shingles to be a near-duplicate of any other text.

    This takes linear time and eliminates very large buckets of texts that share only boilerplate.
    """

    @arrow_udf("array<long>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view("int64") for shingles in minhash.shingle_sets(batch)],
            pa.list_(pa.int64()),
        )

    sets = texts.select("serial", compute_shingles("text").alias("shingles"))
    # With plain explode, Spark adds an empty-array filter and computes each set twice, in two Python workers.
    exploded = sets.withColumn("size", size("shingles").cast("long")).withColumn(
        "shingle", explode_outer("shingles")
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("serial").alias("serial"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("serial", "size").count()
    )
    unmatchable = unshared_counts.filter(
        100 * col("count") > (100 - minhash.percent) * col("size")
    ).select("serial")
    return texts.join(broadcast_if_small(materialize(unmatchable)), "serial", "anti")


def _assign_block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each candidate group into blocks and replicate each member to its block pairs.

    The group's largest component (`core`) gets dedicated blocks, which need not be compared with each other.
    """
    component_sizes = members.groupBy("circle", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    block_counts = component_sizes.groupBy("circle").agg(
        max_by("component", "bytes").alias("core"),
        ceil(F.max("bytes") / block_bytes).alias("core_blocks"),
        ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("outer_blocks"),
    )
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    in_core = col("component") == col("core")
    block = when(in_core, n_outer + pmod(xxhash64("serial"), n_core)).otherwise(
        pmod(xxhash64("serial"), n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    return (
        join_salted(
            members,
            materialize(block_counts.filter(n_outer > 0)),
            ["circle"],
            ["serial"],
        )
        .select(
            "circle",
            "serial",
            "component",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .filter(col("block") != col("partner"))
        .withColumns(
            {
                "block": least("block", "partner"),
                "partner": greatest("block", "partner"),
            }
        )
    )


def _find_component_edges(
    unresolved: DataFrame, texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return edges between components that are connected by near-duplicates within a candidate group."""

    def find_edges(block_pair: pa.Table) -> pa.Table:
        edges = minhash.spanning_links(
            block_pair["text"].combine_chunks(), block_pair["component"].to_numpy()
        )
        return pa.Table.from_struct_array(
            pa.array(edges, pa.struct({"one": pa.int64(), "other": pa.int64()}))
        )

    unresolved_ids = materialize(unresolved.select("doc_id").distinct())
    texts = _prune_unmatchable_texts(
        texts.join(broadcast_if_small(unresolved_ids), "doc_id", "semi"), minhash
    )
    effective_bytes = greatest(octet_length("text"), lit(block_bytes // _BLOCK_TEXTS))
    sizes = texts.select("doc_id", "serial", effective_bytes.alias("bytes"))
    block_pairs = _assign_block_pairs(
        materialize(unresolved.join(sizes, "doc_id")), block_bytes
    ).join(texts.drop("doc_id"), "serial")
    partition_keys = ["circle", "block", "partner"]
    partitioned = block_pairs.repartition(
        task_count(texts.sparkSession), *partition_keys
    )
    return partitioned.groupBy(*partition_keys).applyInArrow(
        find_edges, "one long, other long"
    )
