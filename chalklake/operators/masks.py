"""Positional deletes for Parquet tables, using bitmaps so that only row keys are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from chalklake.execution import materialize
from chalklake.functions.hashing import fingerprint
from chalklake.sources.storage import observe_row_count

DATA_FILE, ROW_NO = "_data_file", "_row_no"
MARKED = "_marked_rows"

# Files are split into blocks of this many rows. Each block's mask holds one bit per row.
ROWS_PER_BLOCK = 4096
# About 64 MB of masks.
MAX_BROADCAST_BLOCKS = 125_000
_WORD_BITS = 64
# Bloom filter sizing: a false positive rate of about 4% at this many keys per word, and at most about 40 MB.
_KEYS_PER_WORD, _MAX_SIEVE_WORDS = 8, 1_000_000


def with_row_location(df: DataFrame) -> DataFrame:
    """Add the source file path (`DATA_FILE`) and row index in that file (`ROW_NO`) to rows read from Parquet."""
    return df.withColumns(
        {DATA_FILE: col("_metadata.file_path"), ROW_NO: col("_metadata.row_index")}
    )


def _block_key(block_rows: int) -> dict[str, Column]:
    file_key = {
        f"_file_{name}": hash_col for name, hash_col in fingerprint([DATA_FILE]).items()
    }
    return {**file_key, "_block": expr(f"{ROW_NO} DIV {block_rows}")}


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _bloom_prefilter(
    df: DataFrame, other: DataFrame, on: Sequence[str], other_count: int | None
) -> DataFrame:
    """Prefilter `df` with a Bloom filter of the join keys in `other`. Keeps all matches and some false positives."""
    # Equal values of different types have different hashes.
    if (
        not _is_broadcast_enabled(df)
        or df.select(*on).dtypes != other.select(*on).dtypes
    ):
        return df
    key_hash = xxhash64(*on)
    other_count = other.count() if other_count is None else other_count
    word_index = pmod(
        shiftright(key_hash, 18),
        min(other_count // _KEYS_PER_WORD + 1, _MAX_SIEVE_WORDS),
    )
    bit_positions = (
        pmod(shiftright(key_hash, shift), _WORD_BITS).cast("int")
        for shift in (0, 6, 12)
    )
    bits = lit(0)
    for position in bit_positions:
        bits = bits.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bits).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bits) == bits
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


@dataclass(frozen=True)
class RowMask:
    """A deletion bitmap over rows from `with_row_location`.

    `blocks` has one row per block that contains marked rows, with their count in `MARKED`.
    """

    blocks: DataFrame
    block_rows: int
    block_count: int

    @classmethod
    def of_matches(
        cls,
        df: DataFrame,
        other: DataFrame,
        on: Sequence[str],
        partition_columns: Sequence[str] = (),
        block_rows: int = ROWS_PER_BLOCK,
        other_count: int | None = None,
    ) -> "RowMask":
        """Mark the rows of `df` that match `other` on the join keys `on`. Each block retains its `partition_columns`.

        Pass `other_count`, if known, to avoid counting `other`. It is only used to size the Bloom filter.
        """
        block_key = _block_key(block_rows)
        block_columns = [*partition_columns, *block_key]
        positions = df.withColumns(block_key).select(
            *on, *block_columns, (col(ROW_NO) % block_rows).cast("int").alias("_at")
        )
        mask_words = (
            _bloom_prefilter(positions, other, on, other_count)
            .join(other, list(on), "left_semi")
            .groupBy(*block_columns, expr(f"_at DIV {_WORD_BITS}").alias("_word"))
            .agg(expr(f"bit_or(shiftleft(1L, _at % {_WORD_BITS}))").alias("_bits"))
        )
        sparse_masks = mask_words.groupBy(*block_columns).agg(
            F.sum(bit_count("_bits")).alias(MARKED),
            map_from_entries(collect_list(struct("_word", "_bits"))).alias("_mask"),
        )
        dense_sql = f"transform(sequence(0L, {(block_rows - 1) // _WORD_BITS}L), word -> coalesce(_mask[word], 0L))"
        blocks, observation = observe_row_count(
            sparse_masks.withColumn("_mask", expr(dense_sql))
        )
        blocks = materialize(blocks)
        return cls(blocks, block_rows, observation.get["rows"])

    def drop_from(self, df: DataFrame) -> DataFrame:
        """Drop the marked rows and the location columns from `df`, which must come from `with_row_location`.

        The masks are broadcast to avoid shuffling `df`. If there are too many, or broadcast joins are
        disabled, a sort-merge join is used instead, which distributes the rows evenly by block.
        """
        block_key = _block_key(self.block_rows)
        masks = self.blocks.select(*block_key, "_mask")
        if _is_broadcast_enabled(df) and self.block_count <= MAX_BROADCAST_BLOCKS:
            masks = broadcast(masks)
        else:
            # Sparse masks compress so well that Spark would underestimate their size and broadcast them.
            masks = masks.hint("merge")
        offset = f"int({ROW_NO} % {self.block_rows})"
        is_marked = expr(
            f"getbit(get(_mask, int({offset} DIV {_WORD_BITS})), {offset} % {_WORD_BITS}) <=> 1"
        )
        unmarked = (
            df.withColumns(block_key)
            .join(masks, list(block_key), "left")
            .filter(~is_marked)
        )
        return unmarked.drop(*block_key, "_mask", DATA_FILE, ROW_NO)
