"""Pack documents into training sequences using best-fit bin packing and swap-based local search.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into pools of bounded
size, and each pool is packed in a single task. Sequences that are still underfilled are then repartitioned,
so the next pass can swap pieces with sequences from other pools.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from chalklake.execution import materialize, task_count
from chalklake.llm.bins import best_fit_decreasing, improve_by_swaps
from chalklake.llm.grouping import with_unique_ids
from chalklake.llm.tokens import ID_TYPE, Encoder
from chalklake.llm.words import iter_chunks

POOL_PIECES = 16_384


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split into pieces of `capacity` tokens, with the remainder first.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset), `length`, and `ids` as little-endian
    32-bit integers. A null or empty text yields only `eos_id`. Rows with null or duplicate document ids are
    processed normally, and other columns are ignored. The `tokenizers` file is read on the driver and
    shipped in the task closure.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    width = ID_TYPE.itemsize

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in iter_chunks(batches):
            pieces = []
            for row, ids in enumerate(
                ids + eos_bytes for ids in encoder.encode(batch["text"])
            ):
                bounds = [0, *reversed(range(len(ids) // width, 0, -capacity))]
                for piece_idx, (start, end) in enumerate(pairwise(bounds)):
                    pieces.append(
                        (
                            row,
                            piece_idx,
                            start,
                            end - start,
                            ids[start * width : end * width],
                        )
                    )
            rows, *columns = map(pa.array, zip(*pieces))
            yield pa.record_batch(
                [batch["doc_id"].take(rows), *columns],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    pieces = texts.mapInArrow(
        chunk_partition, "doc_id long, piece long, start long, length long, ids binary"
    )
    return pieces.withColumn("piece", col("piece").cast("int"))


def pack(
    pieces: DataFrame, capacity: int, pool_pieces: int = POOL_PIECES, passes: int = 2
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in that sequence.

    Every row, including duplicates, is assigned exactly once. Input columns are preserved, except that any
    existing `sequence_id` and `offset` are replaced. Raises ValueError if a length is null, below 1 or above `capacity`.
    """
    length = col("length").cast("long")
    indexed = with_unique_ids(pieces.select(struct("*").alias("row"), length))
    if not indexed.filter(~coalesce(length.between(1, capacity), lit(False))).isEmpty():
        raise ValueError(f"every length must be from 1 to {capacity}")

    packed = indexed.select("row", "length", col("serial").alias("sequence_id"))
    packed = packed.withColumns({"offset": lit(0).cast("long"), "fill": length})
    is_full = col("fill") == capacity
    completed = packed.filter(is_full)
    for pass_idx in range(passes):
        packed = materialize(
            _repack(packed.filter(~is_full), capacity, pool_pieces, pass_idx)
        )
        completed = completed.union(packed.filter(is_full))

    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    result = completed.union(packed.filter(~is_full))
    return result.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and collect the `doc_ids` and `offsets` needed for an attention mask."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _repack(
    packed: DataFrame, capacity: int, pool_pieces: int, pass_idx: int
) -> DataFrame:
    """Hash-partition whole sequences into pools and improve each pool's packing.

    Pass 0 starts from best-fit decreasing. Later passes start from the current assignment.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sizes = pool["length"].to_pylist()
        sequences = defaultdict(list)
        for item, sequence_id in enumerate(pool["sequence_id"].to_pylist()):
            sequences[sequence_id].append(item)
        bins = (
            list(sequences.values())
            if pass_idx
            else best_fit_decreasing(sizes, capacity)
        )

        # The number of bins never grows, so the pool's existing sequence ids can be reused.
        assignments = []
        for sequence_id, items in zip(
            sequences, improve_by_swaps(bins, sizes, capacity)
        ):
            *offsets, total_length = accumulate(
                (sizes[item] for item in items), initial=0
            )
            assignments += [
                (item, sequence_id, offset, total_length)
                for item, offset in zip(items, offsets)
            ]
        items, *assignment_cols = map(pa.array, zip(*assignments))
        return pa.table(
            [pool["row"].take(items), pool["length"].take(items), *assignment_cols],
            pool.column_names,
        )

    n_pools = max(math.ceil(packed.count() / pool_pieces), 1)
    pooled = packed.withColumn(
        "pool", pmod(xxhash64(lit(pass_idx), "sequence_id"), lit(n_pools))
    )
    grouped = pooled.repartition(task_count(packed.sparkSession), "pool").groupBy(
        "pool"
    )
    return grouped.applyInArrow(
        lambda pool: pack_pool(pool.drop_columns("pool")), packed.schema
    )
