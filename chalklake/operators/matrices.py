"""Pairwise statistics between items, such as indicators, as a sparse matrix partially aggregated in each task.

The input is a table of (owner, item, value) cells, at most one per owner and item. Cells are
partitioned by owner, and each task processes a few thousand owners per batch. The matrix is computed
row by row, so memory scales with the cells in a batch rather than with the number of items.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chalklake.execution import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_MATRIX = 100_000


class Cooccurrences(NamedTuple):
    """Co-occurrences of one item with itself or a later item of the same owner: the `pair` index and both values."""

    pair: np.ndarray
    value_a: np.ndarray
    value_b: np.ndarray
    owner_size: np.ndarray
    owner_mean: np.ndarray

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms`, one per co-occurrence, by item pair."""
        return np.bincount(self.pair, terms)


def partial_item_statistics(
    cells: DataFrame,
    compute: Callable[[Cooccurrences], Mapping[str, np.ndarray]],
    statistics: Sequence[str],
) -> DataFrame:
    """Compute partial statistics, with one row per batch of owners and co-occurring pair `item_a <= item_b`.

    `compute` returns a value per pair for each name in `statistics`. The caller aggregates these across batches.
    """

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _rebatch_by_owner(batches)):
            for item, paired_items, cooccurrences in _iter_matrix_rows(batch):
                computed = compute(cooccurrences)
                columns = [
                    pa.repeat(item, len(paired_items)),
                    paired_items,
                    *(computed[name] for name in statistics),
                ]
                yield pa.record_batch(columns, names=["item_a", "item_b", *statistics])

    by_owner = (
        cells.toDF("owner", "item", "value")
        .repartition("owner")
        .sortWithinPartitions("owner", "item")
    )
    schema = ", ".join(
        ["item_a string", "item_b string", *(f"{name} double" for name in statistics)]
    )
    return by_owner.mapInArrow(summarize, schema)


def _iter_matrix_rows(
    cells: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.Array, Cooccurrences]]:
    """Yield (item, paired items, co-occurrences) for each item. `cells` must be sorted by owner and item."""
    items = cells["item"].unique()
    values = cells["value"].to_numpy()
    codes = pc.index_in(cells["item"], items).to_numpy()
    owners = cells["owner"].dictionary_encode().indices.to_numpy()
    sizes = np.bincount(owners)
    owner_ends = sizes.cumsum()
    means = np.bincount(owners, values) / sizes
    item_order = np.argsort(codes, kind="stable")
    for item, (start, end) in zip(items, pairwise([0, *np.bincount(codes).cumsum()])):
        cell_indices = item_order[start:end]
        lengths = owner_ends[owners[cell_indices]] - cell_indices
        left = np.repeat(cell_indices, lengths)
        right = (
            left + np.arange(len(left)) - np.repeat(lengths.cumsum() - lengths, lengths)
        )
        paired_codes, pair_idx = np.unique(codes[right], return_inverse=True)
        owner = owners[left]
        yield item, items.take(paired_codes), Cooccurrences(
            pair_idx, values[left], values[right], sizes[owner], means[owner]
        )


def _rebatch_by_owner(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine sorted batches into larger ones without splitting an owner's cells across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CELLS_PER_MATRIX:
            cells = pa.concat_batches(buffer)
            last_owner_start = cells["owner"].index(cells["owner"][-1]).as_py()
            yield cells[:last_owner_start]
            buffer = [cells[last_owner_start:]]
    if buffer:
        yield pa.concat_batches(buffer)
