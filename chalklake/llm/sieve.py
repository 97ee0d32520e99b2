"""A Bloom filter over 64-bit hashes, built with an aggregation and probed with vectorized lookups inside a task."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

# At most 2**22 64-bit cells (32 MB). The false positive rate rises once hashes outnumber cells.
MAX_CELL_BITS = 22

# The top bits of a hash select its cell, and the six bits at each of these offsets select a bit in that cell.
_BIT_OFFSETS = (8, 14, 20, 26)


class Sieve(NamedTuple):
    """A blocked Bloom filter with no false negatives and a low false positive rate."""

    cells: np.ndarray
    cell_bits: int

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "Sieve":
        """Build a Bloom filter from a materialized single-column DataFrame of hashes."""
        cell_bits = min(hashes_df.count().bit_length() + 1, MAX_CELL_BITS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
        by_cell = hashes_df.toDF("hash").groupBy(
            shiftrightunsigned("hash", 64 - cell_bits)
        )
        cell_masks = by_cell.agg(bit_or(expr(mask_sql))).toArrow()
        cells = np.zeros(1 << cell_bits, np.uint64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
        return cls(cells, cell_bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        cells = self.cells[hashes >> (64 - self.cell_bits)]
        indices = np.arange(len(hashes))
        for offset in _BIT_OFFSETS:
            indices = indices[
                (cells[indices] >> (hashes[indices] >> offset & 63) & 1).astype(bool)
            ]
        return indices
