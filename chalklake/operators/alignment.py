"""Align arrays of cells to named columns when column order differs between files."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, get, lit, struct, transform

from chalklake.execution import prevent_inlining


@dataclass(frozen=True)
class ColumnSet:
    """The merged schema of a table assembled from files with different headers.

    Call `locate` once per header and `read` on the data rows under it. Headings are then compared
    once per file, and each row needs only array lookups.
    """

    headings: tuple[str, ...]

    @classmethod
    def of(cls, standard: Sequence[str], discovered: Iterable[str]) -> "ColumnSet":
        """Build a column set from the standard headings, followed by any other discovered ones in sorted order."""
        return cls((*standard, *sorted(set(discovered) - set(standard))))

    @classmethod
    def discover(cls, headings: DataFrame, standard: Sequence[str] = ()) -> "ColumnSet":
        """Build a column set from the standard headings, followed by any others in a single-column DataFrame."""
        return cls.of(
            standard, (heading for (heading,) in headings.dropna().distinct().collect())
        )

    def names(self, reserved: Sequence[str] = ()) -> list[str]:
        """Return a non-empty, case-insensitively unique column name for each heading."""
        used_names = {"", *reserved}
        names = []
        for heading in self.headings:
            name, suffix = heading, 0
            while name.lower() in used_names:
                suffix += 1
                name = f"{heading}_{suffix}"
            used_names.add(name.lower())
            names.append(name)
        return names

    def locate(
        self, headers: DataFrame, headings: Column, positions: Column
    ) -> DataFrame:
        """Add `located`, an array of each column's position. Duplicate headings resolve to the first occurrence.

        `headings` and `positions` are parallel arrays of a header's texts and their zero-based indices.
        """

        def find_position(heading: Column) -> Column:
            return get(
                "located.positions",
                array_position("located.headings", heading).cast("int") - 1,
            )

        column_positions = transform(lit(list(self.headings)), find_position)
        header = prevent_inlining(
            struct(headings.alias("headings"), positions.alias("positions"))
        )
        return headers.withColumn("located", header).withColumn(
            "located", column_positions
        )

    def read(
        self, df: DataFrame, cells_col: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Select `keep`, then this set's columns, looked up in `cells_col` via `located`. Empty cells become null."""
        # One loop, rather than a lookup per column, keeps the generated code small enough for the JVM to compile.
        cell_sql = f"get({cells_col}, at)"
        aligned = df.withColumn(
            "picked",
            expr(f"transform(located, at -> if({cell_sql} != '', {cell_sql}, NULL))"),
        )
        columns = {
            name: get("picked", index) for index, name in enumerate(self.names(keep))
        }
        return aligned.select(*keep, *columns.values()).toDF(*keep, *columns)
