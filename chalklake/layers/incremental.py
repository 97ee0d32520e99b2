"""Incrementally update the region performance mart from batches of revisions."""

from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    grouping,
    lit,
    pmod,
    struct,
    trunc,
    when,
)

from chalklake.errors import ChalklakeError
from chalklake.execution import materialize, scratch_scope
from chalklake.functions.labels import GOOD, RED, TOTAL, is_good, is_red
from chalklake.layers.gold import REGION_PERFORMANCE, with_good_share
from chalklake.layers.lake import Lake
from chalklake.layers.revisions import VERSION, is_withdrawn, latest_revisions
from chalklake.schema import FACT_KEY, LABEL, REGION_KEY, SCHOOL_CODE
from chalklake.sources import files
from chalklake.sources.storage import write_parquet

# Each entry adds `weight` to the row count of its region and label. Baseline entries have no version.
_ENTRY_SCHEMA = (
    ", ".join(f"{name} string" for name in (*FACT_KEY, *REGION_KEY, LABEL))
    + ", weight bigint, revised_at timestamp_ntz, revision_id bigint, cluster int"
)

# Entries are hash-bucketed by school (the `cluster` column), so a batch reads only the buckets it affects.
NUM_BUCKETS = 16_384
# Reserved bucket in which each page stores the mart's running counts.
_COUNTS_BUCKET = -1


@dataclass(frozen=True)
class PerformanceLedger:
    """Append-only change log for the mart of one `release`: a baseline page, then one page per revision batch.

    For each fact with a newer version than the one already applied, the batch's page holds entries
    that retract the existing rows and one entry for the new row. Each page also stores running counts:
    those of the previous page plus these deltas. Duplicate or stale batches produce no deltas, and a
    page is visible only once it is committed, so applying a batch is idempotent.
    """

    spark: SparkSession
    lake: Lake
    release: str

    def open(self, silver: DataFrame) -> None:
        """Initialise the ledger from unrevised Silver data and publish the baseline mart."""
        if len(self._pages()) > 1:
            raise ChalklakeError(
                f"release {self.release} already has corrections booked"
            )
        self._write_page(
            silver.select(*FACT_KEY, *REGION_KEY, LABEL, lit(1).alias("weight")), []
        )
        self._publish()

    def apply(self, *batches: DataFrame) -> None:
        """Apply revision batches in order, updating the stored mart after each.

        The existing ledger is scanned once per call, so pass a backlog in a single call where possible.
        """
        initial_pages = self._pages()
        if not initial_pages:
            raise ChalklakeError(f"release {self.release} has not been opened")
        if not batches:
            return
        with scratch_scope(self.spark):
            candidate_batches = [
                materialize(_candidate_entries(batch)) for batch in batches
            ]
            matched = materialize(
                self._entries_of(
                    reduce(DataFrame.union, candidate_batches), initial_pages
                )
            )
            for candidates in candidate_batches:
                pages, existing = self._pages(), matched
                if new_pages := pages[len(initial_pages) :]:
                    existing = matched.unionByName(
                        self._read(*new_pages).filter(col("cluster") != _COUNTS_BUCKET)
                    )
                self._write_page(_delta_entries(candidates, existing), pages)
                self._publish()

    def _entries_of(self, facts: DataFrame, pages: list[str]) -> DataFrame:
        buckets = ", ".join(
            str(bucket) for (bucket,) in facts.select(_bucket_id()).distinct().collect()
        )
        return (
            self._read(*pages)
            .filter(f"cluster IN ({buckets or 'NULL'})")
            .join(facts, list(FACT_KEY), "left_semi")
        )

    def _write_page(self, entries: DataFrame, prev_pages: list[str]) -> None:
        """Write entries and running counts. Identical entries are summed so frequent facts don't become hot keys."""
        keys = entries.drop("weight").columns
        combined = (
            entries.unionByName(self._counts(prev_pages[-1]).drop("cluster"))
            if prev_pages
            else entries
        )
        bucket = (
            when(grouping(SCHOOL_CODE) == 1, _COUNTS_BUCKET)
            .otherwise(_bucket_id())
            .alias("cluster")
        )
        sums = combined.groupingSets([keys, [*REGION_KEY, LABEL]], *keys).agg(
            F.sum("weight").alias("weight"), bucket
        )
        # Rows with a null fact key can't be revised, so they only feed the running counts, as the previous counts do.
        has_fact_key = col(FACT_KEY[0]).isNotNull() & col(FACT_KEY[1]).isNotNull()
        page = sums.filter(has_fact_key | (col("cluster") == _COUNTS_BUCKET))
        write_parquet(
            page.hint("rebalance", "cluster").sortWithinPartitions("cluster"),
            self._page(len(prev_pages)),
        )

    def _counts(self, page: str) -> DataFrame:
        return self._read(page).filter(col("cluster") == _COUNTS_BUCKET)

    def _publish(self) -> None:
        weight = col("weight")
        counts = (
            self._counts(self._pages()[-1])
            .groupBy(*REGION_KEY)
            .agg(
                F.sum(weight).alias(TOTAL),
                F.sum(when(is_good(), weight).otherwise(0)).alias(GOOD),
                F.sum(when(is_red(), weight).otherwise(0)).alias(RED),
            )
        )
        write_parquet(
            with_good_share(counts.filter(col(TOTAL) > 0)),
            self.lake.gold(REGION_PERFORMANCE.folder),
        )

    def _page(self, page_number: int) -> str:
        return self.lake.state(f"performance_ledger/{self.release}/{page_number:06d}")

    def _pages(self) -> list[str]:
        return list(
            takewhile(
                lambda page: files.is_committed(self.spark, page),
                map(self._page, count()),
            )
        )

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)


def _bucket_id() -> Column:
    return pmod(F.hash(SCHOOL_CODE), lit(NUM_BUCKETS))


def _candidate_entries(batch: DataFrame) -> DataFrame:
    """Build an entry from each fact's latest revision. Withdrawals have zero weight and only record their version."""
    weight = (~is_withdrawn()).cast("bigint").alias("weight")
    return latest_revisions(batch).select(
        *FACT_KEY, *REGION_KEY, LABEL, *VERSION, weight
    )


def _delta_entries(offered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return `offered` entries newer than their fact's applied version, plus retractions of its existing entries."""
    is_offered = col("is_offered")
    version = struct(*VERSION)
    fact_window = Window.partitionBy(*FACT_KEY)
    existing = existing.drop("cluster").withColumn("is_offered", lit(False))
    combined = existing.unionByName(
        offered.withColumn("is_offered", lit(True))
    ).withColumns(
        {
            "offered": F.max(when(is_offered, version)).over(fact_window),
            "booked": F.max(
                when(~is_offered & col("revision_id").isNotNull(), version)
            ).over(fact_window),
        }
    )
    is_newer = col("offered").isNotNull() & (
        col("booked").isNull() | (col("offered") > col("booked"))
    )
    weight = when(is_offered, col("weight")).otherwise(-col("weight")).alias("weight")
    return combined.filter(is_newer).select(
        *FACT_KEY, *REGION_KEY, LABEL, "offered.*", weight
    )


def arrival_months(*dfs: DataFrame) -> dict[str, Column]:
    """Map each calendar month of `received_at` in the DataFrames to its filter predicate, oldest first."""
    received = col("received_at")
    month_dfs = (
        df.select(trunc(received.cast("date"), "month")).dropna().distinct()
        for df in dfs
    )
    months = sorted({start for df in month_dfs for (start,) in df.collect()})
    # A range predicate on the raw column can be pushed down, so the scan skips other months.
    return {
        f"{start:%Y-%m}": (received >= start) & (received < add_months(lit(start), 1))
        for start in months
    }


def monthly_batches(revisions: DataFrame) -> list[DataFrame]:
    """Split revisions into one batch per calendar month of arrival, oldest first."""
    return [
        revisions.filter(in_month) for in_month in arrival_months(revisions).values()
    ]
