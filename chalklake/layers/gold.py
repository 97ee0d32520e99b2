"""Gold layer: the three data marts used by dashboards. All counts refer to Silver rows.

To build a mart from pre-aggregated rows, pass the name of their row count column as `weight`.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from chalklake.execution import materialize, scratch_scope, run_concurrently
from chalklake.functions.labels import (
    GOOD,
    GOOD_PCT,
    RED,
    TOTAL,
    count_rows,
    is_red,
    label_counts,
)
from chalklake.layers.lake import Lake
from chalklake.operators.cleaning import filter_labels
from chalklake.operators.columns import add_percentage, union_sheets
from chalklake.schema import (
    GOOD_LABELS,
    INDICATOR,
    INDICATOR_CODE,
    LABEL,
    PROVINCE,
    RED_LABELS,
    REGION_KEY,
    SCHOOL_TYPE,
)
from chalklake.sources.database import Database, read_jdbc, write_jdbc
from chalklake.sources.storage import write_parquet

logger = logging.getLogger(__name__)

# Overwrite tables one at a time, since some databases deadlock on concurrent catalog changes.
_database_lock = Lock()

LABEL_COUNT = "jumlah_indikator"
ISSUE_COUNT = "jumlah_isu_kritis"

# The Silver columns used by the marts, and the data type of each mart column.
MART_KEYS = (*REGION_KEY, SCHOOL_TYPE, LABEL, INDICATOR_CODE, INDICATOR)
_COLUMN_TYPES = {
    **dict.fromkeys(MART_KEYS, StringType()),
    **dict.fromkeys((LABEL_COUNT, ISSUE_COUNT, TOTAL, GOOD, RED), LongType()),
    GOOD_PCT: DoubleType(),
}


def label_distribution(silver: DataFrame, weight: str | None = None) -> DataFrame:
    """Count rows by province, school type and label. School type is not normalised, so 'SD' and 'sd' differ."""
    return silver.groupBy(PROVINCE, SCHOOL_TYPE, LABEL).agg(
        count_rows(weight).alias(LABEL_COUNT)
    )


def critical_issues(
    silver: DataFrame, red: Sequence[str] = RED_LABELS, weight: str | None = None
) -> DataFrame:
    """Count rows with a red label by district and indicator, omitting groups that have none."""
    grouped_issues = filter_labels(silver, red).groupBy(
        *REGION_KEY, INDICATOR_CODE, INDICATOR
    )
    return grouped_issues.agg(count_rows(weight).alias(ISSUE_COUNT))


def with_good_share(counts: DataFrame) -> DataFrame:
    return add_percentage(counts, GOOD, TOTAL, GOOD_PCT)


def region_performance(
    silver: DataFrame,
    by: Sequence[str] = REGION_KEY,
    good: Sequence[str] = GOOD_LABELS,
    red: Sequence[str] = RED_LABELS,
    weight: str | None = None,
) -> DataFrame:
    """Compute total, good and red row counts and the good percentage per `by` group (district by default)."""
    return with_good_share(silver.groupBy(*by).agg(*label_counts(good, red, weight)))


@dataclass(frozen=True)
class Mart:
    """Definition of a mart: its database table, lake folder, build function and output columns."""

    table: str
    folder: str
    build: Callable[..., DataFrame]
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, _COLUMN_TYPES[name]) for name in self.columns]
        )


LABEL_DISTRIBUTION = Mart(
    table="gold_distribusi_label",
    folder="distribusi_label_per_provinsi",
    build=label_distribution,
    columns=(PROVINCE, SCHOOL_TYPE, LABEL, LABEL_COUNT),
)
CRITICAL_ISSUES = Mart(
    table="gold_ketimpangan_wilayah",
    folder="ketimpangan_indikator_wilayah",
    build=critical_issues,
    columns=(*REGION_KEY, INDICATOR_CODE, INDICATOR, ISSUE_COUNT),
)
REGION_PERFORMANCE = Mart(
    table="gold_performa_wilayah",
    folder="performa_wilayah",
    build=region_performance,
    columns=(*REGION_KEY, TOTAL, GOOD, RED, GOOD_PCT),
)
MARTS = (LABEL_DISTRIBUTION, CRITICAL_ISSUES, REGION_PERFORMANCE)


def build_gold(silver: DataFrame) -> dict[str, DataFrame]:
    """Build all marts, keyed by table name. Each reads only the three to five columns it needs."""
    return {mart.table: mart.build(silver) for mart in MARTS}


def read_mart(spark: SparkSession, mart: Mart, lake: Lake) -> DataFrame:
    return spark.read.schema(mart.schema).parquet(lake.gold(mart.folder))


def _pre_aggregate(silver: DataFrame) -> DataFrame:
    """Count rows as `TOTAL` at the combined grain of the marts. Indicators are only needed for red rows."""
    indicator_cols = {
        name: when(is_red(), col(name)) for name in (INDICATOR_CODE, INDICATOR)
    }
    return (
        silver.withColumns(indicator_cols)
        .groupBy(*MART_KEYS)
        .agg(count_rows().alias(TOTAL))
    )


def _store_mart(
    mart: Mart, silver: DataFrame, lake: Lake, weight: str | None = None
) -> int:
    row_count = write_parquet(
        mart.build(silver, weight=weight).to(mart.schema), lake.gold(mart.folder)
    )
    logger.info("%s holds %d rows", mart.table, row_count)
    return row_count


def publish_mart(
    mart: Mart, silver: DataFrame, lake: Lake, database: Database | None = None
) -> int:
    """Overwrite a mart in the lake, and in `database` if given, and return its row count.

    The database table is loaded from the stored mart, so Silver is aggregated only once.
    """
    row_count = _store_mart(mart, silver, lake)
    if database is not None:
        with _database_lock:
            write_jdbc(
                read_mart(silver.sparkSession, mart, lake),
                database,
                mart.table,
                row_count,
            )
    return row_count


def publish_gold(
    silver: DataFrame, lake: Lake, database: Database | None = None
) -> None:
    """Overwrite all marts concurrently from one scan of Silver, then overwrite any database tables sequentially."""
    spark = silver.sparkSession
    observation = Observation()
    with scratch_scope(spark):
        counts = materialize(
            _pre_aggregate(silver).observe(observation, F.sum(TOTAL).alias("rows"))
        )
        row_counts = run_concurrently(
            spark, *(partial(_store_mart, mart, counts, lake, TOTAL) for mart in MARTS)
        )
    logger.info("Gold was built from %d Silver rows", observation.get["rows"] or 0)
    if database is not None:
        for mart, row_count in zip(MARTS, row_counts, strict=True):
            write_jdbc(read_mart(spark, mart, lake), database, mart.table, row_count)


def read_gold(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Read all marts from the lake, keyed by table name."""
    return {mart.table: read_mart(spark, mart, lake) for mart in MARTS}


def read_gold_tables(spark: SparkSession, database: Database) -> dict[str, DataFrame]:
    """Read all marts from the database, keyed by table name."""
    return {mart.table: read_jdbc(spark, database, mart.table) for mart in MARTS}


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the marts, adding a `mart` column with the source table name. Missing columns are filled with null."""
    combined = union_sheets(
        [df.withColumn("mart", lit(table)) for table, df in marts.items()]
    )
    return combined.select("mart", *_COLUMN_TYPES)
