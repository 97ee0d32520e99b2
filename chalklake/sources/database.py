"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from chalklake.errors import ChalklakeError
from chalklake.session import is_local

SETTING_PREFIX = "spark.chalklake.jdbc."

# Use at most eight connections, so that a large cluster does not overload the database.
_DEFAULT_PROPERTIES = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL and connection properties such as `user`, `password` or any Spark JDBC option."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Read the URL and properties from the `spark.chalklake.jdbc.*` settings. Return None if `url` is unset."""
        properties = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(url, properties) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a new in-memory Derby database. It is visible only to this process, so it requires local mode."""
        if not is_local(spark):
            raise ChalklakeError(
                f"set {SETTING_PREFIX}url to a database that every executor can reach"
            )
        # Disable predicate pushdown: Derby stores Spark's strings as CLOBs, which it cannot compare.
        return cls(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            {"pushDownPredicate": "false"},
        )


def write_jdbc(
    df: DataFrame, database: Database, table: str, row_count: int | None = None
) -> None:
    """Create or overwrite a table. Pass `row_count`, if known, to avoid counting `df`.

    Each task commits independently, so losing an executor just after a commit inserts duplicate
    rows. The table's row count is therefore verified, and the write is retried on a mismatch.
    """
    row_count = df.count() if row_count is None else row_count
    for _ in range(_MAX_WRITE_ATTEMPTS):
        df.write.jdbc(
            database.url,
            table,
            "overwrite",
            {**_DEFAULT_PROPERTIES, **database.properties},
        )
        ((actual,),) = read_jdbc(
            df.sparkSession, database, f"(SELECT COUNT(*) AS n FROM {table}) counted"
        ).collect()
        if actual == row_count:
            return
    raise ChalklakeError(f"table {table} holds {actual} rows rather than {row_count}")


def read_jdbc(spark: SparkSession, database: Database, table: str) -> DataFrame:
    return spark.read.jdbc(
        database.url, table, properties={**_DEFAULT_PROPERTIES, **database.properties}
    )
