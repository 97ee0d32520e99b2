"""Storage paths for the data lake layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chalklake.execution import scratch_folder


@dataclass(frozen=True)
class Lake:
    """The folders of all layers, under one root URI that every executor can reach."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root`, or a new temporary lake in the session's shared folder if no root is given."""
        return cls(root or scratch_folder(spark))

    @property
    def landing(self) -> str:
        return f"{self.root}/bronze/raw_files"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/combined_data.csv"

    @property
    def bronze_batches(self) -> str:
        """Path of the streamed batches. It is a hidden subdirectory of Bronze, so overwriting Bronze clears it."""
        return f"{self.bronze}/_streamed/batches"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/fact_capaian_provinsi"

    def silver_state(self, name: str) -> str:
        """Return a Silver metadata path. It is in a hidden subdirectory of Silver, so a new release resets it."""
        return f"{self.silver}/_state/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def state(self, job: str) -> str:
        """Return the path of the state a job persists between runs, such as a streaming checkpoint."""
        return f"{self.root}/state/{job}"

    def run(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"
