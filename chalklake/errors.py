"""Exceptions that abort a job."""


class ChalklakeError(Exception):
    """Base class for exceptions raised by this library."""


class SchemaError(ChalklakeError):
    """A table is missing a required column or has conflicting column names."""


class NothingToLoadError(ChalklakeError):
    """Every sheet or file in a delivery was rejected, so the target layer was not modified."""


class StepFailedError(ChalklakeError):
    """A pipeline step failed. Rerunning with the same run ID resumes from that step."""

    def __init__(self, run_id: str, step: str):
        super().__init__(f"run {run_id} failed at step {step}")
        self.run_id = run_id
        self.step = step
