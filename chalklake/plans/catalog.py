"""Registry of built-in jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from chalklake.plans import (
    deliveries,
    layers,
    quality,
    regions,
    releases,
    schools,
    sheets,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        layers,
        sheets,
        deliveries,
        quality,
        regions,
        schools,
        releases,
        streams,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
