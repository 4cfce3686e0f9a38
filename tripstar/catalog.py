"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tripstar import streaming
from tripstar.plans import (
    estimates,
    geography,
    ingest,
    models,
    network,
    quality,
    reports,
    upkeep,
)

JOB_MODULES = (
    ingest,
    upkeep,
    quality,
    reports,
    geography,
    network,
    estimates,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
