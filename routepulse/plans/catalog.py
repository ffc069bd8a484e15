"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from routepulse.plans import (
    backfills,
    ingest,
    layers,
    network,
    partners,
    quality,
    routes,
    segments,
    shapes,
    stops,
    streams,
    timetable,
)

_JOB_MODULES = (
    layers,
    ingest,
    quality,
    timetable,
    stops,
    routes,
    shapes,
    segments,
    network,
    partners,
    backfills,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
