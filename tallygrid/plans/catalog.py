"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallygrid.plans import (
    consolidation,
    dimensions,
    drills,
    exports,
    loads,
    models,
    quality,
    reports,
    scoring,
    streams,
)

_MODULES = (
    loads,
    drills,
    consolidation,
    dimensions,
    quality,
    exports,
    scoring,
    reports,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
