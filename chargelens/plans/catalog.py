"""Catalog of all built-in jobs and reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chargelens.plans import (
    acquisition,
    cleaning,
    dashboards,
    end_to_end,
    equipment,
    history,
    learning,
    loading,
    market,
    pricing,
    publishing,
    quality,
    refresh,
    spatial,
    streams,
)

Job = Callable[..., DataFrame]

# Every public function defined in these modules is registered as a job.
_MODULES = (
    acquisition,
    cleaning,
    quality,
    loading,
    end_to_end,
    publishing,
    refresh,
    market,
    pricing,
    equipment,
    dashboards,
    spatial,
    history,
    streams,
    learning,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
