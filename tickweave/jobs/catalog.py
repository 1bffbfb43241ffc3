"""Discovery of the built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickweave.jobs import (
    bars,
    detection,
    ingestion,
    injection,
    labelling,
    live,
    models,
    replay,
    series,
)

JOB_MODULES = (
    ingestion,
    live,
    bars,
    series,
    injection,
    labelling,
    replay,
    detection,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def writes_output(job: Callable[..., DataFrame]) -> bool:
    """Check whether the job writes data, as indicated by an `output` directory parameter."""
    return "output" in inspect.signature(job).parameters
