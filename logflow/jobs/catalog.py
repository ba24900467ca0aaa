"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logflow.jobs import (
    archiving,
    auditing,
    consuming,
    drills,
    live_tables,
    monitoring,
    offsets,
    planning,
    profiling,
    reading,
    store,
)

MODULES = (
    consuming,
    drills,
    live_tables,
    offsets,
    store,
    reading,
    monitoring,
    auditing,
    archiving,
    profiling,
    planning,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
