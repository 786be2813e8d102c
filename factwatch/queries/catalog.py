"""Look up predefined queries by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from factwatch.queries import (
    consolidation,
    costs,
    diagnosis,
    drift,
    gaps,
    learning,
    lines,
    log_analysis,
    log_upkeep,
    monitor_runs,
    requests,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    consolidation,
    costs,
    diagnosis,
    drift,
    gaps,
    learning,
    lines,
    log_analysis,
    log_upkeep,
    monitor_runs,
    requests,
    sketches,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
