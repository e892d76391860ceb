"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastegrid.plans import (
    evaluation,
    files,
    fitting,
    models,
    online_monitoring,
    online_serving,
    online_training,
    prediction,
    ratings,
    recommendation,
    training,
)

_MODULES = (
    files,
    ratings,
    training,
    fitting,
    models,
    prediction,
    evaluation,
    recommendation,
    online_training,
    online_serving,
    online_monitoring,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
