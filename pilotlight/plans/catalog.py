"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pilotlight.plans.alerts import queries as alert_queries
from pilotlight.plans.alerts import steps as alert_steps
from pilotlight.plans.exports import queries as export_queries
from pilotlight.plans.exports import steps as export_steps
from pilotlight.plans.periods import queries as period_queries
from pilotlight.plans.readings import queries as reading_queries
from pilotlight.plans.readings import steps as reading_steps
from pilotlight.plans.stored import queries as stored_queries

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    export_queries,
    export_steps,
    reading_queries,
    reading_steps,
    alert_queries,
    alert_steps,
    period_queries,
    stored_queries,
)


def all_queries() -> dict[str, Query]:
    """Find public plan functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_query(func)
    }


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    if func.__name__.startswith("_") or signature.return_annotation is not DataFrame:
        return False
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"]
