"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clicktrail.queries import (
    analyses,
    estimates,
    events,
    maintenance,
    reports,
    sessions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


QUERIES: dict[str, Query] = public_functions(
    reports, sessions, events, maintenance, analyses, streams, estimates
)
