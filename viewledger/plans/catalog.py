"""Registry of jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from viewledger.plans import (
    accounting,
    dashboards,
    history,
    ingestion,
    loads,
    modelling,
    reports,
    streams,
    upkeep,
)

_MODULES = (
    loads,
    upkeep,
    reports,
    ingestion,
    accounting,
    dashboards,
    history,
    modelling,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
