"""Discovery and option parsing for the named queries that run on a data directory."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "marts",
    "insights",
    "predictions",
    "quality",
    "entities",
    "ingest",
    "plans",
    "streaming",
)


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions a module defines. In ``queries`` modules, each takes a session and data directory."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    modules = [
        import_module(f"tallyhouse.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_query_options(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_options(
    query: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into query arguments, cast to their defaults' types. Lists are comma-separated."""
    defaults, options = get_query_options(query), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no option {name}; it has: {', '.join(defaults) or 'none'}."
            )
        options[name] = _parse_option_value(defaults[name], raw_value)
    return options


def _parse_option_value(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_option_value(default[0], part) for part in raw_value.split(",")
        )
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )
