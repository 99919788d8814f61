"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import time

from pyspark.sql import DataFrame

from wattledger.feeds import Feed, feed_named
from wattledger.queries import (
    audits,
    bodies,
    loading,
    market,
    monitoring,
    requesting,
    serving,
    streams,
)

# Parsers for string arguments, keyed by the type of the parameter's default value.
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    time: time.fromisoformat,
    Feed: feed_named,
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            requesting,
            bodies,
            loading,
            serving,
            monitoring,
            audits,
            market,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_query_arguments(
    query: Callable[..., DataFrame], assignments: Iterable[str]
) -> dict[str, object]:
    """Parse ``parameter=value`` strings into keyword arguments for a query."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    parsers = {
        name: _ARGUMENT_PARSERS[type(default)]
        for name, default in defaults.items()
        if type(default) in _ARGUMENT_PARSERS
    }
    arguments = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"cannot set {name!r}; {query.__name__} takes {', '.join(parsers) or 'nothing'}"
            )
        arguments[name] = parsers[name](raw_value)
    return arguments
