"""Registry of built-in queries: public :mod:`keelwatch.plans` functions requiring only ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from keelwatch import plans

Query = Callable[..., DataFrame]


def _discover_queries(topic: str) -> dict[str, Query]:
    module = importlib.import_module(f"{plans.__name__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


TOPICS = {
    module.name: _discover_queries(module.name)
    for module in pkgutil.iter_modules(plans.__path__)
}
QUERIES = {
    name: query for queries in TOPICS.values() for name, query in queries.items()
}
