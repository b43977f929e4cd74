"""Registry of built-in queries and jobs. Each takes a Spark session and a source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "operators",
    "sources",
    "quality",
    "plans",
    "streaming",
    "models",
    "synthetic",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"curbhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query with its default parameters, or None.

    Reference queries live in each package's ``sql`` directory. They are not written to scale; the
    tests compare the Spark results against them. A ``-- include: package/name`` line expands to
    CTEs shared by several queries.
    """
    package = query.__module__.split(".")[-2]
    return (
        _read_sql(package, query.__name__)
        if _get_sql_path(package, query.__name__).is_file()
        else None
    )


def _get_sql_path(package: str, name: str) -> resources.abc.Traversable:
    return resources.files("curbhouse") / package / "sql" / f"{name}.sql"


def _read_sql(package: str, name: str) -> str:
    lines = []
    for line in _get_sql_path(package, name).read_text(encoding="utf-8").splitlines():
        _, is_include, include_path = line.partition("-- include: ")
        lines.append(_read_sql(*include_path.split("/")) if is_include else line)
    return "\n".join(lines)
