"""Discovery of built-in queries: public functions whose first parameters are ``spark, location``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "jobs",
    "quality",
    "reports",
    "streaming",
    "networks",
    "estimates",
    "models",
    "views",
)


def _is_query(name: str, function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not name.startswith("_") and parameters[:2] == ["spark", "location"]


def find_queries() -> dict[str, Query]:
    """Return all queries in ``PACKAGES``, keyed by name and in package order."""
    queries: dict[str, Query] = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"ordermart.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries.update(
                {name: query for name, query in functions if _is_query(name, query)}
            )
    return queries
