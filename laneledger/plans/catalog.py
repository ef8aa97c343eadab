"""Registry of queries and jobs by name, used by the CLI and schedulers."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "shipments",
    "reports",
    "costing",
    "lane_map",
    "refresh",
    "streams",
    "analyses",
    "audits",
    "network",
    "predictions",
)

Query = Callable[..., DataFrame]


def discover_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's queries module whose first parameter is ``spark``."""
    module = importlib.import_module(f"laneledger.plans.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for area in QUERY_AREAS
        for name, query in discover_queries(area).items()
    }
