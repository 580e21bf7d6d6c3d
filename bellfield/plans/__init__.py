"""Predefined queries over a directory of tables, each a function of ``(spark, sf_dir)``.

Queries that write output use a new directory in the session's shared storage. Queries expressible in plain SQL
are followed by a ``*_SQL`` constant in the DuckDB dialect, and the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "files",
    "preparation",
    "clustering",
    "training",
    "refitting",
    "tuning",
    "surveys",
    "scoring",
    "evaluation",
    "grids",
    "models",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
