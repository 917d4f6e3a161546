"""Report lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farflung.queries import classes, clustering, distances, diversity, words


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (words, classes, distances, clustering, diversity)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
