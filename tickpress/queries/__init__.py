"""Predefined queries over a data folder. Each takes a SparkSession and the folder path, and returns a DataFrame.

Queries that run a job write to a scratch folder under `spark.checkpoint.dir`, never to the data
folder. Each module has a `<module>_sql` counterpart with equivalent DuckDB SQL, used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickpress.queries import (
    articles,
    coverage,
    learning,
    live,
    loading,
    market,
    prices,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (prices, loading, articles, coverage, market, live, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
