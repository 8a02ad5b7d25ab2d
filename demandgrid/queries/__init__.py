"""Predefined jobs and reports over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write output use
a fresh scratch folder, so they never modify their input and are safe to rerun.
The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandgrid.queries import counts, drift, evaluation, features, runs, serving, trips

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            trips,
            features,
            counts,
            drift,
            evaluation,
            serving,
            runs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
