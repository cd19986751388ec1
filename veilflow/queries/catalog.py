"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veilflow.queries import (
    exchange,
    learning,
    masking,
    privacy,
    quality,
    steps,
    streams,
    tables,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            masking,
            exchange,
            tables,
            streams,
            quality,
            privacy,
            learning,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
