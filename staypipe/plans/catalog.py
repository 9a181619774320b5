"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staypipe.plans import (
    bookings,
    estimates,
    hotels,
    lakehouse,
    loads,
    stays,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return this package's functions whose first parameters are ``(spark, data_dir)``, keyed by name in module order."""
    return {
        name: function
        for module in (
            loads,
            hotels,
            bookings,
            weather,
            stays,
            lakehouse,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
