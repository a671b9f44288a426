"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tapeloom.plans import (
    indicators,
    ingest,
    learning,
    market,
    news,
    options,
    refresh,
    signals,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        refresh,
        streams,
        ingest,
        indicators,
        options,
        news,
        signals,
        market,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
