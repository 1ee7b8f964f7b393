"""Registry of the jobs that run directly on a folder of source tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trastienda.incremental import queries as incremental
from trastienda.layers import queries as layers
from trastienda.marts import queries as marts
from trastienda.models import queries as models
from trastienda.monitoring import queries as monitoring
from trastienda.plans import queries as plans
from trastienda.quality import queries as quality
from trastienda.sources import queries as sources
from trastienda.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    sources,
    layers,
    quality,
    monitoring,
    incremental,
    streaming,
    marts,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
