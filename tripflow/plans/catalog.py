"""Registry of named queries by topic, used by the CLI and other tools."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tripflow.plans import (
    demand,
    estimates,
    flows,
    graph,
    ingest,
    jobs,
    models,
    quality,
    routes,
    streams,
)

Query = Callable[..., DataFrame]

TOPICS = (
    ingest,
    jobs,
    routes,
    demand,
    flows,
    graph,
    quality,
    estimates,
    models,
    streams,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query for topic in TOPICS for name, query in discover_queries(topic).items()
}
