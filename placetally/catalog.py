"""Registry of the queries and streaming jobs that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placetally.audience import queries as audience
from placetally.dashboards import queries as dashboards
from placetally.loads import queries as loads
from placetally.models import queries as models
from placetally.places import queries as places
from placetally.quality import queries as quality
from placetally.streaming import jobs
from placetally.streaming import queries as streaming


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries keyed by name. Each takes a session and a data directory."""
    return _get_public_functions(
        streaming, loads, quality, dashboards, audience, places, models
    )


def get_streaming_jobs() -> dict[str, Callable[..., DataStreamWriter]]:
    """Return the streaming jobs keyed by name. Each takes a stream of topic records and a target."""
    return _get_public_functions(jobs)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
