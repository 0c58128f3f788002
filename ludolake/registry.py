"""Registry of named queries: functions that take a session and input folder and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ludolake.plans.dashboard import queries as dashboard
from ludolake.plans.discovery import queries as discovery
from ludolake.plans.incremental import queries as incremental
from ludolake.plans.insights import queries as insights
from ludolake.plans.medallion import queries as medallion
from ludolake.plans.models import queries as models
from ludolake.plans.quality import queries as quality
from ludolake.streaming import queries as streaming

_QUERY_MODULES = (
    medallion,
    dashboard,
    quality,
    incremental,
    insights,
    discovery,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
