"""Registry of named queries, built from the public functions of the ``queries`` modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from chainframe.plans.analytics import queries as analytics
from chainframe.plans.audits import queries as audits
from chainframe.plans.graph import queries as graph
from chainframe.plans.ingest import queries as ingest
from chainframe.plans.models import queries as models
from chainframe.plans.questions import queries as questions
from chainframe.plans.sketches import queries as sketches
from chainframe.plans.upkeep import queries as upkeep
from chainframe.streaming import queries as streaming

# A query takes a SparkSession and a data directory, which it treats as read-only.
Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, by name and in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    analytics, questions, ingest, upkeep, audits, streaming, graph, sketches, models
)
