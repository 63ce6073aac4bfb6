"""Registry of named queries, each of which transforms a year of trips into a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.models import anomalies, demand_forecast, trip_regression, zone_clusters
from tripmill.plans import (
    demand,
    distances,
    distributions,
    fleet,
    overall,
    payments,
    preparation,
    quality,
    reconciliation,
    routes,
    unusual_days,
    zones,
)
from tripmill.sources.tables import YearSource

Query = Callable[[SparkSession, YearSource], DataFrame]

_MODULES = (
    preparation,
    overall,
    demand,
    unusual_days,
    distances,
    zones,
    payments,
    routes,
    distributions,
    fleet,
    quality,
    reconciliation,
    trip_regression,
    demand_forecast,
    zone_clusters,
    anomalies,
)


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and list(inspect.signature(member).parameters)[:2] == ["spark", "source"]
    )


# Discover every (spark, source) function in _MODULES, so new queries need no manual registration.
QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_query(member, module.__name__)
}


def describe(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
