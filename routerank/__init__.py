"""Rank the busiest origins in route data, in batch and on streams.

A route is one directed service from a source airport to a destination airport by one airline.
The library answers *which N source airports have the most routes?* over tables at rest and over
landing folders read as streams, and the questions around it: counts per key, the full ranking,
per-window leaders, data-quality profiles of the raw feed and the landed routes.

Everything runs as Spark DataFrame / Structured Streaming plans; no rows pass through the driver.
"""

from routerank.schemas import (
    AIRPORT_COUNT_SCHEMA,
    ROUTE_FIELDS,
    ROUTE_SCHEMA,
    SOURCE_KEY,
    TIMED_ROUTE_SCHEMA,
    WINDOWED_COUNT_SCHEMA,
)

__all__ = [
    "AIRPORT_COUNT_SCHEMA",
    "ROUTE_FIELDS",
    "ROUTE_SCHEMA",
    "SOURCE_KEY",
    "TIMED_ROUTE_SCHEMA",
    "WINDOWED_COUNT_SCHEMA",
]
