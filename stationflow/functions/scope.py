"""Scope predicates: station-id prefix and inclusive year range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.schema import Scope


def prefix_match(prefix: str, station_id: str = "station_id") -> Column:
    """Case-sensitive prefix test. Catalyst pushes ``startswith`` into Parquet
    scans as a ``StringStartsWith`` filter, so row groups of other countries are
    skipped when tables are sorted by station."""
    return F.col(station_id).startswith(F.lit(prefix))


def in_scope(scope: Scope, station_id: str = "station_id", year: str = "year") -> Column:
    """Rows of stations in the scope whose year lies in the inclusive range.
    A null year is never in scope."""
    return prefix_match(scope.prefix, station_id) & F.col(year).between(
        F.lit(scope.start_year), F.lit(scope.end_year)
    )
