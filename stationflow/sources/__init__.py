"""Readers of raw readings, station metadata and the request log, and the
versioned table store the builders write to."""

from stationflow.sources.observations import (
    parse_observations,
    read_delivered_csv,
    read_raw_observations,
)
from stationflow.sources.requests import answered_scopes, read_report_requests
from stationflow.sources.stations import read_stations, select_stations

__all__ = [
    "answered_scopes",
    "parse_observations",
    "read_delivered_csv",
    "read_raw_observations",
    "read_report_requests",
    "read_stations",
    "select_stations",
]
