"""Access to one dataset: its raw tables, typed readings and aggregate tables.

A ``Dataset`` is a folder holding ``observations``, ``stations`` and
``report_requests`` as Parquet. ``Tables`` bundles the eight aggregate tables,
either derived lazily from the readings (one Catalyst plan from raw rows to the
answer) or read from a ``TableStore`` where they were built before.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators import tables as T
from stationflow.schema import TABLE_COLUMNS
from stationflow.sources.observations import parse_observations, read_raw_observations
from stationflow.sources.requests import read_report_requests
from stationflow.sources.stations import read_stations
from stationflow.sources.store import TableStore, shared_folder


# Layout of stored tables, stream checkpoints and commit records under the
# warehouse; a change of layout starts from a fresh folder.
WAREHOUSE_LAYOUT = "layout-1"


@dataclass
class Tables:
    monthly: DataFrame
    yearly: DataFrame
    coverage: DataFrame
    distribution: DataFrame
    events: DataFrame
    event_counts: DataFrame
    yearly_summary: DataFrame
    recent: DataFrame

    @classmethod
    def derive(cls, obs: DataFrame, every_year: DataFrame | None = None) -> "Tables":
        """All eight tables as lazy plans over typed readings. Where ``obs`` holds only
        some years, ``every_year`` gives the readings for the latest events."""
        tables = cls.from_bases(T.monthly_aggregates(obs), T.extreme_events(obs))
        if every_year is not None:
            tables.recent = T.recent_extreme_events(T.extreme_events(every_year))
        return tables

    @classmethod
    def from_bases(cls, monthly: DataFrame, events: DataFrame) -> "Tables":
        return cls(
            monthly=monthly,
            yearly=T.yearly_aggregates(monthly),
            coverage=T.station_year_coverage(monthly),
            distribution=T.monthly_value_distribution(monthly),
            events=events,
            event_counts=T.extreme_events_yearly_aggregates(events),
            yearly_summary=T.extreme_events_yearly_summary(events),
            recent=T.recent_extreme_events(events),
        )

    @classmethod
    def stored(cls, store: TableStore) -> "Tables":
        """The tables as last built into ``store``."""
        r = {name: store.read(name, TABLE_COLUMNS[name]) for name in TABLE_COLUMNS}
        return cls(
            monthly=r["monthly_aggregates"],
            yearly=r["yearly_aggregates"],
            coverage=r["station_year_coverage"],
            distribution=r["monthly_value_distribution"],
            events=r["extreme_events"],
            event_counts=r["extreme_events_yearly_aggregates"],
            yearly_summary=r["extreme_events_yearly_summary"],
            recent=r["recent_extreme_events"],
        )


class Dataset:
    """The raw tables of one dataset folder and where its built tables go."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._warehouse = warehouse

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def raw(self) -> DataFrame:
        return read_raw_observations(self.spark, self.path("observations"))

    def observations(self, years: tuple[int, int] | None = None) -> DataFrame:
        """Typed readings, of all years or of an inclusive range. The range is tested
        on the date's text, so Parquet scans skip row groups of other years."""
        raw = self.raw()
        if years is not None:
            start, end = (min(max(year, 0), 9999) for year in years)
            raw = raw.where(F.col("date").between(f"{start:04d}0101", f"{end:04d}1231"))
        return parse_observations(raw)

    def stations(self) -> DataFrame:
        return read_stations(self.spark, self.path("stations"))

    def station_rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path("stations"))

    def station_periods(self) -> DataFrame:
        """The register of the stations' operating periods."""
        return self.spark.read.parquet(self.path("station_periods")).select(
            "station_id", F.col("opened_on").cast("date").alias("opened_on"), F.col("closed_on").cast("date").alias("closed_on")
        )

    def requests(self) -> DataFrame:
        return read_report_requests(self.spark, self.path("report_requests"))

    def tables(self, years: tuple[int, int] | None = None) -> Tables:
        """The aggregate tables, of all years or of an inclusive range. The latest
        events per station always cover every year."""
        if years is None:
            return Tables.derive(self.observations())
        return Tables.derive(self.observations(years), every_year=self.observations())

    def warehouse(self) -> str:
        """Root for tables built from this dataset: the given warehouse, else a
        folder under the cluster's shared folder named after the dataset path,
        so builds of different datasets never overwrite each other."""
        if self._warehouse:
            return self._warehouse.rstrip("/")
        digest = hashlib.sha1(self.data_dir.encode("utf-8")).hexdigest()[:16]
        return f"{shared_folder(self.spark)}/stationflow/{WAREHOUSE_LAYOUT}/{digest}"

    def store(self, area: str = "tables") -> TableStore:
        return TableStore(self.spark, f"{self.warehouse()}/{area}")
