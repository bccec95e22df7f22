"""Runnable jobs: each takes a session and a dataset folder and returns a
DataFrame.

A dataset folder holds ``observations.parquet`` (raw readings as delivered),
``stations.parquet`` and ``report_requests.parquet``. Scoped queries take the
scope as keyword arguments (default: prefix ``US``, years 1990-2019) and plan
from the raw readings through the aggregate tables to the answer in one lazy
plan. Jobs that build a stored table write it under the dataset's warehouse
(``Dataset.warehouse``, under the cluster's ``spark.checkpoint.dir`` unless
given) and return the stored table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.scope import prefix_match
from stationflow.operators import analytics as A
from stationflow.operators import approximate as X
from stationflow.operators import cleaning as C
from stationflow.operators import climate as CL
from stationflow.operators import climate_classes as CC
from stationflow.operators import clustering as K
from stationflow.operators import inventory as I
from stationflow.operators import neighbours as N
from stationflow.operators import network as W
from stationflow.operators import profile as P
from stationflow.operators import tables as T
from stationflow.plans import batch as B
from stationflow.plans import build as BL
from stationflow.plans import figures as FG
from stationflow.plans import queries as Q
from stationflow.plans import reports as R
from stationflow.plans.bundle import Dataset, Tables
from stationflow.schema import Scope
from stationflow.sources.observations import parse_observations, parse_readings, read_delivery_folder
from stationflow.sources.requests import answered_scopes
from stationflow.sources.store import TableStore


def _scope(prefix: str, start_year: int, end_year: int) -> Scope:
    return Scope(prefix, start_year, end_year)


# -- sources ---------------------------------------------------------------------

def _store_by_year(store: TableStore, name: str, typed: DataFrame) -> DataFrame:
    """Write typed readings partitioned by year, for pruning, and return them from
    storage. Large years are split over tasks and small ones share a task, so the
    number of files follows the data and not tasks times years."""
    by_year = typed.hint("rebalance", "year").sortWithinPartitions("year", "station_id")
    store.write(by_year, name, partition_by=("year",))
    return store.read(name).select(*typed.columns)


def load_observations(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed readings, stored as the ``observations`` table."""
    ds = Dataset(spark, data_dir, warehouse)
    return _store_by_year(ds.store("clean"), "observations", ds.observations())


def load_delivery_folder(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Typed readings of a folder of delivered CSV files, stored as the
    ``delivered_observations`` table, with the file each came from."""
    typed = parse_observations(read_delivery_folder(spark, folder)).drop("loaded_at")
    return _store_by_year(Dataset(spark, folder, warehouse).store("clean"), "delivered_observations", typed)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stations()


def filter_scope(spark: SparkSession, data_dir: str, prefix: str = "US", start_year: int = 1990, end_year: int = 2019) -> DataFrame:
    return Q.filter_scope(Dataset(spark, data_dir).observations((start_year, end_year)), _scope(prefix, start_year, end_year))


def valid_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_temperatures(Dataset(spark, data_dir).observations())


def valid_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_precipitation(Dataset(spark, data_dir).observations())


# -- stored tables ---------------------------------------------------------------

def _store_one(spark: SparkSession, data_dir: str, name: str, warehouse: str | None) -> DataFrame:
    ds = Dataset(spark, data_dir, warehouse)
    tables = ds.tables()
    frames = {
        "monthly_aggregates": tables.monthly,
        "yearly_aggregates": tables.yearly,
        "station_year_coverage": tables.coverage,
        "monthly_value_distribution": tables.distribution,
        "extreme_events": tables.events,
        "extreme_events_yearly_aggregates": tables.event_counts,
        "extreme_events_yearly_summary": tables.yearly_summary,
        "recent_extreme_events": tables.recent,
    }
    return BL.store_table(ds.store(), name, frames[name])


def monthly_aggregates(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "monthly_aggregates", warehouse)


def yearly_aggregates(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "yearly_aggregates", warehouse)


def station_year_coverage(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "station_year_coverage", warehouse)


def monthly_value_distribution(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "monthly_value_distribution", warehouse)


def extreme_events(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "extreme_events", warehouse)


def extreme_events_yearly_aggregates(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "extreme_events_yearly_aggregates", warehouse)


def extreme_events_yearly_summary(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "extreme_events_yearly_summary", warehouse)


def recent_extreme_events(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    return _store_one(spark, data_dir, "recent_extreme_events", warehouse)


def build_all_tables(spark: SparkSession, data_dir: str, names: Iterable[str] | None = None, warehouse: str | None = None) -> DataFrame:
    ds = Dataset(spark, data_dir, warehouse)
    return BL.build_tables(spark, ds.observations(), ds.store(), names)


def build_custom_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "readings_per_country_element_year",
    aggregation: Callable[[DataFrame], DataFrame] = BL.readings_per_country_element_year,
    warehouse: str | None = None,
) -> DataFrame:
    ds = Dataset(spark, data_dir, warehouse)
    return BL.build_custom_table(ds.store("custom"), ds.observations(), name, aggregation)


# -- scoped queries ------------------------------------------------------------------

def overview_climate(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.overview_climate(Dataset(spark, data_dir).tables((start_year, end_year)).yearly, _scope(prefix, start_year, end_year))


def overview_event_count(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.overview_event_count(Dataset(spark, data_dir).tables((start_year, end_year)).event_counts, _scope(prefix, start_year, end_year))


def overview_coverage(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.overview_coverage(Dataset(spark, data_dir).tables((start_year, end_year)).coverage, _scope(prefix, start_year, end_year))


def overview_record_days(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.overview_record_days(Dataset(spark, data_dir).tables((start_year, end_year)).yearly_summary, _scope(prefix, start_year, end_year))


def station_map(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return Q.station_map(ds.tables((start_year, end_year)).yearly, ds.stations(), _scope(prefix, start_year, end_year))


def trends_monthly(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.trends_monthly(Dataset(spark, data_dir).tables((start_year, end_year)).monthly, _scope(prefix, start_year, end_year))


def trends_yearly(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.trends_yearly(Dataset(spark, data_dir).tables((start_year, end_year)).yearly, _scope(prefix, start_year, end_year))


def monthly_climatology(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.monthly_climatology(Dataset(spark, data_dir).tables((start_year, end_year)).monthly, _scope(prefix, start_year, end_year))


def seasonal_summary(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    monthly = Dataset(spark, data_dir).tables((start_year, end_year)).monthly
    return Q.seasonal_summary(Q.monthly_climatology(monthly, _scope(prefix, start_year, end_year)))


def stat_indicators(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.stat_indicators(Dataset(spark, data_dir).tables((start_year, end_year)).monthly, _scope(prefix, start_year, end_year))


def statistics_histogram(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.statistics_histogram(Dataset(spark, data_dir).tables((start_year, end_year)).distribution, _scope(prefix, start_year, end_year))


def coverage_summary(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.coverage_summary(Dataset(spark, data_dir).tables((start_year, end_year)).coverage, _scope(prefix, start_year, end_year))


def coverage_per_station(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.coverage_per_station(Dataset(spark, data_dir).tables((start_year, end_year)).coverage, _scope(prefix, start_year, end_year))


def coverage_per_year(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.coverage_per_year(Dataset(spark, data_dir).tables((start_year, end_year)).coverage, _scope(prefix, start_year, end_year))


def event_yearly_counts(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.event_yearly_counts(Dataset(spark, data_dir).tables((start_year, end_year)).event_counts, _scope(prefix, start_year, end_year))


def event_totals(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.event_totals(Dataset(spark, data_dir).tables((start_year, end_year)).event_counts, _scope(prefix, start_year, end_year))


def event_most_recent(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.event_most_recent(Dataset(spark, data_dir).tables((start_year, end_year)).recent, _scope(prefix, start_year, end_year))


def event_latest_in_range(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return Q.event_latest_in_range(Dataset(spark, data_dir).tables((start_year, end_year)).events, _scope(prefix, start_year, end_year))


def compare_summary(spark, data_dir, prefix_a="US", prefix_b="CA", start_year=1990, end_year=2019) -> DataFrame:
    t = Dataset(spark, data_dir).tables((start_year, end_year))
    return Q.compare_summary(t.yearly, t.event_counts, prefix_a, prefix_b, start_year, end_year)


def compare_difference(spark, data_dir, prefix_a="US", prefix_b="CA", start_year=1990, end_year=2019) -> DataFrame:
    return Q.compare_difference(compare_summary(spark, data_dir, prefix_a, prefix_b, start_year, end_year))


def compare_series(spark, data_dir, prefix_a="US", prefix_b="CA", start_year=1990, end_year=2019) -> DataFrame:
    t = Dataset(spark, data_dir).tables((start_year, end_year))
    return Q.compare_series(t.monthly, t.yearly, prefix_a, prefix_b, start_year, end_year)


def _tables_of(ds: Dataset, years: tuple[int, int], *prefixes: str) -> Tables:
    """The tables of some stations and years, for reports that read several of them:
    the monthly table and the events are computed once, from one scan each, and kept
    for all others."""
    obs = ds.observations(years).where(reduce(or_, [prefix_match(p) for p in prefixes]))
    return Tables.from_bases(T.monthly_aggregates(obs).checkpoint(), T.extreme_events(obs).checkpoint())


# -- reports ---------------------------------------------------------------------------

def overview_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    tables = _tables_of(Dataset(spark, data_dir), (start_year, end_year), prefix)
    return R.overview_report(tables, _scope(prefix, start_year, end_year))


def map_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return R.map_report(ds.tables((start_year, end_year)), ds.stations(), _scope(prefix, start_year, end_year))


def trends_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return R.trends_report(Dataset(spark, data_dir).tables((start_year, end_year)), _scope(prefix, start_year, end_year))


def seasons_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return R.seasons_report(Dataset(spark, data_dir).tables((start_year, end_year)), _scope(prefix, start_year, end_year))


def statistics_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return R.statistics_report(Dataset(spark, data_dir).tables((start_year, end_year)), _scope(prefix, start_year, end_year))


def coverage_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019, warehouse: str | None = None) -> DataFrame:
    """The one-row coverage report. Its per-station rows are stored beside it, as the
    table ``coverage_per_station`` of the warehouse's ``reports``."""
    ds = Dataset(spark, data_dir, warehouse)
    report, per_station = R.coverage_report(ds.tables((start_year, end_year)), _scope(prefix, start_year, end_year))
    ds.store("reports").write(per_station, "coverage_per_station")
    return report


def extreme_events_report(spark, data_dir, prefix="US", start_year=1990, end_year=2019) -> DataFrame:
    return R.extreme_events_report(Dataset(spark, data_dir).tables((start_year, end_year)), _scope(prefix, start_year, end_year))


def comparison_report(spark, data_dir, prefix_a="US", prefix_b="CA", start_year=1990, end_year=2019) -> DataFrame:
    tables = _tables_of(Dataset(spark, data_dir), (start_year, end_year), prefix_a, prefix_b)
    return R.comparison_report(tables, prefix_a, prefix_b, start_year, end_year)


def stored_scope_reports(spark, data_dir, prefix="US", start_year=1990, end_year=2019, prefix_b="CA",
                         build: bool = True, warehouse: str | None = None) -> DataFrame:
    """Every report of a scope from the stored tables, as one table of figures. With
    ``build``, all eight tables are built and stored first; without, those that an
    earlier run has stored answer, no reading is touched, and a table that is missing
    raises ``FileNotFoundError``."""
    ds = Dataset(spark, data_dir, warehouse)
    if build:
        BL.build_tables(spark, ds.observations(), ds.store())
    return FG.scope_figures(Tables.stored(ds.store()), ds.stations(), _scope(prefix, start_year, end_year), prefix_b)


# -- bulk answers ---------------------------------------------------------------------

def batch_request_overviews(spark, data_dir) -> DataFrame:
    ds = Dataset(spark, data_dir)
    t = ds.tables()
    return B.batch_request_overviews(answered_scopes(ds.requests(), "overview"), t.yearly, t.event_counts, t.coverage)


def batch_request_trends(spark, data_dir) -> DataFrame:
    ds = Dataset(spark, data_dir)
    t = ds.tables()
    return B.batch_request_trends(answered_scopes(ds.requests(), "trends"), t.monthly, t.yearly)


def country_year_overview(spark, data_dir) -> DataFrame:
    t = Dataset(spark, data_dir).tables()
    return B.country_year_overview(t.yearly, t.event_counts, t.coverage)


def extreme_events_by_country_year(spark, data_dir) -> DataFrame:
    return B.extreme_events_by_country_year(Dataset(spark, data_dir).tables().events)


# -- profile ------------------------------------------------------------------------

def _base(spark, data_dir) -> DataFrame:
    return P.profile_base(Dataset(spark, data_dir).observations())


def profile_dataset(spark, data_dir) -> DataFrame:
    return P.profile_dataset(_base(spark, data_dir))


def profile_top_stations(spark, data_dir, n: int = 20) -> DataFrame:
    return P.profile_top_stations(_base(spark, data_dir), n)


def profile_top_countries(spark, data_dir, n: int = 20) -> DataFrame:
    return P.profile_top_countries(_base(spark, data_dir), n)


def profile_elements(spark, data_dir, n: int = 15) -> DataFrame:
    return P.profile_elements(_base(spark, data_dir), n)


def profile_temperature_validity(spark, data_dir) -> DataFrame:
    return P.profile_temperature_validity(_base(spark, data_dir))


def profile_temperature_stations(spark, data_dir, n: int = 10) -> DataFrame:
    return P.profile_temperature_stations(_base(spark, data_dir), n)


def profile_precipitation_validity(spark, data_dir) -> DataFrame:
    return P.profile_precipitation_validity(_base(spark, data_dir))


def profile_precipitation_stations(spark, data_dir, n: int = 10) -> DataFrame:
    return P.profile_precipitation_stations(_base(spark, data_dir), n)


def profile_first_years(spark, data_dir, n: int = 10) -> DataFrame:
    return P.profile_first_years(_base(spark, data_dir), n)


def profile_last_years(spark, data_dir, n: int = 10) -> DataFrame:
    return P.profile_last_years(_base(spark, data_dir), n)


def profile_recent_quality(spark, data_dir, since: int = 2015, n: int = 20) -> DataFrame:
    recent = Dataset(spark, data_dir).observations((since, 9999))
    return P.profile_recent_quality(P.profile_base(recent), since, n)


def quality_profile(spark, data_dir, since: int = 2015, warehouse: str | None = None) -> DataFrame:
    """All eleven profile sections from one scan: the (station, year, element)
    base is stored first, then every section reads it, and the report is stored
    as one table."""
    ds = Dataset(spark, data_dir, warehouse)
    store = ds.store("profile")
    store.write(P.profile_base(ds.observations()), "profile_base")
    report = P.quality_profile(store.read("profile_base"), since)
    store.write(report.coalesce(1), "quality_profile")
    return store.read("quality_profile")


# -- cleaning and inventories -------------------------------------------------------------

def quarantine_observations(spark, data_dir, warehouse: str | None = None) -> DataFrame:
    """Stores the valid rows as the table ``judged_observations`` and the rule breakers,
    with their reason, as its side set ``quarantined``; both are committed together.
    Returns the rule breakers.

    Each set is written as it is read. To write both in one pass, every task would first
    sort its rows by set, and hold them all for it."""
    ds = Dataset(spark, data_dir, warehouse)
    version = ds.store("clean").begin("judged_observations")
    judged = C.quarantine_reason(ds.raw())
    version.write_data(judged.where(F.col("reason").isNull()).drop("reason"))
    quarantined = version.write_extra("quarantined", judged.where(F.col("reason").isNotNull()))
    version.commit()
    return quarantined


def deduplicate_observations(spark, data_dir) -> DataFrame:
    return C.deduplicate_observations(C.by_station_month(Dataset(spark, data_dir).raw()))


def monthly_aggregates_corrected(spark, data_dir, warehouse: str | None = None) -> DataFrame:
    ds = Dataset(spark, data_dir, warehouse)
    corrected = T.monthly_aggregates(_corrected(ds))
    return BL.store_table(ds.store(), "monthly_aggregates_corrected", corrected, ("station_id", "year", "month"))


def station_day_wide(spark, data_dir) -> DataFrame:
    """Readings are hash-partitioned once by (station, date text): that layout
    already clusters both the deduplication key (station, date, element) and the
    per-day grouping, so the two aggregations share one shuffle."""
    ds = Dataset(spark, data_dir)
    by_day = ds.raw().repartition("station_id", "date")
    return A.station_day_wide(C.deduplicate_observations(by_day))


def station_element_inventory(spark, data_dir) -> DataFrame:
    return I.station_element_inventory(Dataset(spark, data_dir).observations())


def orphan_station_ids(spark, data_dir) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return I.orphan_station_ids(ds.raw(), ds.station_rows())


def stations_without_observations(spark, data_dir) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return I.stations_without_observations(ds.station_rows(), ds.raw())


# -- analytics -----------------------------------------------------------------------

def station_active_periods(spark, data_dir) -> DataFrame:
    return A.station_active_periods(Dataset(spark, data_dir).observations())


def heatwave_spells(spark, data_dir, min_days: int = 3) -> DataFrame:
    return A.heatwave_spells(C.valid_temperatures(Dataset(spark, data_dir).observations()), min_days)


def daily_temperature_anomalies(spark, data_dir) -> DataFrame:
    return A.daily_temperature_anomalies(C.valid_temperatures(Dataset(spark, data_dir).observations()))


def station_warming_trends(spark, data_dir) -> DataFrame:
    return A.station_warming_trends(Dataset(spark, data_dir).tables().yearly)


def monthly_temperature_anomalies(spark, data_dir) -> DataFrame:
    return A.monthly_temperature_anomalies(Dataset(spark, data_dir).tables().monthly)


def approx_stations_per_country_year(spark, data_dir) -> DataFrame:
    return X.approx_stations_per_country_year(Dataset(spark, data_dir).observations())


def approx_temperature_quantiles(spark, data_dir) -> DataFrame:
    return X.approx_temperature_quantiles(C.valid_temperatures(Dataset(spark, data_dir).observations()))


def approx_top_stations(spark, data_dir, n: int = 20) -> DataFrame:
    return X.approx_top_stations(Dataset(spark, data_dir).raw(), n)


def station_climate_clusters(spark, data_dir, k: int = 4) -> DataFrame:
    return K.station_climate_clusters(Dataset(spark, data_dir).tables().monthly, k)


def station_network_changes(spark, data_dir) -> DataFrame:
    return W.station_network_changes(Dataset(spark, data_dir).observations())


def operating_period_coverage(spark, data_dir, last_day: str = "2019-12-31") -> DataFrame:
    ds = Dataset(spark, data_dir)
    return W.operating_period_coverage(ds.observations(), ds.station_periods(), last_day)


# -- climate from corrected readings ------------------------------------------------------

def _corrected(ds: Dataset) -> DataFrame:
    """Date and value of the newest delivery of each station, day and element, typed."""
    return parse_readings(C.deduplicate_observations(C.by_station_month(ds.raw()), (*C.READING_KEY, "value")))


def climate_indices(spark, data_dir) -> DataFrame:
    by_day = Dataset(spark, data_dir).raw().repartition("station_id", "date")
    return CL.climate_indices(CL.valid_days(C.deduplicate_observations(by_day)))


def koppen_climate_classes(spark, data_dir) -> DataFrame:
    by_day = Dataset(spark, data_dir).raw().repartition("station_id", "date")
    return CC.koppen_climate_classes(CC.climate_normals(CL.valid_days(C.deduplicate_observations(by_day))))


def drought_index(spark, data_dir, min_years: int = 20) -> DataFrame:
    return CL.drought_index(C.valid_precipitation(_corrected(Dataset(spark, data_dir))), min_years)


def rain_return_levels(spark, data_dir, return_years: Iterable[int] = (2, 5, 10, 25, 50, 100),
                       min_days: int = 300, min_years: int = 10) -> DataFrame:
    rain = C.valid_precipitation(_corrected(Dataset(spark, data_dir)))
    return CL.rain_return_levels(rain, tuple(return_years), min_days, min_years)


def precipitation_percentile_days(spark, data_dir) -> DataFrame:
    return CL.precipitation_percentile_days(C.valid_precipitation(_corrected(Dataset(spark, data_dir))))


def snow_season_lengths(spark, data_dir, threshold_mm: int = 10) -> DataFrame:
    return CL.snow_season_lengths(station_day_wide(spark, data_dir), threshold_mm)


def global_temperature_index(spark, data_dir, start_year: int = 1991, end_year: int = 2020) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return CL.global_temperature_index(C.valid_temperatures(_corrected(ds)), ds.stations(), (start_year, end_year))


def fill_temperature_gaps(spark, data_dir, radius_km: float = 500.0) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return N.fill_temperature_gaps(C.valid_temperatures(_corrected(ds)), ds.stations(), radius_km)


def station_series_breaks(spark, data_dir, radius_km: float = 500.0, min_months: int = 60) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return N.station_series_breaks(C.valid_temperatures(_corrected(ds)), ds.stations(), radius_km, min_months)


def storm_events(spark, data_dir, radius_km: float = 250.0, threshold_mm: float = 70.0) -> DataFrame:
    ds = Dataset(spark, data_dir)
    return N.storm_events(C.valid_precipitation(_corrected(ds)), ds.stations(), radius_km, threshold_mm)


# -- incremental merges and streams -------------------------------------------------------

def upsert_observations(spark, data_dir, files_per_commit: int | None = None, max_commits: int | None = None,
                        warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.incremental import upsert_observations as upsert

    ds = Dataset(spark, data_dir, warehouse)
    return upsert(spark, ds.raw(), ds.store("incremental"), "readings", files_per_commit, max_commits)


def refresh_monthly_aggregates(spark, data_dir, files_per_commit: int | None = None, max_commits: int | None = None,
                               warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.incremental import refresh_monthly_aggregates as refresh

    ds = Dataset(spark, data_dir, warehouse)
    return refresh(spark, ds.raw(), ds.store("incremental"), "monthly_aggregates_corrected", files_per_commit, max_commits)


def scheduled_update(spark, data_dir, max_files: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Apply all delivered files that earlier runs haven't, update the eight tables that
    are built from the clean readings, and return what each file did."""
    from stationflow.streaming.update import apply_deliveries

    ds = Dataset(spark, data_dir, warehouse)
    readings = ds.store("scheduled/readings")
    report = apply_deliveries(spark, ds.raw(), readings, "readings", max_files)
    BL.update_tables(readings, "readings", ds.store("scheduled/tables"))
    return report


def _stream_root(ds: Dataset, name: str) -> str:
    return f"{ds.warehouse()}/streams/{name}"


def stream_extreme_events(spark, data_dir, max_files_per_trigger: int | None = None,
                          warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.events import stream_extreme_events as run
    from stationflow.streaming.sources import observation_stream

    ds = Dataset(spark, data_dir, warehouse)
    root = _stream_root(ds, "stream_extreme_events")
    run(observation_stream(spark, ds.path("observations"), max_files_per_trigger), f"{root}/events", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/events").select("station_id", "date", "event_type", "value", "loaded_at")


def stream_recent_extreme_events(spark, data_dir, max_files_per_trigger: int | None = None,
                                 warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.events import stream_recent_extreme_events as run
    from stationflow.streaming.sources import observation_stream

    ds = Dataset(spark, data_dir, warehouse)
    root = _stream_root(ds, "stream_recent_extreme_events")
    store = TableStore(spark, f"{root}/tables")
    run(observation_stream(spark, ds.path("observations"), max_files_per_trigger), store, "latest", f"{root}/checkpoint")
    return store.read("latest", ("station_id", "year", "event_type", "value", "date"))


def stream_daily_precipitation(spark, data_dir, max_files_per_trigger: int | None = None,
                               warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.precipitation import daily_totals
    from stationflow.streaming.precipitation import stream_daily_precipitation as run
    from stationflow.streaming.sources import observation_stream

    ds = Dataset(spark, data_dir, warehouse)
    root = _stream_root(ds, "stream_daily_precipitation")
    store = TableStore(spark, f"{root}/tables")
    run(observation_stream(spark, ds.path("observations"), max_files_per_trigger), store, "daily", f"{root}/checkpoint")
    return daily_totals(store.read("daily"))


def stream_ingest_monitor(spark, data_dir, max_files_per_trigger: int | None = None,
                          warehouse: str | None = None) -> DataFrame:
    from stationflow.streaming.monitor import ingest_report
    from stationflow.streaming.monitor import stream_ingest_monitor as run
    from stationflow.streaming.sources import observation_stream

    ds = Dataset(spark, data_dir, warehouse)
    root = _stream_root(ds, "stream_ingest_monitor")
    store = TableStore(spark, f"{root}/tables")
    run(observation_stream(spark, ds.path("observations"), max_files_per_trigger), store, "files", f"{root}/checkpoint")
    return ingest_report(store.read("files"))
