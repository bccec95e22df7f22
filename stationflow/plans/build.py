"""Building the stored tables.

``build_tables`` materialises the eight aggregate tables, or only the named
ones, under one ``TableStore`` root. ``monthly_aggregates`` and
``extreme_events`` are built from the readings; the six others read the stored
monthly and event tables (or, when those are neither stored nor being built,
derive them lazily without storing them). Every table is committed on its own,
so a failed run leaves earlier versions readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from stationflow.operators import tables as T
from stationflow.schema import RAW_COLUMNS, TABLE_COLUMNS, TABLE_NAMES
from stationflow.sources.observations import parse_observations
from stationflow.sources.store import TableStore

_BASES = ("monthly_aggregates", "extreme_events")

_DERIVED: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "yearly_aggregates": ("monthly_aggregates", T.yearly_aggregates),
    "station_year_coverage": ("monthly_aggregates", T.station_year_coverage),
    "monthly_value_distribution": ("monthly_aggregates", T.monthly_value_distribution),
    "extreme_events_yearly_aggregates": ("extreme_events", T.extreme_events_yearly_aggregates),
    "extreme_events_yearly_summary": ("extreme_events", T.extreme_events_yearly_summary),
    "recent_extreme_events": ("extreme_events", T.recent_extreme_events),
}

# Sort keys that cluster each stored table by station: files cover disjoint
# station ranges, so a prefix scope skips the files and row groups of others.
_CLUSTER = {
    "monthly_aggregates": ("station_id", "year", "month"),
    "extreme_events": ("station_id", "date", "event_type"),
}


def clustered(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Range-partition by the leading keys and sort within partitions, so each
    output file holds a contiguous key range. Up to three keys together split even
    one station, or country, with a very long record across partitions."""
    keys = list(keys)
    return df.repartitionByRange(*keys[:3]).sortWithinPartitions(*keys[:3])


def store_table(store: TableStore, name: str, df: DataFrame, keys: Iterable[str] | None = None, meta: dict | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``name`` (clustered by ``keys``, default
    ``station_id`` then ``year``) and return the stored table."""
    keys = list(keys) if keys else list(_CLUSTER.get(name, ("station_id", "year")))
    columns = TABLE_COLUMNS.get(name, tuple(df.columns))
    store.write(clustered(df.select(*columns), keys), name, meta=meta)
    return store.read(name, columns)


def validate_names(names: Iterable[str] | None) -> list[str]:
    """The tables to build, in dependency order; all eight when ``names`` is None.
    An empty or unknown name raises ``ValueError`` before anything is written."""
    if names is None:
        return list(TABLE_NAMES)
    names = list(names)
    if not names:
        raise ValueError("no table names given")
    unknown = [n for n in names if n not in TABLE_NAMES]
    if unknown or any(not n for n in names):
        raise ValueError(f"unknown table names: {unknown}")
    order = list(_BASES) + [n for n in TABLE_NAMES if n not in _BASES]
    return [n for n in order if n in set(names)]


def build_tables(spark: SparkSession, obs: DataFrame, store: TableStore, names: Iterable[str] | None = None) -> DataFrame:
    """Build the named tables (default all eight) into ``store`` and return one
    row per table written: ``table_name`` and its row count ``rows``."""
    todo = validate_names(names)
    bases: dict[str, DataFrame] = {}

    def base(name: str) -> DataFrame:
        if name not in bases:
            if store.exists(name):
                bases[name] = store.read(name, TABLE_COLUMNS[name])
            else:
                bases[name] = T.monthly_aggregates(obs) if name == "monthly_aggregates" else T.extreme_events(obs)
        return bases[name]

    counts = []
    for name in todo:
        if name == "monthly_aggregates":
            bases[name] = store_table(store, name, T.monthly_aggregates(obs))
            result = bases[name]
        elif name == "extreme_events":
            bases[name] = store_table(store, name, T.extreme_events(obs))
            result = bases[name]
        else:
            source, fn = _DERIVED[name]
            result = store_table(store, name, fn(base(source)))
        counts.append((name, result.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def update_tables(readings: TableStore, name: str, store: TableStore) -> None:
    """Bring all eight tables in ``store`` up to date with the stored readings ``name``,
    which are partitioned by year, as ``year_part``.

    Every table notes which version of each year's readings it was built from, so only
    the years that differ are computed again, after a stop too. The latest events of
    each station are taken from the stored events of all years.
    """
    source = readings.partitions(name)
    for table in TABLE_NAMES:
        built = store.meta(table).get("source", {})
        years = [int(part.partition("=")[2]) for part, version in source.items() if built.get(part) != version]
        if store.exists(table) and not years:
            continue
        version = store.begin(table)
        if table == "recent_extreme_events":
            version.write_data(T.recent_extreme_events(store.read("extreme_events", TABLE_COLUMNS["extreme_events"])))
        else:
            if table in _BASES:
                obs = parse_observations(readings.read(name, RAW_COLUMNS, years))
                rows = T.monthly_aggregates(obs) if table == "monthly_aggregates" else T.extreme_events(obs)
            else:
                base, derive = _DERIVED[table]
                rows = derive(store.read(base, TABLE_COLUMNS[base], years))
            if "year" not in rows.columns:
                rows = rows.withColumn("year", F.year("date"))
            version.write_partitions(rows, "year", replaced=years)
        version.commit({"source": source})


def build_custom_table(
    store: TableStore, obs: DataFrame, name: str, aggregation: Callable[[DataFrame], DataFrame], keys: Iterable[str] | None = None
) -> DataFrame:
    """Apply a caller's aggregation to typed readings and store the result as the
    table ``name`` (an empty name raises ``ValueError``). Returns the stored
    table."""
    if not name:
        raise ValueError("table name must not be empty")
    result = obs.transform(aggregation)
    if keys is None:
        # Several columns, so that the rows of one country or element can be split too.
        plain = [f.name for f in result.schema.fields if isinstance(f.dataType, AtomicType)]
        keys = [c for c in ("station_id", "year") if c in result.columns] + [c for c in plain if c not in ("station_id", "year")]
    return store_table(store, name, result, keys)


def readings_per_country_element_year(obs: DataFrame) -> DataFrame:
    """Example custom aggregation: readings, non-null values and flagged readings
    per country, element and year."""
    return obs.groupBy("country_code", "element", "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("readings"),
        F.count("qflag").alias("flagged"),
    )
