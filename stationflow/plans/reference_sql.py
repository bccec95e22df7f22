"""DuckDB SQL stating what the scoped queries and the bulk answers return, for
the default scope (prefix ``US``, years 1990-2019) and comparison (``US``
against ``CA``), over views named ``observations``, ``stations`` and
``report_requests``. The tests compare the Spark queries with these."""

from __future__ import annotations

from stationflow.operators.reference_sql import with_tables

SCOPE = "starts_with(station_id, 'US') AND year BETWEEN 1990 AND 2019"
ALL_EVENTS = "(heatwave_count + coldwave_count + heavy_precip_count + snowfall_count)"

FILTER_SCOPE_SQL = with_tables(f"SELECT * FROM typed WHERE {SCOPE}")

OVERVIEW_CLIMATE_SQL = with_tables(
    f"""SELECT avg(avg_tmin) AS avg_min_temp, avg(avg_tmax) AS avg_max_temp, avg(avg_snow_depth) AS avg_snow_depth,
      sum(total_precip) AS total_precipitation FROM yearly WHERE {SCOPE}"""
)

OVERVIEW_EVENT_COUNT_SQL = with_tables(
    f"SELECT CAST(sum({ALL_EVENTS}) AS BIGINT) AS extreme_events_count FROM event_counts WHERE {SCOPE}"
)

OVERVIEW_COVERAGE_SQL = with_tables(
    f"""SELECT avg(missing_percentage) AS missing_percentage, 100 - avg(missing_percentage) AS coverage
    FROM coverage WHERE {SCOPE}"""
)

OVERVIEW_RECORD_DAYS_SQL = with_tables(
    f"""SELECT event_type, value, date FROM (
      SELECT *, row_number() OVER (PARTITION BY event_type
        ORDER BY CASE WHEN event_type = 'coldwave' THEN value ELSE -value END, date, station_id) AS rn
      FROM yearly_summary WHERE {SCOPE}) r WHERE rn = 1"""
)

STATION_MAP_SQL = with_tables(
    f"""SELECT y.station_id, avg_tmin, avg_tmax, total_precip, avg_snow_depth, s.name, s.latitude, s.longitude,
      s.elevation, (avg_tmin + avg_tmax) / 2 AS avg_temp
    FROM (SELECT station_id, avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax, sum(total_precip) AS total_precip,
            avg(avg_snow_depth) AS avg_snow_depth FROM yearly WHERE {SCOPE} GROUP BY station_id) y
    LEFT JOIN stations s ON s.id = y.station_id"""
)

MAP_REPORT_SQL = with_tables(
    f"""SELECT y.station_id, s.name, s.latitude, s.longitude, s.elevation, avg_tmin, avg_tmax,
      (avg_tmin + avg_tmax) / 2 AS avg_temp, total_precip, avg_snow_depth
    FROM (SELECT station_id, avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax, sum(total_precip) AS total_precip,
            avg(avg_snow_depth) AS avg_snow_depth FROM yearly WHERE {SCOPE} GROUP BY station_id) y
    LEFT JOIN stations s ON s.id = y.station_id"""
)

_MEASURES = "avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax, sum(total_precip) AS total_precip, avg(avg_snow_depth) AS avg_snow_depth"

TRENDS_MONTHLY_SQL = with_tables(
    f"""SELECT printf('%04d-%02d', year, month) AS timestamp, {_MEASURES}
    FROM monthly WHERE {SCOPE} GROUP BY year, month ORDER BY year, month"""
)

TRENDS_YEARLY_SQL = with_tables(
    f"""SELECT printf('%04d', year) AS timestamp, {_MEASURES}
    FROM yearly WHERE {SCOPE} GROUP BY year ORDER BY year"""
)

_CLIMATOLOGY = f"""(SELECT month,
      CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month BETWEEN 3 AND 5 THEN 'Spring'
           WHEN month BETWEEN 6 AND 8 THEN 'Summer' WHEN month BETWEEN 9 AND 11 THEN 'Autumn' END AS season,
      avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax, (avg(avg_tmin) + avg(avg_tmax)) / 2 AS avg_temp,
      sum(total_precip) AS total_precip, avg(avg_snow_depth) AS avg_snow_depth
    FROM monthly WHERE {SCOPE} GROUP BY month)"""

MONTHLY_CLIMATOLOGY_SQL = with_tables(f"SELECT * FROM {_CLIMATOLOGY} c ORDER BY month")

SEASONAL_SUMMARY_SQL = with_tables(
    f"""SELECT lower(season) AS season, avg(avg_temp) AS avg_temp, min(avg_tmin) AS temp_min,
      max(avg_tmax) AS temp_max, avg(total_precip) AS total_precip, avg(avg_snow_depth) AS avg_snow_depth
    FROM {_CLIMATOLOGY} c GROUP BY lower(season)"""
)


_STAT_COLUMNS = (("tmin", "avg_tmin"), ("tmax", "avg_tmax"), ("precip", "total_precip"), ("snow", "avg_snow_depth"))


def _stats(short: str, column: str) -> str:
    # Population skewness from central moments about the scope's mean; null for
    # zero variance (one value, or all equal).
    d = f"({column} - mu.mu_{short})"
    return f"""
      avg({column}) AS mean_{short},
      stddev_samp({column}) AS std_{short},
      CASE WHEN avg(power({d}, 2)) > 0 THEN avg(power({d}, 3)) / power(avg(power({d}, 2)), 1.5) END AS skew_{short},
      min({column}) AS min_{short},
      max({column}) AS max_{short}"""


STAT_INDICATORS_SQL = with_tables(
    "SELECT "
    + ",".join(_stats(s, c) for s, c in _STAT_COLUMNS)
    + f" FROM (SELECT * FROM monthly WHERE {SCOPE}) m, (SELECT "
    + ", ".join(f"avg({c}) AS mu_{s}" for s, c in _STAT_COLUMNS)
    + f" FROM monthly WHERE {SCOPE}) mu"
)

STATISTICS_HISTOGRAM_SQL = with_tables(
    f"""SELECT CASE variable WHEN 'avg_tmax' THEN 'max_temp' WHEN 'avg_tmin' THEN 'min_temp'
             WHEN 'total_precip' THEN 'precipitation' WHEN 'avg_snow_depth' THEN 'snow_depth' END AS variable,
      bin_min AS start, bin_max AS "end", CAST(sum(count) AS BIGINT) AS count
    FROM distribution WHERE {SCOPE} AND variable IN ('avg_tmax', 'avg_tmin', 'total_precip', 'avg_snow_depth')
    GROUP BY 1, 2, 3"""
)

_MISSING = "(missing_tmin + missing_tmax + missing_precip + missing_snow)"

COVERAGE_SUMMARY_SQL = with_tables(
    f"""SELECT CAST(sum({_MISSING}) AS BIGINT) AS total_missing_days, avg(missing_percentage) AS missing_percentage,
      CAST(count(DISTINCT station_id) AS BIGINT) AS stations_count FROM coverage WHERE {SCOPE}"""
)

COVERAGE_PER_STATION_SQL = with_tables(
    f"""SELECT station_id, 100 - avg(missing_percentage) AS coverage_percentage,
      CAST(sum({_MISSING}) AS BIGINT) AS missing_days, min(year) AS start_year, max(year) AS end_year
    FROM coverage WHERE {SCOPE} GROUP BY station_id"""
)

COVERAGE_PER_YEAR_SQL = with_tables(
    f"""SELECT year, CAST(sum(missing_tmin + missing_tmax) AS BIGINT) AS missing_temp,
      CAST(sum(missing_precip) AS BIGINT) AS missing_precip, CAST(sum(missing_snow) AS BIGINT) AS missing_snow
    FROM coverage WHERE {SCOPE} GROUP BY year ORDER BY year"""
)

EVENT_YEARLY_COUNTS_SQL = with_tables(
    f"""SELECT year, CAST(sum(heatwave_count) AS BIGINT) AS heatwave_count,
      CAST(sum(coldwave_count) AS BIGINT) AS coldwave_count, CAST(sum(heavy_precip_count) AS BIGINT) AS heavy_precip_count,
      CAST(sum(snowfall_count) AS BIGINT) AS snowfall_count
    FROM event_counts WHERE {SCOPE} GROUP BY year ORDER BY year"""
)

EVENT_TOTALS_SQL = with_tables(
    f"""SELECT CAST(sum(heatwave_count) AS BIGINT) AS heatwave_total, CAST(sum(coldwave_count) AS BIGINT) AS coldwave_total,
      CAST(sum(heavy_precip_count) AS BIGINT) AS heavy_precip_total, CAST(sum(snowfall_count) AS BIGINT) AS snowfall_total
    FROM event_counts WHERE {SCOPE}"""
)

EVENT_MOST_RECENT_SQL = with_tables(
    f"""SELECT event_type, date, value FROM (
      SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY date DESC, station_id, value DESC) AS rn
      FROM recent WHERE {SCOPE}) r WHERE rn = 1"""
)

EVENT_LATEST_IN_RANGE_SQL = with_tables(
    """SELECT event_type, date, value, station_id FROM (
      SELECT station_id, date, event_type,
        CASE WHEN event_type = 'heavy_snow' THEN value / 10 ELSE value END AS value,
        row_number() OVER (PARTITION BY event_type ORDER BY date DESC, station_id, value DESC) AS rn
      FROM events WHERE starts_with(station_id, 'US') AND year(date) BETWEEN 1990 AND 2019) r WHERE rn = 1"""
)

_SIDES = """(SELECT 'A' AS side, 'US' AS p UNION ALL SELECT 'B', 'CA')"""

COMPARE_SUMMARY_SQL = with_tables(
    f"""SELECT s.side, c.avg_temp, c.min_temp, c.max_temp, c.total_precip, e.extreme_events
    FROM {_SIDES} s
    LEFT JOIN (SELECT side, avg(avg_temp) AS avg_temp, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
                 sum(total_precip) AS total_precip
               FROM {_SIDES} x JOIN yearly y ON starts_with(y.station_id, x.p)
               WHERE y.year BETWEEN 1990 AND 2019 GROUP BY side) c ON c.side = s.side
    LEFT JOIN (SELECT side, CAST(sum({ALL_EVENTS}) AS BIGINT) AS extreme_events
               FROM {_SIDES} x JOIN event_counts y ON starts_with(y.station_id, x.p)
               WHERE y.year BETWEEN 1990 AND 2019 GROUP BY side) e ON e.side = s.side"""
)

COMPARE_DIFFERENCE_SQL = with_tables(
    f"""SELECT a.avg_temp - b.avg_temp AS avg_temp, a.total_precip - b.total_precip AS total_precip,
      a.extreme_events - b.extreme_events AS extreme_events
    FROM (SELECT avg(avg_temp) AS avg_temp, sum(total_precip) AS total_precip FROM yearly
          WHERE starts_with(station_id, 'US') AND year BETWEEN 1990 AND 2019) ac,
         (SELECT avg(avg_temp) AS avg_temp, sum(total_precip) AS total_precip FROM yearly
          WHERE starts_with(station_id, 'CA') AND year BETWEEN 1990 AND 2019) bc,
         (SELECT CAST(sum({ALL_EVENTS}) AS BIGINT) AS extreme_events FROM event_counts
          WHERE starts_with(station_id, 'US') AND year BETWEEN 1990 AND 2019) ae,
         (SELECT CAST(sum({ALL_EVENTS}) AS BIGINT) AS extreme_events FROM event_counts
          WHERE starts_with(station_id, 'CA') AND year BETWEEN 1990 AND 2019) be,
         LATERAL (SELECT ac.avg_temp, ac.total_precip, ae.extreme_events) a,
         LATERAL (SELECT bc.avg_temp, bc.total_precip, be.extreme_events) b"""
)

# Thirty years is more than 200 months, so the comparison series is yearly.
COMPARE_SERIES_SQL = with_tables(
    f"""SELECT side, printf('%04d', year) AS timestamp, max(max_temp) AS max_temp, min(min_temp) AS min_temp,
      sum(total_precip) AS total_precip
    FROM {_SIDES} x JOIN yearly y ON starts_with(y.station_id, x.p)
    WHERE y.year BETWEEN 1990 AND 2019 GROUP BY side, year ORDER BY side, year"""
)

# -- bulk answers ------------------------------------------------------------------

_REQUESTED = """(SELECT country_prefix, start_year, end_year, CAST(count(*) AS BIGINT) AS requests
    FROM report_requests WHERE endpoint = '{endpoint}' AND status = 200 AND country_prefix IS NOT NULL
      AND start_year IS NOT NULL AND end_year IS NOT NULL
    GROUP BY country_prefix, start_year, end_year)"""

BATCH_REQUEST_OVERVIEWS_SQL = with_tables(
    f"""SELECT r.country_prefix, r.start_year, r.end_year, r.requests,
      (SELECT avg(avg_tmin) FROM yearly y WHERE starts_with(y.station_id, r.country_prefix) AND y.year BETWEEN r.start_year AND r.end_year) AS avg_min_temp,
      (SELECT avg(avg_tmax) FROM yearly y WHERE starts_with(y.station_id, r.country_prefix) AND y.year BETWEEN r.start_year AND r.end_year) AS avg_max_temp,
      (SELECT avg(avg_snow_depth) FROM yearly y WHERE starts_with(y.station_id, r.country_prefix) AND y.year BETWEEN r.start_year AND r.end_year) AS avg_snow_depth,
      (SELECT sum(total_precip) FROM yearly y WHERE starts_with(y.station_id, r.country_prefix) AND y.year BETWEEN r.start_year AND r.end_year) AS total_precipitation,
      (SELECT CAST(sum({ALL_EVENTS}) AS BIGINT) FROM event_counts e WHERE starts_with(e.station_id, r.country_prefix) AND e.year BETWEEN r.start_year AND r.end_year) AS extreme_events_count,
      (SELECT avg(missing_percentage) FROM coverage c WHERE starts_with(c.station_id, r.country_prefix) AND c.year BETWEEN r.start_year AND r.end_year) AS missing_percentage,
      100 - (SELECT avg(missing_percentage) FROM coverage c WHERE starts_with(c.station_id, r.country_prefix) AND c.year BETWEEN r.start_year AND r.end_year) AS coverage
    FROM {_REQUESTED.format(endpoint='overview')} r"""
)

BATCH_REQUEST_TRENDS_SQL = with_tables(
    f"""SELECT r.country_prefix, r.start_year, r.end_year, printf('%04d', y.year) AS timestamp,
      avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax, sum(total_precip) AS total_precip,
      avg(avg_snow_depth) AS avg_snow_depth
    FROM {_REQUESTED.format(endpoint='trends')} r JOIN yearly y
      ON starts_with(y.station_id, r.country_prefix) AND y.year BETWEEN r.start_year AND r.end_year
    WHERE (r.end_year - r.start_year + 1) * 12 > 200
    GROUP BY r.country_prefix, r.start_year, r.end_year, y.year
    UNION ALL
    SELECT r.country_prefix, r.start_year, r.end_year, printf('%04d-%02d', m.year, m.month) AS timestamp,
      avg(avg_tmin), avg(avg_tmax), sum(total_precip), avg(avg_snow_depth)
    FROM {_REQUESTED.format(endpoint='trends')} r JOIN monthly m
      ON starts_with(m.station_id, r.country_prefix) AND m.year BETWEEN r.start_year AND r.end_year
    WHERE (r.end_year - r.start_year + 1) * 12 <= 200
    GROUP BY r.country_prefix, r.start_year, r.end_year, m.year, m.month"""
)

COUNTRY_YEAR_OVERVIEW_SQL = with_tables(
    f"""SELECT c.country_code, c.year, avg_min_temp, avg_max_temp, avg_snow_depth, total_precipitation,
      extreme_events_count, missing_percentage
    FROM (SELECT substr(station_id, 1, 2) AS country_code, year, avg(avg_tmin) AS avg_min_temp,
            avg(avg_tmax) AS avg_max_temp, avg(avg_snow_depth) AS avg_snow_depth, sum(total_precip) AS total_precipitation
          FROM yearly WHERE year IS NOT NULL GROUP BY 1, 2) c
    LEFT JOIN (SELECT substr(station_id, 1, 2) AS country_code, year, CAST(sum({ALL_EVENTS}) AS BIGINT) AS extreme_events_count
               FROM event_counts WHERE year IS NOT NULL GROUP BY 1, 2) e USING (country_code, year)
    LEFT JOIN (SELECT substr(station_id, 1, 2) AS country_code, year, avg(missing_percentage) AS missing_percentage
               FROM coverage WHERE year IS NOT NULL GROUP BY 1, 2) v USING (country_code, year)"""
)


def _figures(section: str, sql: str, keys: str, measures: str, date: str = "CAST(NULL AS DATE)") -> str:
    item = "concat_ws('|', " + ", ".join(f'CAST("{k}" AS VARCHAR)' for k in keys.split()) + ")" if keys else "''"
    pairs = ", ".join(f"""{{'measure': '{m}', 'value': CAST("{m}" AS DOUBLE)}}""" for m in measures.split())
    return f"""SELECT '{section}' AS section, item, pair.measure AS measure, pair.value AS value, date
    FROM (SELECT {item} AS item, {date} AS date, unnest([{pairs}]) AS pair FROM ({sql}) q) f"""


_SERIES = "avg_tmin avg_tmax total_precip avg_snow_depth"

STORED_SCOPE_REPORTS_SQL = "\nUNION ALL\n".join(
    _figures(*section)
    for section in (
        ("overview_climate", OVERVIEW_CLIMATE_SQL, "", "avg_min_temp avg_max_temp avg_snow_depth total_precipitation"),
        ("overview_event_count", OVERVIEW_EVENT_COUNT_SQL, "", "extreme_events_count"),
        ("overview_coverage", OVERVIEW_COVERAGE_SQL, "", "missing_percentage coverage"),
        ("overview_record_days", OVERVIEW_RECORD_DAYS_SQL, "event_type", "value", "date"),
        ("station_map", STATION_MAP_SQL, "station_id", f"{_SERIES} latitude longitude elevation avg_temp"),
        ("monthly_climatology", MONTHLY_CLIMATOLOGY_SQL, "month", f"{_SERIES} avg_temp"),
        ("seasonal_summary", SEASONAL_SUMMARY_SQL, "season", "avg_temp temp_min temp_max total_precip avg_snow_depth"),
        ("stat_indicators", STAT_INDICATORS_SQL, "",
         " ".join(f"{m}_{short}" for short, _ in _STAT_COLUMNS for m in ("mean", "std", "skew", "min", "max"))),
        ("statistics_histogram", STATISTICS_HISTOGRAM_SQL, "variable start", "end count"),
        ("coverage_summary", COVERAGE_SUMMARY_SQL, "", "total_missing_days missing_percentage stations_count"),
        ("coverage_per_station", COVERAGE_PER_STATION_SQL, "station_id",
         "coverage_percentage missing_days start_year end_year"),
        ("coverage_per_year", COVERAGE_PER_YEAR_SQL, "year", "missing_temp missing_precip missing_snow"),
        ("event_yearly_counts", EVENT_YEARLY_COUNTS_SQL, "year",
         "heatwave_count coldwave_count heavy_precip_count snowfall_count"),
        ("event_totals", EVENT_TOTALS_SQL, "", "heatwave_total coldwave_total heavy_precip_total snowfall_total"),
        ("event_most_recent", EVENT_MOST_RECENT_SQL, "event_type", "value", "date"),
        ("compare_summary", COMPARE_SUMMARY_SQL, "side", "avg_temp min_temp max_temp total_precip extreme_events"),
        ("compare_difference", COMPARE_DIFFERENCE_SQL, "", "avg_temp total_precip extreme_events"),
        ("compare_series", COMPARE_SERIES_SQL, "side timestamp", "max_temp min_temp total_precip"),
        ("trends_yearly", TRENDS_YEARLY_SQL, "timestamp", _SERIES),
    )
)
