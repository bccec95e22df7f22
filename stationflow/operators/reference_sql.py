r"""DuckDB SQL stating what the table builders, profile, cleaning and analytics
operators return, over views named ``observations`` and ``stations``.

These are the independent statements the tests compare the Spark operators
with. Each constant is a complete query; the shared pieces below are its common
table expressions.
"""

from __future__ import annotations


def round_half_away_sql(num: str, den: str, places: int) -> str:
    """``num / den`` rounded half away from zero in integer arithmetic."""
    s = 10**places
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((abs(({num}) * {s}) * 2 + ({den})) "
        f"// (2 * ({den}))) AS DOUBLE) / {s} END)"
    )


# Typed readings: value and date parsed as the loader does, bad text null.
OBS_CTE = r"""
obs AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date >= '0001'
              THEN CAST(TRY_STRPTIME(date, '%Y%m%d') AS DATE) END AS date,
         element,
         CASE WHEN regexp_full_match(value, '[ \t]*[+-]?[0-9]+[ \t]*')
              THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS INTEGER) END AS value,
         mflag, qflag, sflag, obs_time, source_file, loaded_at
  FROM observations
),
typed AS (
  SELECT station_id, date, element, value, mflag, qflag, sflag, obs_time,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         substr(station_id, 1, 2) AS country_code, source_file, loaded_at
  FROM obs
)"""


def _of(el: str) -> str:
    return f"CASE WHEN element = '{el}' THEN value END"


MONTHLY_CTE = f"""
monthly AS (
  SELECT station_id, year, month,
    avg({_of('TMIN')}) / 10 AS avg_tmin,
    avg({_of('TMAX')}) / 10 AS avg_tmax,
    (avg({_of('TMIN')}) + avg({_of('TMAX')})) / 20 AS avg_temp,
    CAST(min({_of('TMIN')}) AS DOUBLE) / 10 AS min_temp,
    CAST(max({_of('TMAX')}) AS DOUBLE) / 10 AS max_temp,
    CAST(sum({_of('PRCP')}) AS DOUBLE) / 10 AS total_precip,
    CAST(max({_of('PRCP')}) AS DOUBLE) / 10 AS max_precip,
    avg({_of('SNWD')}) / 10 AS avg_snow_depth,
    CAST(max({_of('SNWD')}) AS DOUBLE) / 10 AS max_snow_depth,
    CAST(day(last_day(make_date(year, month, 1))) - count({_of('TMIN')}) AS BIGINT) AS missing_tmin,
    CAST(day(last_day(make_date(year, month, 1))) - count({_of('TMAX')}) AS BIGINT) AS missing_tmax,
    CAST(day(last_day(make_date(year, month, 1))) - count({_of('PRCP')}) AS BIGINT) AS missing_precip,
    CAST(day(last_day(make_date(year, month, 1))) - count({_of('SNWD')}) AS BIGINT) AS missing_snow
  FROM typed
  GROUP BY station_id, year, month
)"""

YEARLY_CTE = """
yearly AS (
  SELECT station_id, year,
    avg(avg_tmin) AS avg_tmin, avg(avg_tmax) AS avg_tmax,
    (avg(avg_tmin) + avg(avg_tmax)) / 2 AS avg_temp,
    min(min_temp) AS min_temp, max(max_temp) AS max_temp,
    sum(total_precip) AS total_precip, max(max_precip) AS max_precip,
    avg(avg_snow_depth) AS avg_snow_depth, max(max_snow_depth) AS max_snow_depth
  FROM monthly
  GROUP BY station_id, year
)"""

_DAYS = "(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)"

COVERAGE_CTE = f"""
coverage_sums AS (
  SELECT station_id, year,
    CAST(sum(missing_tmin) AS BIGINT) AS missing_tmin, CAST(sum(missing_tmax) AS BIGINT) AS missing_tmax,
    CAST(sum(missing_precip) AS BIGINT) AS missing_precip, CAST(sum(missing_snow) AS BIGINT) AS missing_snow
  FROM monthly GROUP BY station_id, year
),
coverage AS (
  SELECT station_id, year, missing_tmin, missing_tmax, missing_precip, missing_snow,
    CAST({_DAYS} AS INTEGER) AS days_in_year,
    {round_half_away_sql('(missing_tmin + missing_tmax + missing_precip + missing_snow) * 100', '4 * ' + _DAYS, 2)}
      AS missing_percentage
  FROM coverage_sums
)"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT station_id, year, '{name}' AS variable, {name} AS v, {width} AS w FROM monthly WHERE {name} IS NOT NULL"
    for name, width in (
        ("avg_tmin", 1), ("avg_tmax", 1), ("avg_temp", 1), ("total_precip", 5), ("avg_snow_depth", 5),
    )
)

DISTRIBUTION_CTE = f"""
distribution AS (
  SELECT station_id, year, variable, CAST(floor(v / w) * w AS BIGINT) AS bin_min,
         CAST(floor(v / w) * w + w AS BIGINT) AS bin_max, count(*) AS count
  FROM ({_UNPIVOT}) u
  GROUP BY station_id, year, variable, CAST(floor(v / w) * w AS BIGINT), CAST(floor(v / w) * w + w AS BIGINT)
)"""

EVENTS_CTE = """
events AS (
  SELECT station_id, date,
    CASE WHEN element = 'TMAX' AND value > 300 THEN 'heatwave'
         WHEN element = 'TMIN' AND value < 50 THEN 'coldwave'
         WHEN element = 'PRCP' AND value >= 700 THEN 'heavy_precip'
         WHEN element = 'SNWD' AND value >= 10 THEN 'heavy_snow' END AS event_type,
    CASE WHEN element = 'SNWD' THEN CAST(value AS DOUBLE) ELSE CAST(value AS DOUBLE) / 10 END AS value
  FROM typed
  WHERE (element = 'TMAX' AND value > 300) OR (element = 'TMIN' AND value < 50)
     OR (element = 'PRCP' AND value >= 700) OR (element = 'SNWD' AND value >= 10)
)"""

EVENT_COUNTS_CTE = """
event_counts AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year,
    count(CASE WHEN event_type = 'heatwave' THEN 1 END) AS heatwave_count,
    count(CASE WHEN event_type = 'coldwave' THEN 1 END) AS coldwave_count,
    count(CASE WHEN event_type = 'heavy_precip' THEN 1 END) AS heavy_precip_count,
    count(CASE WHEN event_type = 'heavy_snow' THEN 1 END) AS snowfall_count
  FROM events GROUP BY station_id, CAST(year(date) AS INTEGER)
)"""

_CM = "CASE WHEN event_type = 'heavy_snow' THEN value / 10 ELSE value END"

YEARLY_SUMMARY_CTE = f"""
yearly_summary AS (
  SELECT station_id, year, event_type, {_CM} AS value, date FROM (
    SELECT *, CAST(year(date) AS INTEGER) AS year,
      row_number() OVER (PARTITION BY station_id, CAST(year(date) AS INTEGER), event_type
        ORDER BY CASE WHEN event_type = 'coldwave' THEN value ELSE -value END, date NULLS LAST) AS rn
    FROM events) r
  WHERE rn = 1
)"""

RECENT_CTE = f"""
recent AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, event_type, {_CM} AS value, date FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, event_type
        ORDER BY date DESC NULLS LAST, value DESC) AS rn
    FROM events) r
  WHERE rn = 1
)"""

ALL_TABLES_CTES = ",".join(
    [OBS_CTE, MONTHLY_CTE, YEARLY_CTE, COVERAGE_CTE, DISTRIBUTION_CTE, EVENTS_CTE, EVENT_COUNTS_CTE,
     YEARLY_SUMMARY_CTE, RECENT_CTE]
)


def with_tables(select: str) -> str:
    """A complete query: every table expression, then ``select``."""
    return f"WITH {ALL_TABLES_CTES}\n{select}"


LOAD_OBSERVATIONS_SQL = with_tables("SELECT * FROM typed")
LOAD_STATIONS_SQL = "SELECT id AS station_id, name, latitude, longitude, elevation FROM stations"
MONTHLY_AGGREGATES_SQL = with_tables("SELECT * FROM monthly")
YEARLY_AGGREGATES_SQL = with_tables("SELECT * FROM yearly")
STATION_YEAR_COVERAGE_SQL = with_tables("SELECT * FROM coverage")
MONTHLY_VALUE_DISTRIBUTION_SQL = with_tables("SELECT * FROM distribution")
EXTREME_EVENTS_SQL = with_tables("SELECT * FROM events")
EXTREME_EVENTS_YEARLY_AGGREGATES_SQL = with_tables("SELECT * FROM event_counts")
EXTREME_EVENTS_YEARLY_SUMMARY_SQL = with_tables("SELECT * FROM yearly_summary")
RECENT_EXTREME_EVENTS_SQL = with_tables("SELECT * FROM recent")

VALID_TEMPERATURES_SQL = with_tables(
    """SELECT station_id, date, element, value, year, month, country_code, CAST(value AS DOUBLE) / 10 AS temp_c
    FROM typed WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND value <> 9999
      AND value BETWEEN -900 AND 600"""
)
VALID_PRECIPITATION_SQL = with_tables(
    """SELECT station_id, date, element, value, year, month, country_code, CAST(value AS DOUBLE) / 10 AS precip_mm
    FROM typed WHERE element = 'PRCP' AND value IS NOT NULL AND value <> 9999 AND value >= 0"""
)

# -- profile ------------------------------------------------------------------

PROFILE_DATASET_SQL = with_tables(
    f"""SELECT CAST(count(*) AS BIGINT) AS total_records,
      CAST(count(DISTINCT station_id) AS BIGINT) AS total_stations,
      CAST(count(DISTINCT country_code) AS BIGINT) AS total_countries,
      min(year) AS first_year, max(year) AS last_year,
      CAST(count(*) - count(value) AS BIGINT) AS missing_values,
      {round_half_away_sql('(count(*) - count(value)) * 100', 'count(*)', 2)} AS missing_pct
    FROM typed"""
)

PROFILE_TOP_STATIONS_SQL = with_tables(
    f"""SELECT station_id, substr(station_id, 1, 2) AS country_code, CAST(count(*) AS BIGINT) AS records,
      CAST(count(DISTINCT year) AS BIGINT) AS years, min(year) AS first_year, max(year) AS last_year,
      {round_half_away_sql('(count(*) - count(value)) * 100', 'count(*)', 1)} AS missing_pct
    FROM typed GROUP BY station_id ORDER BY records DESC, station_id LIMIT 20"""
)

PROFILE_TOP_COUNTRIES_SQL = with_tables(
    """SELECT country_code, CAST(count(DISTINCT station_id) AS BIGINT) AS stations, CAST(count(*) AS BIGINT) AS records
    FROM typed GROUP BY country_code ORDER BY stations DESC, country_code LIMIT 20"""
)

PROFILE_ELEMENTS_SQL = with_tables(
    """SELECT element, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
    FROM typed GROUP BY element ORDER BY records DESC, element LIMIT 15"""
)

PROFILE_TEMPERATURE_VALIDITY_SQL = with_tables(
    """SELECT CAST(count(*) AS BIGINT) AS temp_records,
      CAST(count(CASE WHEN value = 9999 THEN 1 END) AS BIGINT) AS sentinel_9999,
      CAST(count(CASE WHEN value < -900 OR value > 600 THEN 1 END) AS BIGINT) AS out_of_range,
      CAST(count(*) - count(value) AS BIGINT) AS null_values
    FROM typed WHERE element IN ('TMAX', 'TMIN')"""
)

PROFILE_TEMPERATURE_STATIONS_SQL = with_tables(
    f"""SELECT station_id, country_code,
      CASE WHEN count(CASE WHEN element = 'TMAX' THEN 1 END) > 0 THEN CAST(count(CASE WHEN element = 'TMAX' THEN 1 END) AS BIGINT) END AS TMAX_count,
      {round_half_away_sql("sum(CASE WHEN element = 'TMAX' THEN value END)", "10 * count(CASE WHEN element = 'TMAX' THEN 1 END)", 1)} AS TMAX_avg,
      CASE WHEN count(CASE WHEN element = 'TMIN' THEN 1 END) > 0 THEN CAST(count(CASE WHEN element = 'TMIN' THEN 1 END) AS BIGINT) END AS TMIN_count,
      {round_half_away_sql("sum(CASE WHEN element = 'TMIN' THEN value END)", "10 * count(CASE WHEN element = 'TMIN' THEN 1 END)", 1)} AS TMIN_avg
    FROM typed WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND value <> 9999 AND value BETWEEN -900 AND 600
    GROUP BY station_id, country_code
    ORDER BY TMAX_count + TMIN_count DESC NULLS LAST, station_id LIMIT 10"""
)

PROFILE_PRECIPITATION_VALIDITY_SQL = with_tables(
    """SELECT CAST(count(*) AS BIGINT) AS prcp_records, CAST(count(*) - count(value) AS BIGINT) AS null_values,
      CAST(count(CASE WHEN value > 0 THEN 1 END) AS BIGINT) AS rainy_days
    FROM typed WHERE element = 'PRCP'"""
)

PROFILE_PRECIPITATION_STATIONS_SQL = with_tables(
    f"""SELECT station_id, country_code, CAST(count(*) AS BIGINT) AS records,
      {round_half_away_sql('sum(value)', '10 * count(*)', 1)} AS avg_mm,
      CAST(max(value) AS DOUBLE) / 10 AS max_mm
    FROM typed WHERE element = 'PRCP' AND value IS NOT NULL AND value <> 9999 AND value >= 0
    GROUP BY station_id, country_code ORDER BY records DESC, station_id LIMIT 10"""
)

PROFILE_FIRST_YEARS_SQL = with_tables(
    """SELECT year, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
    FROM typed GROUP BY year ORDER BY year ASC NULLS FIRST LIMIT 10"""
)

PROFILE_LAST_YEARS_SQL = with_tables(
    """SELECT year, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT station_id) AS BIGINT) AS stations
    FROM typed GROUP BY year ORDER BY year DESC NULLS LAST LIMIT 10"""
)

PROFILE_RECENT_QUALITY_SQL = with_tables(
    f"""SELECT year, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
      {round_half_away_sql('(count(*) - count(value)) * 100', 'count(*)', 2)} AS missing_pct
    FROM typed WHERE year >= 2015 GROUP BY year ORDER BY year DESC LIMIT 20"""
)

# -- cleaning and inventories -------------------------------------------------------

_RAW = "station_id, date, element, value, mflag, qflag, sflag, obs_time, source_file, loaded_at"

_PARSED_DATE = (
    r"CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date >= '0001' "
    r"THEN CAST(TRY_STRPTIME(date, '%Y%m%d') AS DATE) END"
)
_PARSED_VALUE = (
    r"CASE WHEN regexp_full_match(value, '[ \t]*[+-]?[0-9]+[ \t]*') "
    r"THEN TRY_CAST(regexp_extract(value, '[+-]?[0-9]+') AS INTEGER) END"
)

QUARANTINE_OBSERVATIONS_SQL = f"""
SELECT {_RAW}, reason FROM (
  SELECT *,
    CASE WHEN p_date IS NULL THEN 'bad_date'
         WHEN value IS NOT NULL AND p_value IS NULL THEN 'bad_value'
         WHEN element IN ('TMAX', 'TMIN') AND p_value IN (9999, -9999) THEN 'sentinel'
         WHEN (element IN ('TMAX', 'TMIN') AND (p_value < -900 OR p_value > 600))
           OR (element = 'PRCP' AND p_value < 0) THEN 'out_of_range'
         WHEN qflag IS NOT NULL THEN 'flagged' END AS reason
  FROM (SELECT *, {_PARSED_DATE} AS p_date, {_PARSED_VALUE} AS p_value FROM observations) p
) j
WHERE reason IS NOT NULL"""

DEDUPLICATE_OBSERVATIONS_SQL = f"""
SELECT {_RAW} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date, element
    ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, value DESC NULLS LAST,
             qflag DESC NULLS LAST, mflag DESC NULLS LAST, sflag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
  FROM observations) r
WHERE rn = 1"""

_DEDUP_TYPED = OBS_CTE.replace("FROM observations", f"FROM ({DEDUPLICATE_OBSERVATIONS_SQL}) d")



def with_corrected(sql: str) -> str:
    """``sql`` over ``typed``: the newest delivery of each station, day and element."""
    return f"WITH {_DEDUP_TYPED.strip()}\n{sql}"


MONTHLY_AGGREGATES_CORRECTED_SQL = f"WITH {_DEDUP_TYPED.strip()},{MONTHLY_CTE}\nSELECT * FROM monthly"

STATION_DAY_WIDE_SQL = f"""WITH {_DEDUP_TYPED.strip()}
SELECT station_id, date,
  CAST(max(CASE WHEN element = 'TMAX' THEN value END) AS DOUBLE) / 10 AS tmax_c,
  CAST(max(CASE WHEN element = 'TMIN' THEN value END) AS DOUBLE) / 10 AS tmin_c,
  CAST(max(CASE WHEN element = 'PRCP' THEN value END) AS DOUBLE) / 10 AS prcp_mm,
  CAST(max(CASE WHEN element = 'SNWD' THEN value END) AS DOUBLE) AS snwd_mm
FROM typed WHERE date IS NOT NULL AND element IN ('TMAX', 'TMIN', 'PRCP', 'SNWD')
GROUP BY station_id, date"""

STATION_ELEMENT_INVENTORY_SQL = with_tables(
    """SELECT station_id, element, CAST(count(*) AS BIGINT) AS records, CAST(count(value) AS BIGINT) AS readings,
      min(year) AS first_year, max(year) AS last_year
    FROM typed GROUP BY station_id, element"""
)

ORPHAN_STATION_IDS_SQL = """
SELECT station_id, CAST(count(*) AS BIGINT) AS records, min(loaded_at) AS first_loaded_at
FROM observations WHERE station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
GROUP BY station_id"""

STATIONS_WITHOUT_OBSERVATIONS_SQL = """
SELECT id, name, latitude, longitude FROM stations
WHERE id NOT IN (SELECT DISTINCT station_id FROM observations)"""

# -- analytics ---------------------------------------------------------------------

STATION_ACTIVE_PERIODS_SQL = with_tables(
    """SELECT station_id, min(date) AS period_start, max(date) AS period_end,
      CAST(max(date) - min(date) + 1 AS INTEGER) AS days
    FROM (SELECT station_id, date,
            date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS grp
          FROM (SELECT DISTINCT station_id, date FROM typed WHERE date IS NOT NULL) d) r
    GROUP BY station_id, grp"""
)

_VALID_TEMPS = """(SELECT *, CAST(value AS DOUBLE) / 10 AS temp_c FROM typed
  WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL AND value <> 9999 AND value BETWEEN -900 AND 600)"""

HEATWAVE_SPELLS_SQL = with_tables(
    f"""SELECT station_id, min(date) AS spell_start, max(date) AS spell_end, CAST(count(*) AS INTEGER) AS days,
      CAST(max(tmax) AS DOUBLE) / 10 AS peak_tmax
    FROM (SELECT station_id, date, tmax,
            date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS grp
          FROM (SELECT station_id, date, max(value) AS tmax FROM {_VALID_TEMPS} v
                WHERE element = 'TMAX' AND date IS NOT NULL GROUP BY station_id, date HAVING max(value) > 300) h) r
    GROUP BY station_id, grp HAVING count(*) >= 3"""
)

DAILY_TEMPERATURE_ANOMALIES_SQL = with_tables(
    f"""SELECT station_id, date, element, temp_c, mean_c, std_c, (temp_c - mean_c) / std_c AS z FROM (
      SELECT station_id, date, element, temp_c,
        avg(temp_c) OVER g AS mean_c, stddev_samp(temp_c) OVER g AS std_c, count(*) OVER g AS n
      FROM {_VALID_TEMPS} v WHERE month IS NOT NULL
      WINDOW g AS (PARTITION BY station_id, element, month)) s
    WHERE n >= 30 AND std_c > 0 AND abs(temp_c - mean_c) > 4 * std_c"""
)

STATION_WARMING_TRENDS_SQL = with_tables(
    """SELECT station_id, regr_slope(avg_temp, CAST(year AS DOUBLE)) AS slope_per_year,
      CAST(count(*) AS BIGINT) AS n_years, min(year) AS first_year, max(year) AS last_year,
      avg(avg_temp) AS mean_temp
    FROM yearly WHERE year IS NOT NULL AND avg_temp IS NOT NULL
    GROUP BY station_id HAVING count(*) >= 10"""
)

MONTHLY_TEMPERATURE_ANOMALIES_SQL = with_tables(
    """SELECT station_id, year, month, avg_tmax, avg(avg_tmax) OVER (PARTITION BY station_id, month) AS baseline,
      avg_tmax - avg(avg_tmax) OVER (PARTITION BY station_id, month) AS anomaly
    FROM monthly WHERE year IS NOT NULL AND avg_tmax IS NOT NULL"""
)

EXTREME_EVENTS_BY_COUNTRY_YEAR_SQL = with_tables(
    """SELECT substr(station_id, 1, 2) AS country_code, CAST(year(date) AS INTEGER) AS year, event_type,
      CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
      CASE WHEN event_type = 'coldwave' THEN min(value) ELSE max(value) END AS peak_value
    FROM events WHERE date IS NOT NULL
    GROUP BY substr(station_id, 1, 2), CAST(year(date) AS INTEGER), event_type"""
)

# -- incremental merges and streams ----------------------------------------------------

UPSERT_OBSERVATIONS_SQL = DEDUPLICATE_OBSERVATIONS_SQL
REFRESH_MONTHLY_AGGREGATES_SQL = MONTHLY_AGGREGATES_CORRECTED_SQL

STREAM_EXTREME_EVENTS_SQL = with_tables(
    """SELECT station_id, date,
      CASE WHEN element = 'TMAX' AND value > 300 THEN 'heatwave'
           WHEN element = 'TMIN' AND value < 50 THEN 'coldwave'
           WHEN element = 'PRCP' AND value >= 700 THEN 'heavy_precip'
           WHEN element = 'SNWD' AND value >= 10 THEN 'heavy_snow' END AS event_type,
      CASE WHEN element = 'SNWD' THEN CAST(value AS DOUBLE) ELSE CAST(value AS DOUBLE) / 10 END AS value,
      loaded_at
    FROM typed
    WHERE (element = 'TMAX' AND value > 300) OR (element = 'TMIN' AND value < 50)
       OR (element = 'PRCP' AND value >= 700) OR (element = 'SNWD' AND value >= 10)"""
)

STREAM_RECENT_EXTREME_EVENTS_SQL = RECENT_EXTREME_EVENTS_SQL

STREAM_DAILY_PRECIPITATION_SQL = with_tables(
    """SELECT station_id, date, CAST(sum(value) AS DOUBLE) / 10 AS total_precip, CAST(count(*) AS BIGINT) AS readings
    FROM typed
    WHERE element = 'PRCP' AND date >= DATE '2019-01-01'
      AND epoch(loaded_at) < (CAST(date - DATE '1970-01-01' AS BIGINT) + 31) * 86400
    GROUP BY station_id, date"""
)

STREAM_INGEST_MONITOR_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
  CAST(count(*) - count(value) AS BIGINT) AS null_values,
  CAST(count(CASE WHEN value IS NOT NULL AND ({_PARSED_VALUE}) IS NULL THEN 1 END) AS BIGINT) AS bad_values,
  CAST(count(CASE WHEN ({_PARSED_DATE}) IS NULL THEN 1 END) AS BIGINT) AS bad_dates,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM observations GROUP BY source_file"""
