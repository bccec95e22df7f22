"""DuckDB SQL stating what the climate, neighbourhood and network operators return
with their default parameters, over views named ``observations``, ``stations`` and
``station_periods``. The tests compare the Spark operators with these."""

from __future__ import annotations

from stationflow.operators.reference_sql import (
    STATION_DAY_WIDE_SQL,
    round_half_away_sql,
    with_corrected,
    with_tables,
)

_TEMPS = """(SELECT station_id, date, year, month, element, CAST(value AS DOUBLE) / 10 AS temp_c FROM typed
  WHERE element IN ('TMAX', 'TMIN') AND value BETWEEN -900 AND 600 AND date IS NOT NULL)"""
_RAIN = """(SELECT station_id, date, year, month, value, CAST(value AS DOUBLE) / 10 AS precip_mm FROM typed
  WHERE element = 'PRCP' AND value >= 0 AND value <> 9999 AND date IS NOT NULL)"""
_PLACES = """(SELECT id AS station_id, latitude, longitude FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""


def _distance(a: str, b: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(power(sin(radians({a}.latitude - {b}.latitude) / 2), 2)
      + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * power(sin(radians({a}.longitude - {b}.longitude) / 2), 2)))))"""


STATION_NETWORK_CHANGES_SQL = with_tables(
    """SELECT country_code, year, count(now) AS reporting, count(CASE WHEN before IS NULL THEN now END) AS started,
      count(CASE WHEN now IS NULL THEN before END) AS stopped
    FROM (SELECT k.country_code, k.year, n.station_id AS now, b.station_id AS before
          FROM (SELECT DISTINCT country_code, station_id, year + d AS year FROM typed, (VALUES (0), (1)) v(d)
                WHERE year + d <= (SELECT max(year) FROM typed)) k
          LEFT JOIN (SELECT DISTINCT station_id, year FROM typed) n ON n.station_id = k.station_id AND n.year = k.year
          LEFT JOIN (SELECT DISTINCT station_id, year FROM typed) b ON b.station_id = k.station_id AND b.year = k.year - 1) c
    GROUP BY country_code, year"""
)

OPERATING_PERIOD_COVERAGE_SQL = with_tables(
    f"""SELECT station_id, year, days AS operating_days, 4 * days AS expected_readings, got AS received_readings,
      {round_half_away_sql('(4 * days - got) * 100', '4 * days', 2)} AS missing_percentage
    FROM (
      SELECT o.station_id, CAST(year(o.day) AS INTEGER) AS year, count(DISTINCT o.day) AS days,
        count(DISTINCT r.element || o.day) AS got
      FROM (SELECT DISTINCT station_id, CAST(unnest(generate_series(opened_on,
                   least(coalesce(closed_on, DATE '2019-12-31'), DATE '2019-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
            FROM station_periods WHERE opened_on IS NOT NULL AND (closed_on IS NULL OR closed_on >= opened_on)) o
      LEFT JOIN (SELECT station_id, date, element FROM typed
                 WHERE element IN ('TMAX', 'TMIN', 'PRCP', 'SNWD') AND value IS NOT NULL) r
        ON r.station_id = o.station_id AND r.date = o.day
      GROUP BY o.station_id, year(o.day)) c"""
)

CLIMATE_INDICES_SQL = with_corrected(
    """, days AS (
      SELECT station_id, date, year, CASE WHEN element = 'TMAX' THEN value END AS tmax,
        CASE WHEN element = 'TMIN' THEN value END AS tmin, CASE WHEN element = 'PRCP' THEN value END AS prcp
      FROM typed WHERE date IS NOT NULL AND (element IN ('TMAX', 'TMIN') AND value BETWEEN -900 AND 600
        OR element = 'PRCP' AND value >= 0 AND value <> 9999)),
    rain AS (SELECT station_id, date, year, prcp, prcp >= 10 AS wet FROM days WHERE prcp IS NOT NULL),
    spells AS (
      SELECT station_id, year, wet, count(*) AS n FROM (
        SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id, year, wet ORDER BY date) AS INTEGER) AS run FROM rain) r
      GROUP BY station_id, year, wet, run),
    longest AS (
      SELECT station_id, year, coalesce(max(CASE WHEN NOT wet THEN n END), 0) AS dry, coalesce(max(CASE WHEN wet THEN n END), 0) AS wet
      FROM spells GROUP BY station_id, year),
    fives AS (
      SELECT station_id, year, max(total) AS total FROM (
        SELECT a.station_id, a.year, sum(b.prcp) AS total FROM rain a
        JOIN rain b ON a.station_id = b.station_id AND a.year = b.year AND b.date BETWEEN a.date AND a.date + 4
        GROUP BY a.station_id, a.year, a.date HAVING count(*) = 5) t
      GROUP BY station_id, year)
    SELECT d.station_id, d.year,
      CAST(sum(CAST(tmin < 0 AS INTEGER)) AS BIGINT) AS frost_days, CAST(sum(CAST(tmax < 0 AS INTEGER)) AS BIGINT) AS ice_days,
      CAST(sum(CAST(tmax > 250 AS INTEGER)) AS BIGINT) AS summer_days, CAST(sum(CAST(tmin > 200 AS INTEGER)) AS BIGINT) AS tropical_nights,
      CAST(sum(CAST(prcp >= 10 AS INTEGER)) AS BIGINT) AS wet_days, max(prcp) / 10.0 AS rx1day_mm, max(f.total) / 10.0 AS rx5day_mm,
      max(l.dry) AS dry_spell_days, max(l.wet) AS wet_spell_days
    FROM days d LEFT JOIN longest l USING (station_id, year) LEFT JOIN fives f USING (station_id, year)
    GROUP BY d.station_id, d.year"""
)

RAIN_RETURN_LEVELS_SQL = with_corrected(
    f"""SELECT station_id, t AS return_years,
      m - 0.5772156649 * s * sqrt(6) / pi() - s * sqrt(6) / pi() * ln(-ln(1 - 1.0 / t)) AS amount_mm, n AS years
    FROM (SELECT station_id, avg(most) AS m, stddev_samp(most) AS s, count(*) AS n
          FROM (SELECT station_id, year, max(precip_mm) AS most FROM {_RAIN} r GROUP BY station_id, year HAVING count(*) >= 300) y
          GROUP BY station_id HAVING count(*) >= 10) g, (VALUES (2), (5), (10), (25), (50), (100)) v(t)"""
)

PRECIPITATION_PERCENTILE_DAYS_SQL = with_corrected(
    f"""SELECT r.station_id, date, r.month, precip_mm, p20 / 200.0 AS p95_mm
    FROM {_RAIN} r JOIN (
      SELECT station_id, month,
        v[1 + 19 * (n - 1) // 20] * (20 - 19 * (n - 1) % 20)
          + coalesce(v[2 + 19 * (n - 1) // 20], 0) * (19 * (n - 1) % 20) AS p20
      FROM (SELECT station_id, month, list_sort(list(value)) AS v, count(*) AS n FROM {_RAIN} x GROUP BY station_id, month) s) p
    ON r.station_id = p.station_id AND r.month = p.month
    WHERE value * 20 > p20"""
)

SNOW_SEASON_LENGTHS_SQL = f"""
SELECT station_id, CAST(year(date) - CAST(month(date) < 7 AS INTEGER) AS INTEGER) AS winter, min(date) AS first_snow_day,
  max(date) AS last_snow_day, CAST(max(date) - min(date) + 1 AS INTEGER) AS season_days, count(*) AS snow_days
FROM ({STATION_DAY_WIDE_SQL}) d WHERE snwd_mm >= 10
GROUP BY station_id, year(date) - CAST(month(date) < 7 AS INTEGER)"""

_MONTHS = f"""(SELECT station_id, year, month,
    (avg(CASE WHEN element = 'TMAX' THEN temp_c END) + avg(CASE WHEN element = 'TMIN' THEN temp_c END)) / 2 AS t
  FROM {_TEMPS} v GROUP BY station_id, year, month)"""

GLOBAL_TEMPERATURE_INDEX_SQL = with_corrected(
    f"""SELECT year, month, round(sum(departure * area) / sum(area), 6) AS anomaly_c, count(*) AS cells,
      CAST(sum(stations) AS BIGINT) AS stations
    FROM (
      SELECT year, month, cos(radians(lat + 2.5)) AS area, avg(t - normal) AS departure, count(*) AS stations
      FROM (SELECT m.year, m.month, m.t, n.normal, least(floor(p.latitude / 5) * 5, 85) AS lat,
              CASE WHEN p.longitude = 180 THEN -180 ELSE floor(p.longitude / 5) * 5 END AS lon
            FROM {_MONTHS} m
            JOIN (SELECT station_id, month, avg(t) AS normal FROM {_MONTHS} b WHERE year BETWEEN 1991 AND 2020
                  GROUP BY station_id, month) n ON m.station_id = n.station_id AND m.month = n.month
            JOIN {_PLACES} p ON p.station_id = m.station_id WHERE m.t IS NOT NULL AND n.normal IS NOT NULL) s
      GROUP BY year, month, lat, lon) c
    GROUP BY year, month"""
)

FILL_TEMPERATURE_GAPS_SQL = with_corrected(
    f""", r AS (SELECT v.*, latitude, longitude FROM {_TEMPS} v JOIN {_PLACES} p USING (station_id)),
    usual AS (SELECT station_id, element, month, avg(temp_c) AS u FROM r GROUP BY station_id, element, month),
    gaps AS (
      SELECT s.*, u.u, u.month FROM (
        SELECT station_id, element, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
          CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
        FROM r GROUP BY station_id, element) s
      JOIN usual u ON u.station_id = s.station_id AND u.element = s.element AND u.month = month(s.date)
      ANTI JOIN r ON r.station_id = s.station_id AND r.element = s.element AND r.date = s.date)
    SELECT station_id, date, element, u + sum(d / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimated_c,
      count(*) AS neighbours
    FROM (SELECT g.station_id, g.date, g.element, g.u, o.temp_c - n.u AS d, {_distance('g', 'o')} AS km
          FROM gaps g JOIN r o ON o.date = g.date AND o.element = g.element AND o.station_id <> g.station_id
          JOIN usual n ON n.station_id = o.station_id AND n.element = o.element AND n.month = o.month) x
    WHERE km <= 500
    GROUP BY station_id, date, element, u"""
)

STATION_SERIES_BREAKS_SQL = with_corrected(
    f""", m AS (
      SELECT m.*, m.t - avg(m.t) OVER (PARTITION BY m.station_id, m.month) AS departure, latitude, longitude
      FROM {_MONTHS} m JOIN {_PLACES} p USING (station_id) WHERE m.t IS NOT NULL),
    d AS (
      SELECT a.station_id, make_date(a.year, a.month, 1) AS month, any_value(a.departure) - avg(b.departure) AS x
      FROM m a JOIN m b ON a.year = b.year AND a.month = b.month AND a.station_id <> b.station_id AND {_distance('a', 'b')} <= 500
      GROUP BY a.station_id, a.year, a.month),
    s AS (
      SELECT a.station_id, a.month, avg(CASE WHEN b.month < a.month THEN b.x END) AS before,
        avg(CASE WHEN b.month >= a.month THEN b.x END) AS after, avg(b.x) AS mean, stddev_samp(b.x) AS s,
        count(CASE WHEN b.month < a.month THEN 1 END) AS k, count(*) AS n
      FROM d a JOIN d b ON a.station_id = b.station_id GROUP BY a.station_id, a.month)
    SELECT station_id, month AS break_month, statistic, after - before AS shift_c, n AS months FROM (
      SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY statistic DESC, month) AS rn FROM (
        SELECT *, k * ((before - mean) / s) ** 2 + (n - k) * ((after - mean) / s) ** 2 AS statistic
        FROM s WHERE k > 0 AND n >= 60 AND s > 1e-9) t) u
    WHERE rn = 1"""
)

STORM_EVENTS_SQL = with_corrected(
    f""", h AS (SELECT row_number() OVER (ORDER BY date, station_id) AS i, station_id, date, precip_mm, latitude, longitude
          FROM {_RAIN} r JOIN {_PLACES} p USING (station_id) WHERE precip_mm >= 70),
    links AS (SELECT a.i AS a, b.i AS b FROM h a JOIN h b ON b.date BETWEEN a.date - 1 AND a.date + 1
              AND (a.station_id = b.station_id OR {_distance('a', 'b')} <= 250)),
    reach AS (SELECT a, b FROM (
      WITH RECURSIVE r(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM r JOIN links l ON r.b = l.a)
      SELECT * FROM r) x)
    SELECT f.date AS first_day, f.station_id AS first_station, max(h.date) AS last_day, count(DISTINCT h.station_id) AS stations,
      count(*) AS station_days, max(h.precip_mm) AS max_mm
    FROM (SELECT a, min(b) AS first FROM reach GROUP BY a) c JOIN h ON h.i = c.a JOIN h f ON f.i = c.first
    GROUP BY f.date, f.station_id"""
)
