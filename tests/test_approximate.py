"""The approximate queries stay inside their error bounds, checked against exact
brute-force answers computed by DuckDB over the same readings."""

from __future__ import annotations

import math

from stationflow import jobs
from stationflow.operators.reference_sql import with_tables
from tests.conftest import duck, sf_dir


def test_stations_per_country_year_within_five_percent(spark):
    path = sf_dir("sf0.01")
    got = {(r.country_code, r.year): (r.records, r.stations) for r in jobs.approx_stations_per_country_year(spark, path).collect()}
    exact = duck(path).execute(with_tables(
        """SELECT country_code, year, count(*), count(DISTINCT station_id) FROM typed
        WHERE year IS NOT NULL GROUP BY 1, 2""")).fetchall()
    assert len(got) == len(exact)
    for cc, year, records, stations in exact:
        g_records, g_stations = got[(cc, year)]
        assert g_records == records
        assert g_stations >= 1 and abs(g_stations - stations) <= max(0.05 * stations, 0.5)


def test_temperature_quantiles_rank_within_one_percent(spark):
    path = sf_dir("sf0.01")
    con = duck(path)
    result = jobs.approx_temperature_quantiles(spark, path).collect()
    values = con.execute(with_tables(
        """SELECT country_code, month, list(CAST(value AS DOUBLE) / 10 ORDER BY value) FROM typed
        WHERE element = 'TMAX' AND value IS NOT NULL AND value <> 9999 AND value BETWEEN -900 AND 600
          AND month IS NOT NULL GROUP BY 1, 2""")).fetchall()
    exact = {(cc, m): v for cc, m, v in values}
    assert len(result) == len(exact)
    for r in result:
        sorted_vals = exact[(r.country_code, r.month)]
        n = len(sorted_vals)
        assert r.readings == n
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            # Ranks (1-based) the returned value occupies among the sorted values.
            lo = sum(1 for v in sorted_vals if v < got - 1e-9) + 1
            hi = sum(1 for v in sorted_vals if v <= got + 1e-9)
            assert hi >= lo, "returned value must be one of the group's values"
            assert min(abs(k - target) for k in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n


def test_top_stations_bounds(spark):
    path = sf_dir("sf0.01")
    got = {r.station_id: r.records for r in jobs.approx_top_stations(spark, path).collect()}
    counts = dict(duck(path).execute("SELECT station_id, count(*) FROM observations GROUP BY 1").fetchall())
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.001 * total
    ranked = sorted(counts.values(), reverse=True)
    twentieth = ranked[min(20, len(ranked)) - 1]
    for sid, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert sid in got
