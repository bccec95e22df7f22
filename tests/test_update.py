"""The scheduled update against files applied one by one in plain Python, and its
tables against tables built from the clean readings at once."""

from __future__ import annotations

import pytest

from stationflow import jobs
from stationflow.operators.cleaning import DELIVERY_ORDER, READING_KEY, quarantine_reason
from stationflow.plans.bundle import Dataset, Tables
from stationflow.schema import RAW_COLUMNS, TABLE_NAMES
from stationflow.sources.observations import parse_observations
from tests.conftest import _close, _key, sf_dir


def one_by_one(rows):
    files: dict = {}
    for r in rows:
        files.setdefault(r["source_file"], []).append(r)
    stored, report = {}, []
    rank = lambda r: tuple((r[c] is not None, r[c]) if r[c] is not None else (False,) for c in DELIVERY_ORDER)
    for position, (file, own) in enumerate(sorted(files.items(), key=lambda f: (min(r["loaded_at"] for r in f[1]), f[0])), 1):
        before = dict(stored)
        for r in own:
            key = tuple(r[c] for c in READING_KEY)
            if r["reason"] is None and (key not in stored or rank(r) > rank(stored[key])):
                stored[key] = r
        added = sum(k not in before for k in stored)
        changed = sum(k in before and before[k] is not r for k, r in stored.items())
        report.append((file, position, len(own), sum(r["reason"] is not None for r in own), added, changed, len(stored)))
    return report, stored


@pytest.mark.parametrize("folder,runs", [("sf0.001", [None]), ("odd", [3, 40, None])])
def test_report_and_tables(spark, scratch, folder, runs):
    path = sf_dir(folder)
    for max_files in runs:
        found = jobs.scheduled_update(spark, path, max_files=max_files, warehouse=scratch)
    ds = Dataset(spark, path, scratch)
    report, stored = one_by_one([r.asDict() for r in quarantine_reason(ds.raw()).collect()])
    assert found.columns == ["source_file", "position", "rows", "quarantined", "added", "changed", "stored"]
    assert sorted(map(tuple, found.collect())) == sorted(report)

    store = ds.store("scheduled/readings")
    clean = store.read("readings", RAW_COLUMNS)
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(repr(tuple(r[c] for c in RAW_COLUMNS)) for r in stored.values())
    assert store.read_extra("readings", "quarantined").count() == sum(r[3] for r in report)

    now, want = Tables.stored(ds.store("scheduled/tables")), Tables.derive(parse_observations(clean))
    for name in vars(now):
        got, expected = (sorted(map(tuple, getattr(t, name).select(getattr(now, name).columns).collect()), key=_key) for t in (now, want))
        assert len(got) == len(expected) > 0, name
        assert all(_close(a, b) for g, e in zip(got, expected) for a, b in zip(g, e)), name


def test_later_runs_compute_only_what_changed(spark, scratch):
    path = sf_dir("sf0.001")
    jobs.scheduled_update(spark, path, max_files=5, warehouse=scratch)
    tables = Dataset(spark, path, scratch).store("scheduled/tables")
    before = {name: tables.partitions(name) for name in TABLE_NAMES}
    jobs.scheduled_update(spark, path, max_files=1, warehouse=scratch)
    after = tables.partitions("monthly_aggregates")
    kept = [part for part, version in before["monthly_aggregates"].items() if after[part] == version]
    assert kept and len(after) - len(kept) < len(after)
    versions = {name: tables.current(name)["version"] for name in TABLE_NAMES}
    jobs.scheduled_update(spark, path, max_files=0, warehouse=scratch)
    assert versions == {name: tables.current(name)["version"] for name in TABLE_NAMES}
