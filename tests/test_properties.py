"""Randomised checks against brute-force Python versions: text parsing and the
newest-delivery deduplication, on generated rows with nulls, repeats and ties."""

from __future__ import annotations

import calendar
import datetime as dt
import random

from stationflow.functions.parsing import parse_date_text, parse_int_text
from stationflow.operators.cleaning import deduplicate_observations
from stationflow.schema import RAW_COLUMNS, RAW_SCHEMA

ALPHABET = "0123456789+- \t.\neE٣"


def python_int(text):
    if text is None:
        return None
    t = text.strip(" \t")
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all(c in "0123456789" for c in body):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def python_date(text):
    if text is None or len(text) != 8 or not all(c in "0123456789" for c in text):
        return None
    y, m, d = int(text[:4]), int(text[4:6]), int(text[6:])
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(y, m)[1]:
        return None
    return dt.date(y, m, d)


def _texts(rng, n):
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        out.append("".join(rng.choice(ALPHABET) for _ in range(k)))
    out += [str(rng.randint(-(2**33), 2**33)) for _ in range(n // 4)]
    return out


def _dates(rng, n):
    out = []
    for _ in range(n):
        y, m, d = rng.randint(0, 2100), rng.randint(0, 13), rng.randint(0, 32)
        out.append(f"{y:04d}{m:02d}{d:02d}")
    out += ["".join(rng.choice("0123456789 -/") for _ in range(rng.randint(6, 9))) for _ in range(n // 4)]
    return out


def test_parsing_matches_python(spark):
    rng = random.Random(11)
    texts = _texts(rng, 3000) + [None]
    dates = _dates(rng, 3000) + [None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r.v: r.p for r in df.select("v", parse_int_text("v").alias("p")).collect()}
    assert all(got[t] == python_int(t) for t in texts), [t for t in texts if got[t] != python_int(t)][:5]
    df = spark.createDataFrame([(t,) for t in dates], "v string")
    got = {r.v: r.p for r in df.select("v", parse_date_text("v").alias("p")).collect()}
    assert all(got[t] == python_date(t) for t in dates), [t for t in dates if got[t] != python_date(t)][:5]


def python_dedupe(rows):
    order = ("loaded_at", "source_file", "value", "qflag", "mflag", "sflag", "obs_time")
    idx = {c: i for i, c in enumerate(RAW_COLUMNS)}

    def rank(row):
        return tuple((row[idx[c]] is not None, row[idx[c]] or "") if c != "loaded_at" else row[idx[c]] for c in order)

    best = {}
    for row in rows:
        key = (row[0], row[1], row[2])
        if key not in best or rank(row) > rank(best[key]):
            best[key] = row
    return sorted(best.values(), key=repr)


def test_deduplicate_matches_python(spark):
    rng = random.Random(5)
    base = dt.datetime(2019, 1, 1)
    rows = []
    for _ in range(1500):
        rows.append((
            rng.choice(["USW1", "USW2", "CA1"]),
            rng.choice(["20190101", "20190102", "bad"]),
            rng.choice(["TMAX", "PRCP", "tmax "]),
            rng.choice(["1", "2", None, "x"]),
            rng.choice([None, "a"]),
            rng.choice([None, "X", "Y"]),
            rng.choice([None, "S"]),
            rng.choice([None, "0700"]),
            rng.choice(["daily/20190102.csv", "corrections/20190301.csv"]),
            base + dt.timedelta(hours=rng.randint(0, 3)),
        ))
    rows += rows[:50]  # a file loaded twice
    got = deduplicate_observations(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == python_dedupe(rows)
