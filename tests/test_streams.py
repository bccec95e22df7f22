"""Streams and incremental merges: their final tables equal the batch answers,
and a stopped run resumes without losing or repeating anything."""

from __future__ import annotations

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck, sf_dir

STREAMS = {
    "stream_extreme_events": R.STREAM_EXTREME_EVENTS_SQL,
    "stream_recent_extreme_events": R.STREAM_RECENT_EXTREME_EVENTS_SQL,
    "stream_daily_precipitation": R.STREAM_DAILY_PRECIPITATION_SQL,
    "stream_ingest_monitor": R.STREAM_INGEST_MONITOR_SQL,
    "upsert_observations": R.UPSERT_OBSERVATIONS_SQL,
    "refresh_monthly_aggregates": R.REFRESH_MONTHLY_AGGREGATES_SQL,
}


def test_streams_match_batch_answers(spark, scratch):
    path = sf_dir("odd")
    con = duck(path)
    for name, sql in STREAMS.items():
        result = getattr(jobs, name)(spark, path, warehouse=scratch)
        assert_same_rows(result, con, sql)


def _landing(spark, scratch, parts: int = 4) -> str:
    """A dataset folder whose observations are a landing folder of ``parts``
    files, written oldest arrivals first, so a stream sees several batches."""
    raw = spark.read.parquet(os.path.join(sf_dir("odd"), "observations.parquet"))
    data = os.path.join(scratch, "data")
    target = os.path.join(data, "observations.parquet")
    part = F.ntile(parts).over(Window.orderBy("loaded_at", "source_file", "station_id", "date", "element"))
    ordered = raw.withColumn("_part", part).persist()
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(target)
        time.sleep(1.1)  # distinct modification times give the arrival order
    ordered.unpersist()
    return data


def test_streams_over_several_files_and_batches(spark, scratch):
    data = _landing(spark, scratch)
    con = duck(data)
    for name in ("stream_extreme_events", "stream_recent_extreme_events", "stream_daily_precipitation",
                 "stream_ingest_monitor"):
        result = getattr(jobs, name)(spark, data, max_files_per_trigger=1, warehouse=os.path.join(scratch, "wh"))
        assert_same_rows(result, con, STREAMS[name])


def test_incremental_merges_resume_after_stop(spark, scratch):
    path = sf_dir("odd")
    con = duck(path)
    first = jobs.upsert_observations(spark, path, files_per_commit=100, max_commits=2, warehouse=scratch)
    assert first.count() > 0
    final = jobs.upsert_observations(spark, path, files_per_commit=100, warehouse=scratch)
    assert_same_rows(final, con, R.UPSERT_OBSERVATIONS_SQL)
    again = jobs.upsert_observations(spark, path, files_per_commit=100, warehouse=scratch)
    assert_same_rows(again, con, R.UPSERT_OBSERVATIONS_SQL)

    jobs.refresh_monthly_aggregates(spark, path, files_per_commit=150, max_commits=3, warehouse=scratch)
    final = jobs.refresh_monthly_aggregates(spark, path, files_per_commit=150, warehouse=scratch)
    assert_same_rows(final, con, R.REFRESH_MONTHLY_AGGREGATES_SQL)


def test_stream_rerun_from_checkpoint_adds_nothing(spark, scratch):
    path = sf_dir("odd")
    con = duck(path)
    jobs.stream_extreme_events(spark, path, warehouse=scratch)
    again = jobs.stream_extreme_events(spark, path, warehouse=scratch)
    assert_same_rows(again, con, R.STREAM_EXTREME_EVENTS_SQL)
    jobs.stream_daily_precipitation(spark, path, warehouse=scratch)
    again = jobs.stream_daily_precipitation(spark, path, warehouse=scratch)
    assert_same_rows(again, con, R.STREAM_DAILY_PRECIPITATION_SQL)


def test_merge_rewrites_only_touched_years(spark, scratch):
    from stationflow.plans.bundle import Dataset

    path = sf_dir("odd")
    jobs.upsert_observations(spark, path, files_per_commit=100, max_commits=3, warehouse=scratch)
    store = Dataset(spark, path, scratch).store("incremental")
    before = store.partitions("readings")
    jobs.upsert_observations(spark, path, files_per_commit=100, max_commits=1, warehouse=scratch)
    after = store.partitions("readings")
    changed = {d for d in after if after[d] != before.get(d)}
    assert changed, "the commit wrote something"
    assert len(changed) < len(after), "untouched years keep their files"
