"""Queries whose results are random or read the clock, checked against
brute force and against the accuracy they promise."""

import math
import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sigmawatch import jobs
from sigmawatch.config import DetectorConfig
from sigmawatch.plans.estimate import window_mean_estimate
from sigmawatch.sources.readings import clean_metric

T0 = datetime(2026, 2, 2, tzinfo=timezone.utc)


def _readings(spark, rows):
    return spark.createDataFrame(
        rows, "reading_id long, series_id long, ts timestamp, value double, ingest_ts timestamp")


def test_window_mean_estimate_within_stated_error(spark):
    rnd = random.Random(11)
    rows, rid = [], 0
    # Series 1 and 2 are dense (thousands of readings per window), series 3
    # is constant, series 4 has windows of one or two readings.
    for sid, per_min, draw in [(1, 60, lambda: rnd.gauss(50, 5)),
                               (2, 40, lambda: float(rnd.randint(1, 10))),
                               (3, 30, lambda: 7.25),
                               (4, 0, None)]:
        if per_min == 0:
            for h in range(0, 48, 7):
                rows.append((rid, sid, T0 + timedelta(hours=h), 1.5, T0 + timedelta(hours=h)))
                rid += 1
            continue
        for m in range(6 * 60):
            for _ in range(per_min):
                ts = T0 + timedelta(minutes=m, seconds=rnd.random() * 60)
                rows.append((rid, sid, ts, draw(), ts))
                rid += 1
    clean = clean_metric(_readings(spark, rows))
    cfg = DetectorConfig(size_s=7200, slide_s=3600, ttl_s=21600)
    est = window_mean_estimate(clean, cfg)
    exact = (clean.withColumn("_ends", F.array(
        *[F.timestamp_micros((F.floor(F.unix_micros("ts") / 3_600_000_000) + i) * 3_600_000_000)
          for i in (1, 2)]))
        .select("series_id", F.explode("_ends").alias("window_end"), "value")
        .groupBy("series_id", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
             F.stddev_samp("value").alias("sd")))
    got = {(r.series_id, r.window_end): r for r in est.collect()}
    want = {(r.series_id, r.window_end): r for r in exact.collect()}
    assert set(got) == set(want)
    big, ok = 0, 0
    for key, w in want.items():
        g = got[key]
        assert g.n_events == w.n
        if w.n >= 1000:
            big += 1
            s = w.sd or 0.0
            bound = 4 * s / math.sqrt(0.1 * w.n)
            if g.est_mean is not None and abs(g.est_mean - w.mean) <= bound + 1e-9 * abs(w.mean):
                ok += 1
    assert big >= 10
    assert ok >= 0.99 * big


def test_stamp_arrival_time_covers_clean_readings_within_the_run(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = (datetime.now(timezone.utc) - timedelta(seconds=1)).timestamp() * 1e6
    stamped = jobs.stamp_arrival_time(spark, data_dir)
    rows = stamped.select("reading_id", F.unix_micros("arrival_ts").alias("us")).collect()
    after = (datetime.now(timezone.utc) + timedelta(seconds=1)).timestamp() * 1e6
    want = [r.reading_id for r in jobs.metric_ingest(spark, data_dir).select("reading_id").collect()]
    assert sorted(r.reading_id for r in rows) == sorted(want)
    stamps = {r.us for r in rows}
    assert len(stamps) == 1
    assert before <= stamps.pop() <= after
