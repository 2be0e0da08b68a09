"""The streaming monitor against the batch detector, across a restart."""

import random
import tempfile
from datetime import datetime, timedelta, timezone

from sigmawatch.config import DetectorConfig
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector
from sigmawatch.sources.readings import clean_metric
from sigmawatch.streaming.jobs import METRIC_SCHEMA, metric_ingest_stream, sigma_monitor_stream

T0 = datetime(2026, 2, 2, tzinfo=timezone.utc)
CFG = DetectorConfig(size_s=600, slide_s=300, ttl_s=1800, ratio=0.3)


def _arrivals():
    """Made-up readings of three series over four hours, grouped into four
    arrival hours; some arrive late, one is re-delivered and one series
    jumps tenfold."""
    rnd = random.Random(21)
    rows, rid = [], 0
    for sid in (1, 2, 3):
        for i in range(4 * 360):
            ts = T0 + timedelta(seconds=10 * i + rnd.random() * 5)
            delay = rnd.choice([0.5, 1, 2, 30, 900]) if rnd.random() < 0.2 else 0.2
            value = rnd.gauss(20, 2) * (10 if sid == 3 and i > 700 else 1)
            rows.append((rid, sid, ts, value, ts + timedelta(seconds=delay), "agent-a"))
            rid += 1
    rows.append(rows[100])
    batches = {}
    for r in rows:
        batches.setdefault(int((r[4] - T0).total_seconds() // 3600), []).append(r)
    return rows, [batches[k] for k in sorted(batches)]


def test_stream_resumes_and_equals_batch(spark):
    rows, batches = _arrivals()
    assert len(batches) >= 4
    src, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def arrive(i):
        spark.createDataFrame(batches[i], METRIC_SCHEMA).coalesce(1).write.parquet(f"{src}/slice={i}")

    for i in range(2):
        arrive(i)
    sigma_monitor_stream(spark, src, f"{work}/monitor", CFG, lateness_s=3600)
    for i in range(2, len(batches)):
        arrive(i)
    table = sigma_monitor_stream(spark, src, f"{work}/monitor", CFG, lateness_s=3600)
    cols = ["series_id", *SCORED_COLUMNS]
    got = sorted(map(tuple, table.select(*cols).collect()))

    readings = spark.createDataFrame(rows, METRIC_SCHEMA)
    want = sorted(map(tuple, SigmaDetector(CFG).run(clean_metric(readings)).select(*cols).collect()))
    assert got == want
    assert any(r[-1] for r in want)

    again = sigma_monitor_stream(spark, src, f"{work}/monitor", CFG, lateness_s=3600)
    assert sorted(map(tuple, again.select(*cols).collect())) == want


def test_ingest_loses_no_reading_however_late(spark):
    # Made-up deliveries: hours out of order, a copy in a later batch, and a restart after the first batch.
    rows = {i: (i, 1, None if i % 3 == 0 else T0, float(i), T0 + timedelta(hours=h), "agent-a")
            for i, h in enumerate([9, 1, 8, 2, 0, 30, 3, 29])}
    src, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for n, ids in enumerate([[0, 1, 2], [3, 4, 5, 1], [6, 7, 0]]):
        spark.createDataFrame([rows[i] for i in ids], METRIC_SCHEMA).coalesce(1).write.parquet(f"{src}/slice={n}")
        clean, rejects = metric_ingest_stream(spark, src, work)
    assert sorted(r.reading_id for r in clean.collect()) == [1, 2, 4, 5, 7]
    assert sorted(r.reading_id for r in rejects.collect()) == [0, 3, 6]
