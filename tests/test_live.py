"""Live jobs on made-up readings: the clock-driven monitor, the stateful monitor, retention, and an empty service."""

import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest

from sigmawatch.config import DetectorConfig
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector
from sigmawatch.sources.readings import clean_metric
from sigmawatch.streaming.clock import ClockMonitor
from sigmawatch.streaming.jobs import METRIC_SCHEMA
from sigmawatch.streaming.retention import RetainedReadings, add_up, summarise
from sigmawatch.streaming.stateful import exact_monitor_stream, stateful_monitor

T0 = datetime(2026, 2, 2, tzinfo=timezone.utc)
CONFIG = DetectorConfig(size_s=600, slide_s=300, ttl_s=1800, ratio=0.5)


def _folder():
    return tempfile.mkdtemp(prefix="run-")


def _row(i, minutes, delay_s=1.0, series=1):
    at = T0 + timedelta(minutes=minutes)
    return (i, series, at, float(i % 7), at + timedelta(seconds=delay_s), "agent-a")


def _arrive(spark, source, name, rows):
    spark.createDataFrame(rows, METRIC_SCHEMA).coalesce(1).write.parquet(f"{source}/slice={name}")


def test_an_idle_stream_gets_its_last_windows_and_counts_missed_readings(spark):
    source, work = _folder(), _folder()
    in_time = [_row(i, i) for i in range(60)]
    late = [_row(100, 12.5, 3600), _row(101, 58.5, 300)]  # too late for both of its windows, and for the first of them
    _arrive(spark, source, 0, in_time[:30])
    monitor = ClockMonitor(spark, source, work, CONFIG, wait_s=60, speed=600)
    assert monitor.scored().count() == 0 and monitor.clock() is None
    run = monitor.start()
    while run.isActive and not monitor.tables.committed(0):
        time.sleep(0.2)
    run.stop()
    # The rest has arrived while the monitor was down, the late readings last.
    _arrive(spark, source, 1, sorted(in_time[30:] + late, key=lambda r: r[4]))
    monitor = ClockMonitor(spark, source, work, CONFIG, wait_s=60, speed=600)
    run = monitor.start()
    until = (T0 + timedelta(minutes=75)).timestamp() * 1e6
    while run.isActive and (monitor.clock() or 0) < until:
        time.sleep(0.2)
    run.stop()
    got = {r.window_end.astimezone(timezone.utc): (r.n_events, r.missed_events) for r in monitor.scored().collect()}
    ends = [T0 + timedelta(minutes=5 * k) for k in range(1, 14)]
    want = {e: [0, 0] for e in ends}
    for _, _, ts, _, arrived, _ in in_time + late:
        for e in ends:
            if e - timedelta(minutes=10) <= ts < e:
                want[e][arrived >= e + timedelta(seconds=60)] += 1
    assert got == {e: tuple(n) for e, n in want.items()}
    stats, alerts = monitor.lines()
    assert stats.count() == len(ends) and alerts.count() == monitor.scored().where("is_alert").count()


@pytest.mark.parametrize("mode", ["all", "bernoulli"])
def test_moments_in_streaming_state_equal_batch_across_a_restart(spark, mode):
    source, work, config = _folder(), _folder(), CONFIG.with_(sampling=mode)
    rows = [_row(i, i / 2, series=1 + i % 2) for i in range(300)]
    _arrive(spark, source, 0, rows[:140] + rows[:3])
    exact_monitor_stream(spark, source, work, config, 600)
    _arrive(spark, source, 1, rows[140:])
    _arrive(spark, source, 2, [_row(999, 10_000)])  # moves the watermark past all other windows
    table = exact_monitor_stream(spark, source, work, config, 600)
    want = SigmaDetector(config).run(spark.createDataFrame(rows, METRIC_SCHEMA)).select("series_id", *SCORED_COLUMNS)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_too_late_readings_are_counted(spark):
    source, work, config = _folder(), _folder(), CONFIG.with_(sampling="all")
    for n, rows in enumerate([[_row(1, 0)], [_row(2, 600)], [_row(3, 601)], [_row(4, 1), _row(5, 2)]]):
        _arrive(spark, source, n, rows)
    exact_monitor_stream(spark, source, work, config, 600)
    assert sum(r.dropped for r in spark.read.parquet(f"{work}/dropped").collect()) == 2


def test_draws_are_refused_in_streaming_state(spark):
    with pytest.raises(ValueError, match="draws"):
        stateful_monitor(spark.createDataFrame([], METRIC_SCHEMA), CONFIG, 60)


def test_old_readings_live_on_in_summaries_once_each(spark):
    source, work = _folder(), _folder()
    rows = [_row(i, 60 * i / 2, series=1 + i % 2) for i in range(240)]  # five days, two readings an hour
    late = _row(500, 90, 4.9 * 86_400)
    batches = [rows[:100], rows[100:], [late, rows[239]], [late, _row(501, 7200)]]
    for n, batch in enumerate(batches):
        _arrive(spark, source, n, batch)
        summaries = RetainedReadings(spark, source, work).run()
    every = clean_metric(spark.createDataFrame([r for b in batches for r in b], METRIC_SCHEMA))
    old = every.where("ts < timestamp '2026-02-04 00:00:00'")
    want = {(r.series_id, r.hour_start): (r.readings, r.min_value, r.max_value, round(r.mean_value, 9), round(r.m2, 9)) for r in summarise(old).collect()}
    got = {(r.series_id, r.hour_start): (r.readings, r.min_value, r.max_value, round(r.mean_value, 9), round(r.m2, 9)) for r in summaries.collect()}
    assert got == want
    kept = RetainedReadings(spark, source, work).readings()
    assert kept.count() + sum(n for n, *_ in got.values()) == every.count() and kept.where("ts < timestamp '2026-02-04 00:00:00'").isEmpty()


def test_equal_values_have_no_deviation(spark):
    parts = summarise(spark.createDataFrame([(1, T0, 0.1)] * 3, "series_id long, ts timestamp, value double"))
    total = add_up(parts.unionByName(parts)).first()
    assert (total.readings, total.mean_value, total.m2) == (6, 0.1, 0.0)
