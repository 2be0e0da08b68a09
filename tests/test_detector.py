"""The detector on small inputs with hand-checked results."""

import statistics

import pytest
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig
from sigmawatch.operators import detect
from sigmawatch.plans.monitor import SigmaDetector, alerts
from tests.helpers import level_shift_rows, metric, second_of

# Expected all-mode statistics of the level-shift fixture: window end (s),
# global n, mean, sd, local n, mean, sd, alert.
LEVEL_SHIFT_ALL = [
    (5, 0, None, None, 50, 5.5, 2.9014, False),
    (10, 50, 5.5, 2.9014, 100, 5.5, 2.8868, False),
    (15, 150, 5.5, 2.8819, 100, 5.5, 2.8868, False),
    (20, 250, 5.5, 2.878, 100, 5.5, 2.8868, False),
    (25, 350, 5.5, 2.8764, 100, 5.5, 2.8868, False),
    (30, 450, 5.5, 2.8755, 100, 5.5, 2.8868, False),
    (35, 500, 5.5, 2.8752, 100, 30.25, 32.2426, True),
    (40, 500, 10.45, 17.6372, 100, 55.0, 28.8675, False),
    (45, 500, 20.35, 27.7375, 100, 55.0, 28.8675, False),
    (50, 500, 30.25, 32.1131, 100, 55.0, 28.8675, False),
    (55, 500, 40.15, 33.1168, 100, 55.0, 28.8675, False),
    (60, 500, 50.05, 31.077, 100, 55.0, 28.8675, False),
    (65, 500, 55.0, 28.7516, 100, 55.0, 28.8675, False),
    (70, 500, 55.0, 28.7516, 100, 55.0, 28.8675, False),
    (75, 500, 55.0, 28.7516, 50, 55.0, 29.0144, False),
]


def run(spark, rows, **config):
    det = SigmaDetector(DetectorConfig(**config), keys=(), id_col="event_id")
    return sorted(det.run(metric(spark, rows)).collect(), key=lambda r: r.window_end)


def test_level_shift_all_mode(spark):
    out = run(spark, level_shift_rows(), sampling="all")
    got = [(second_of(r.window_end), r.global_n, r.global_mean, r.global_sd, r.local_n,
            r.local_mean, r.local_sd, r.is_alert) for r in out]
    assert got == LEVEL_SHIFT_ALL


def test_level_shift_all_mode_matches_plain_python(spark):
    rows = level_shift_rows()
    out = run(spark, rows, sampling="all")
    for r in out:
        e = second_of(r.window_end)
        local = [v for _, s, v in rows if e - 10 <= s < e]
        base = [v for p in range(e - 25, e, 5) for _, s, v in rows if p - 10 <= s < p]
        assert r.local_n == len(local)
        assert r.local_mean == round(statistics.mean(local), 4)
        assert r.local_sd == round(statistics.stdev(local), 4)
        assert r.global_n == len(base)
        if base:
            assert r.global_mean == pytest.approx(round(statistics.mean(base), 4), abs=1e-9)


def test_level_shift_draws(spark):
    out = run(spark, level_shift_rows(), sampling="draws")
    assert [r.local_n for r in out] == [5, 10, 9, 9, 9, 9, 10, 10, 10, 10, 9, 10, 10, 10, 5]
    fired = [r for r in out if r.is_alert]
    assert [second_of(r.window_end) for r in fired] == [35]
    a = fired[0]
    assert (a.global_n, a.global_mean, a.global_sd) == (46, 4.913, 2.9801)
    assert (a.local_n, a.local_mean, a.local_sd) == (10, 37.2, 37.6941)


def test_level_shift_bernoulli(spark):
    out = run(spark, level_shift_rows(), sampling="bernoulli")
    assert [r.local_n for r in out] == [5, 10, 11, 15, 8, 8, 4, 7, 12, 18, 14, 6, 5, 11, 6]


def test_sample_is_subset_of_window_and_within_quota(spark):
    det = SigmaDetector(DetectorConfig(), keys=(), id_col="event_id")
    rows = det.prepare(metric(spark, level_shift_rows()))
    sample = det.sample(rows).collect()
    counts = {r["_e"]: r.n_events for r in det.counts(rows).collect()}
    per_window = {}
    for r in sample:
        per_window.setdefault(r["_e"], []).append(r["_id"])
    for end, ids in per_window.items():
        assert len(ids) == len(set(ids))
        assert len(ids) <= int(0.1 * counts[end])
        assert all(end - 10_000_000 <= i * 100_000 + 1704067200_000_000 < end for i in ids)


def test_input_order_does_not_matter(spark):
    rows = level_shift_rows()
    a = run(spark, rows)
    b = run(spark, list(reversed(rows)))
    assert a == b


@pytest.mark.parametrize("gm,gsd,lm,score,alert", [
    (5.0, 1.0, 8.0, 3.0, False),
    (5.0, 1.0, 8.0001, 3.0001, True),
    (5.0, 1.0, 1.9999, 3.0001, True),
    (5.0, 0.0, 6.0, float("inf"), True),
    (5.0, 0.0, 5.0, None, False),
    (None, None, 5.0, None, False),
    (5.0, 1.0, None, None, False),
    (0.1, 0.1, 0.4, 3.0000000000000004, True),
])
def test_decision_cases(spark, gm, gsd, lm, score, alert):
    df = spark.createDataFrame([(gm, gsd, lm)], "gm double, gsd double, lm double")
    s = detect.sigma_score(F.col("gm"), F.col("gsd"), F.col("lm"))
    row = df.select(s.alias("s"), detect.is_alert(s, 3.0).alias("a")).first()
    if score is None:
        assert row.s is None
    else:
        assert row.s == pytest.approx(score, rel=1e-9)
    assert row.a is alert


def test_row_on_window_start_belongs_to_two_windows(spark):
    out = run(spark, [(0, 10, 1.0)], sampling="all")
    assert [(second_of(r.window_start), second_of(r.window_end)) for r in out] == [(5, 15), (10, 20)]


def test_small_windows(spark):
    nine = run(spark, [(i, i, 1.0) for i in range(9)])
    five_ten = [r for r in nine if second_of(r.window_end) == 10][0]
    assert five_ten.n_events == 9 and five_ten.local_n == 0
    assert five_ten.local_mean is None and five_ten.local_sd is None
    twelve = run(spark, [(i, i / 2, float(i)) for i in range(12)])
    w = [r for r in twelve if r.n_events >= 10][0]
    assert w.local_n == 1 and w.local_sd == 0.0


def test_positions_not_values_are_deduplicated(spark):
    out = run(spark, [(i, 100 + i / 10, 7.0) for i in range(100)])
    assert max(r.local_n for r in out) == 10


def test_history_retention_boundary(spark):
    out = {second_of(r.window_end): r for r in run(spark, [(0, 0, 1.0), (1, 30, 2.0)], sampling="all")}
    assert out[35].global_n == 1 and out[35].global_mean == 1.0
    assert out[40].global_n == 1 and out[40].global_mean == 2.0


def test_gap_leaves_no_baseline(spark):
    out = run(spark, [(0, 0, 1.0), (1, 100, 2.0)], sampling="all")
    assert [second_of(r.window_end) for r in out] == [5, 10, 105, 110]
    assert out[2].global_n == 0


def test_rounding_halves_away_from_zero(spark):
    out = run(spark, [(0, 1, 1.00005), (1, 101, -1.00005)], sampling="all")
    assert {r.local_mean for r in out} == {1.0001, -1.0001}


def test_higher_threshold_never_adds_alerts(spark):
    rows = level_shift_rows()
    low = {r.window_end for r in run(spark, rows, threshold=1.0) if r.is_alert}
    high = {r.window_end for r in run(spark, rows, threshold=2.0) if r.is_alert}
    assert high <= low


def test_alerts_carry_message(spark):
    det = SigmaDetector(DetectorConfig(sampling="all"), keys=(), id_col="event_id")
    rows = alerts(det.run(metric(spark, level_shift_rows()))).collect()
    assert len(rows) == 1 and rows[0].message == "Error - unexpected fluctuations."


def test_keys_split_series(spark):
    a = metric(spark, level_shift_rows()).withColumn("series_id", F.lit(1))
    b = metric(spark, level_shift_rows(shift_from=700)).withColumn("series_id", F.lit(2))
    det = SigmaDetector(DetectorConfig(sampling="all"), id_col="event_id")
    out = det.run(a.unionByName(b)).where("is_alert").collect()
    assert [r.series_id for r in out] == [1]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError):
        DetectorConfig(size_s=300, slide_s=600).validate()
    with pytest.raises(ValueError):
        DetectorConfig(ttl_s=5).validate()
    with pytest.raises(ValueError):
        DetectorConfig(ratio=1.5).validate()


def test_copies_dropped_inside_the_detector_match_clean_input(spark):
    rows = level_shift_rows(n=400, shift_from=200)
    copies = rows + rows[::7] + rows[::50]
    cfg = DetectorConfig(size_s=10, slide_s=5, ttl_s=30, ratio=0.3)
    for mode in ["draws", "bernoulli", "all"]:
        c = cfg.with_(sampling=mode)
        want = SigmaDetector(c, keys=(), id_col="event_id").run(metric(spark, rows))
        got = SigmaDetector(c, keys=(), id_col="event_id", drop_copies=True).run(metric(spark, copies))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), mode


def test_draws_split_into_small_blocks_match_one_block(spark):
    from dataclasses import replace

    from sigmawatch.operators.params import Params
    rows = level_shift_rows(n=600, shift_from=250)
    cfg = DetectorConfig(size_s=10, slide_s=5, ttl_s=30, ratio=0.5, rank_tick_s=0.5)
    want = SigmaDetector(cfg, keys=(), id_col="event_id").run(metric(spark, rows))
    tiny = replace(Params.of(cfg), block=3)
    got = SigmaDetector(cfg, keys=(), id_col="event_id", params=tiny).run(metric(spark, rows))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    samples = SigmaDetector(cfg, keys=(), id_col="event_id", params=tiny).sample(
        SigmaDetector(cfg, keys=(), id_col="event_id").prepare(metric(spark, rows)))
    # Samples larger than a block, so draws and tick starts span several blocks.
    per_window = samples.groupBy("_e").count().collect()
    assert per_window and min(r["count"] for r in per_window) > 3


def test_minute_settings_do_not_overflow(spark):
    det = SigmaDetector(DetectorConfig(size_s=600, slide_s=300, ttl_s=1800), keys=())
    assert spark.range(1).select(det.reach.alias("r")).first().r == 2_400_000_000


@pytest.mark.parametrize("mode", ["draws", "all", "bernoulli"])
def test_a_series_is_spread_again_after_a_join_on_it(spark, mode):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        readings = metric(spark, level_shift_rows()).withColumn("series_id", F.lit(1) + F.col("event_id") % 2)
        joined = readings.join(spark.range(5).withColumnRenamed("id", "series_id"), "series_id")
        cfg = DetectorConfig(size_s=10, slide_s=5, ttl_s=30, ratio=0.5, sampling=mode)
        plan = SigmaDetector(cfg, keys=["series_id"], id_col="event_id", drop_copies=True).run(joined)._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_COL" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_drawing_samples_reads_the_metric_twice(spark, tmp_path):
    metric(spark, level_shift_rows()).write.parquet(f"{tmp_path}/metric")
    scored = SigmaDetector(DetectorConfig(), keys=(), id_col="event_id").run(spark.read.parquet(f"{tmp_path}/metric"))
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2
