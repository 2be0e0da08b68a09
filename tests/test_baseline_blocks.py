"""Baselines pooled from blocks against windows pooled one by one."""

import math
import random

from sigmawatch.config import DetectorConfig
from sigmawatch.operators import stats
from sigmawatch.operators.params import Params

COLUMNS = ["series_id", "_e", "n_events", "local_n", "global_n", "local_mean", "global_mean", "global_m2"]


def _local(spark, ends):
    """Made-up window moments of two series, one of them constant; some samples are empty."""
    rnd = random.Random(3)
    rows = []
    for e in ends:
        n = rnd.choice([0, 1, 5])
        rows.append((1, e, n + 2, n, rnd.gauss(1e6, 1) if n else None, rnd.random() if n > 1 else 0.0 if n else None))
        rows.append((2, e, 3, 3, 7.3, 0.0))
    return spark.createDataFrame(rows, "series_id long, _e long, n_events long, local_n long, local_mean double, local_m2 double")


def test_blocks_equal_single_windows(spark):
    config = DetectorConfig(size_s=12, slide_s=5, ttl_s=500)
    ends = [12_000_000 + 5_000_000 * i for i in [*range(-40, 60), *range(90, 230, 3), 500]]
    local, p = _local(spark, ends), Params.of(config)
    assert p.longest_history == 99 > stats.DIRECT_HISTORY
    direct, blocks = ([tuple(r) for r in f(local, ["series_id"], p).select(*COLUMNS).orderBy("series_id", "_e").collect()]
                      for f in (stats._directly, stats.window_and_baseline))
    assert len(direct) == len(blocks) == 2 * len(ends)
    for a, b in zip(direct, blocks, strict=True):
        assert a[:6] == b[:6]
        assert math.isclose(a[6], b[6], rel_tol=1e-14) and math.isclose(a[7], b[7], rel_tol=1e-9, abs_tol=1e-9)
    assert {r[7] for r in blocks if r[0] == 2} == {0.0}


def test_copies_grow_with_the_logarithm_of_the_history(spark):
    p = Params.of(DetectorConfig(size_s=10, slide_s=5, ttl_s=86_400))
    window = spark.range(1).selectExpr("20000L + id AS k")
    covering = stats._covering(window.k - p.history_windows, window.k - 1, stats.F.sequence(stats.F.lit(0), stats.F.lit(15)))
    blocks = window.select(covering.alias("blocks")).first().blocks
    assert len(blocks) <= 28
    assert sorted(k for b in blocks for k in range(b.block << b.level, (b.block + 1) << b.level)) == [*range(20000 - 17279, 20000)]


def test_windows_are_hardly_copied_for_their_baselines(spark):
    p = Params.of(DetectorConfig(size_s=10, slide_s=5, ttl_s=30))
    local = _local(spark, [5_000_000 * i for i in range(3 * stats.STRETCH)])
    assert stats._in_stretches(local, ["series_id"], p).count() <= 1.02 * local.count()


def test_baselines_reach_across_stretches(spark):
    p = Params.of(DetectorConfig(size_s=10, slide_s=5, ttl_s=30))
    ends = [5_000_000 * i for i in range(-stats.STRETCH - 3, stats.STRETCH + 4)]
    local = _local(spark, ends)
    found = {r["_e"]: r.global_n for r in stats.window_and_baseline(local, ["series_id"], p).where("series_id = 2").collect()}
    assert found == {e: 3 * min(i, 5) for i, e in enumerate(ends)}
