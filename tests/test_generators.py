"""Synthetic metrics: bounds, moments, the shift, and independence from partitioning."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sigmawatch.functions.hashing import hash_parts
from sigmawatch.sources import synthetic

START = datetime(2026, 2, 2, tzinfo=timezone.utc)


def test_hash_matches_known_value(spark):
    row = spark.range(1).select(hash_parts(42, "", 0, 0).alias("h")).first()
    assert row.h == 866819301720801085


def test_uniform_bounds_and_moments(spark):
    df = synthetic.uniform_metric(spark, rows=100_000, seed=42)
    s = df.agg(F.min("value"), F.max("value"), F.avg("value"), F.stddev_samp("value"),
               F.count("*")).first()
    assert s[0] == 1.0 and s[1] == 10.0 and s[4] == 100_000
    assert round(s[2], 5) == 5.50999
    assert round(s[3], 4) == 2.8736


def test_bernoulli_rate(spark):
    df = synthetic.bernoulli_series(spark, rows=100_000, probability=0.5, seed=42)
    assert round(df.agg(F.avg("value")).first()[0], 5) == 0.49897
    low = synthetic.bernoulli_series(spark, rows=20_000, probability=0.1, seed=42)
    rate = low.agg(F.avg("value")).first()[0]
    assert 0.08 < rate < 0.12


def test_rows_do_not_depend_on_partitioning(spark, monkeypatch):
    whole = synthetic.uniform_metric(spark, rows=5_000, seed=7)
    monkeypatch.setattr(synthetic, "ROWS_PER_PARTITION", 90)
    split = synthetic.uniform_metric(spark, rows=5_000, seed=7)
    assert split.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
    assert sorted(whole.collect()) == sorted(split.collect())


def test_cadence_and_shift(spark):
    df = synthetic.shifted_uniform_metric(spark, rows=1_000, seed=42)
    rows = df.orderBy("event_id").collect()
    assert rows[0].ts == datetime(2026, 2, 2)
    assert (rows[1].ts - rows[0].ts).total_seconds() == 0.1
    assert all(1 <= r.value <= 10 for r in rows[:300])
    assert all(r.value in {10.0 * k for k in range(1, 11)} for r in rows[300:])
