"""Reproducible synthetic metrics for testing the detector at any size.

Rows are a function of their id alone (``spark.range`` plus the hash of
``sigmawatch.functions.hashing``), so they do not depend on how the work is
split and can be generated on any number of executors.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.functions.hashing import hash_parts

DEFAULT_START = datetime(2026, 2, 2, tzinfo=timezone.utc)
ROWS_PER_PARTITION = 2_000_000


def _ids(spark: SparkSession, rows: int) -> DataFrame:
    parts = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    return spark.range(0, rows, 1, parts).withColumnRenamed("id", "event_id")


def _ts(start: datetime, step_ms: float):
    start_us = int(start.timestamp() * 1_000_000)
    step_us = int(round(step_ms * 1000))
    return F.timestamp_micros(F.lit(start_us) + F.col("event_id") * F.lit(step_us)).alias("ts")


def uniform_metric(spark: SparkSession, rows: int = 10_000_000, start: datetime = DEFAULT_START,
                   step_ms: float = 100.0, low: int = 1, high: int = 10, seed: int = 42) -> DataFrame:
    """Integers uniform on [low, high] (both reachable), one per step."""
    span = high - low + 1
    value = (F.lit(low) + F.pmod(hash_parts(seed, "uniform", F.col("event_id")), F.lit(span)))
    return _ids(spark, rows).select("event_id", _ts(start, step_ms), value.cast("double").alias("value"))


def bernoulli_series(spark: SparkSession, rows: int = 10_000_000, start: datetime = DEFAULT_START,
                     step_ms: float = 100.0, probability: float = 0.5, seed: int = 42) -> DataFrame:
    """0/1 values, 1 with the given probability, one per step."""
    h = F.pmod(hash_parts(seed, "bernoulli", F.col("event_id")), F.lit(1_000_000))
    value = (h < F.lit(probability * 1_000_000)).cast("int")
    return _ids(spark, rows).select("event_id", _ts(start, step_ms), value.alias("value"))


def level_shift(metric: DataFrame, onset, factor: float = 10.0,
                ts_col: str = "ts", value_col: str = "value") -> DataFrame:
    """Multiply every value from ``onset`` on (inclusive) by ``factor``."""
    shifted = F.when(F.col(ts_col) >= F.lit(onset), F.col(value_col) * F.lit(float(factor)))
    return metric.withColumn(value_col, shifted.otherwise(F.col(value_col)))


def shifted_uniform_metric(spark: SparkSession, rows: int = 10_000_000,
                           start: datetime = DEFAULT_START, step_ms: float = 100.0,
                           low: int = 1, high: int = 10, seed: int = 42,
                           shift_after_s: float = 30.0, factor: float = 10.0) -> DataFrame:
    """The demo input: a uniform metric that jumps by ``factor`` for
    good ``shift_after_s`` seconds after the start."""
    from datetime import timedelta
    base = uniform_metric(spark, rows, start, step_ms, low, high, seed)
    return level_shift(base, start + timedelta(seconds=shift_after_s), factor)
