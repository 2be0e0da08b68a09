"""Cheap window-mean estimates from a random sample.

Each (reading, window) pair is kept with probability ``ratio`` by Spark's
``rand``; the estimate is the mean of the kept values.  The sample size is
Binomial(n, ratio), so the error is about s * sqrt((1 - ratio) / (ratio * n))
and four such errors bound it for all but a negligible share of windows.
The work is one pass with partial aggregation: no ranking and no hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig
from sigmawatch.operators.params import Params
from sigmawatch.operators.windows import E, T, explode_windows, to_ts


def window_mean_estimate(clean: DataFrame, config: DetectorConfig, ratio: float = 0.1,
                         seed: int | None = None) -> DataFrame:
    p = Params.of(config)
    rows = clean.select("series_id", F.unix_micros("ts").alias(T), "value")
    assigned = explode_windows(rows, p)
    coin = F.rand(seed) if seed is not None else F.rand()
    assigned = assigned.withColumn("_keep", coin < F.lit(float(ratio)))
    agg = assigned.groupBy("series_id", E).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg(F.when(F.col("_keep"), F.col("value"))).alias("est_mean"))
    return agg.select("series_id", to_ts(F.col(E)).alias("window_end"), "n_events", "est_mean")
