"""sigmawatch: sliding-window sigma anomaly detection on Spark.

Every few seconds (or minutes, or hours) a metric's last window of readings is
sampled reproducibly; the sample mean is compared with the pooled mean and
standard deviation of the samples of the preceding windows, and the window is
flagged when the two means are more than a chosen number of baseline
deviations apart.  The same declarative plan runs on tables and, through
micro-batches, on streams.

Sub-packages:

* ``sources``   -- readers and validators for gauge, indicator and text
  readings, the series catalog, detector profiles and synthetic generators.
* ``functions`` -- column expressions: the reproducible hash, rounding,
  number parsing and text formatting.
* ``operators`` -- the detector's building blocks: window assignment,
  sampling, moments, baseline pooling, scoring, reports, data-quality views.
* ``plans``     -- whole jobs composed from operators: the monitor, per-profile
  runs, backtests, backfills and incremental merges.
* ``streaming`` -- Structured Streaming jobs that keep result tables current.
"""

from sigmawatch.config import DetectorConfig

__all__ = ["DetectorConfig"]
