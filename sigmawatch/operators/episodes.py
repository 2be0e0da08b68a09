"""Alert episodes: runs of consecutive alerting windows of a series.

The detector raises an alert for every window whose score crosses the
threshold, so one lasting fault shows as several alerts in a row.  An
episode is a maximal run of alerting windows of one series whose ends are
one slide apart; it is reported once, with its first and last window and its
peak score.

Runs are found with the gaps-and-islands rule: numbering a series' alerting
windows in order, ``window index - row number`` is constant within a run.
Only alert rows take part, and a series has at most one row per window, so
the per-series ordering holds at most (time span / slide) rows whatever the
number of readings behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPISODE_COLUMNS = ["first_window_start", "first_window_end", "last_window_end", "windows",
                   "peak_score", "peak_window_end"]


def alert_episodes(scored: DataFrame, slide_us: int, keys=("series_id",)) -> DataFrame:
    """One row per run of consecutive alerting windows: keys..., then
    ``EPISODE_COLUMNS``.  ``slide_us`` is the detector's slide in microseconds;
    the peak is the highest score of the run, at its earliest window on ties."""
    keys = list(keys)
    idx = (F.unix_micros("window_end") / F.lit(slide_us)).cast("bigint")
    alerts = scored.where(F.col("is_alert")).select(*keys, "window_start", "window_end", "sigma_score",
                                                   idx.alias("_i"))
    order = Window.partitionBy(*keys).orderBy("_i")
    runs = alerts.withColumn("_run", F.col("_i") - F.row_number().over(order))
    grouped = runs.groupBy(*keys, "_run").agg(
        F.min("window_start").alias("first_window_start"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("sigma_score").alias("peak_score"),
        F.min_by("window_end", F.struct((-F.col("sigma_score")).alias("neg"), F.col("window_end")))
        .alias("peak_window_end"))
    return grouped.select(*keys, *EPISODE_COLUMNS)
