"""The present state of every gauge in the catalog, for people on call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.plans.profiles import monitor_by_profile
from sigmawatch.sources.catalog import profile_assignment


def series_status(readings: DataFrame, catalog: DataFrame, profiles: DataFrame) -> DataFrame:
    """What each gauge's own detector last said, or why it says nothing.

    ``readings`` are valid readings, copies included.  The state is the first that holds:
    ``unwatched`` (no usable profile), ``silent`` (no reading within the profile's
    history), ``alerting``, ``unscored`` (no window yet, or no score) or ``normal``.
    """
    now = readings.agg(F.max("ts")).first()[0]
    last = readings.groupBy("series_id").agg(
        F.max("ts").alias("last_ts"), F.max_by("value", F.struct("ts", "ingest_ts", "reading_id")).alias("last_value"))
    windows = (monitor_by_profile(readings, catalog, profiles, drop_copies=True).where(F.col("window_end") <= F.lit(now))
               .groupBy("series_id").agg(F.max_by(F.struct("window_end", "sigma_score", "is_alert"), "window_end").alias("_w")))
    gauges = profile_assignment(catalog, profiles, ["series_name"]).where("kind = 'gauge'")
    heard = F.unix_micros("last_ts") > F.unix_micros(F.lit(now)) - F.col("ttl_s") * 1_000_000
    state = (F.when(F.col("status") != "ok", "unwatched").when(~F.coalesce(heard, F.lit(False)), "silent")
             .when(F.col("_w.is_alert"), "alerting").when(F.col("_w.sigma_score").isNull(), "unscored").otherwise("normal"))
    return (gauges.join(last, "series_id", "left").join(windows, "series_id", "left")
            .select("series_id", "series_name", state.alias("state"), "last_ts", "last_value",
                    F.col("_w.window_end").alias("last_window_end"), F.col("_w.sigma_score").alias("sigma_score")))
