"""The largest lasting level change of every series.

A split cuts a series' readings in two at one of its times, and its error is the
sum of squared deviations of the readings from the mean of their own part.  With
deviations ``d`` from the series mean and their sum ``s`` over the ``n1`` readings
before the split, the split lowers the error by ``s ** 2 * n / (n1 * n2)``, so a
running sum finds the best split.

Running sums are taken within hours of a series and added up over its hours, so
a series with very many readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.session import fresh_subdir
from sigmawatch.sinks import write_table

#: Splits whose errors differ by no more than this share of the total error count as equal.
TIE_SHARE = 1e-9


def level_change_points(latest: DataFrame) -> DataFrame:
    """The best split of every series in ``latest`` (``series_id``, ``ts``, ``value``,
    one row per series and time).  The earliest of equal splits wins; series with
    one reading or one value have none and keep NULLs."""
    whole = latest.groupBy("series_id").agg(
        F.count("value").alias("readings"), F.avg("value").alias("_mean"), (F.var_pop("value") * F.count("value")).alias("_total"),
        (F.min("value") < F.max("value")).alias("_varies"))
    rows = (latest.join(whole.where("_varies"), "series_id")
            .withColumn("_d", F.col("value") - F.col("_mean"))
            .withColumn("_hour", F.floor(F.unix_micros("ts") / 3_600_000_000))
            .repartition("series_id", "_hour"))
    earlier = Window.partitionBy("series_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("series_id", "_hour").agg(F.count("_d").alias("_n"), F.sum("_d").alias("_s"))
             .select("series_id", "_hour", F.sum("_n").over(earlier).alias("_n0"), F.sum("_s").over(earlier).alias("_s0")))
    in_hour = Window.partitionBy("series_id", "_hour").orderBy("ts")
    before = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    n1, n = F.col("_n1"), F.col("readings")
    splits = (rows.withColumn("_n1", F.count("_d").over(before)).withColumn("_s1", F.coalesce(F.sum("_d").over(before), F.lit(0.0)))
              .join(hours, ["series_id", "_hour"])
              .withColumn("_n1", n1 + F.coalesce("_n0", F.lit(0))).withColumn("_s1", F.col("_s1") + F.coalesce("_s0", F.lit(0.0)))
              .where("_n1 > 0").withColumn("_gain", F.col("_s1") * F.col("_s1") * n / (n1 * (n - n1))))
    # The earliest split above any limit is also the best one up to its time, so only those are kept.
    best_so_far = F.max("_gain").over(before)
    leading = write_table(splits.withColumn("_led", best_so_far).where("_led IS NULL OR _gain > _led")
                          .select("series_id", "ts", "_n1", "_s1", "_gain"), fresh_subdir(latest.sparkSession, "splits"))
    limit = leading.groupBy("series_id").agg(F.max("_gain").alias("_best")).join(whole, "series_id")
    first = (leading.join(limit, "series_id").where(F.col("_gain") >= F.col("_best") - TIE_SHARE * F.col("_total"))
             .groupBy("series_id").agg(F.min_by(F.struct(
                 F.col("ts").alias("change_ts"), (F.col("_mean") + F.col("_s1") / n1).alias("mean_before"),
                 (F.col("_mean") - F.col("_s1") / (n - n1)).alias("mean_after"),
                 (F.col("_gain") / F.col("_total")).alias("explained")), "ts").alias("_split")))
    return whole.join(first, "series_id", "left").select("series_id", "readings", "_split.*")
