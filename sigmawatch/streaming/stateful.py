"""The detector in Spark's own streaming state: two chained window aggregations.

The first reduces every window's sample to its moments, the second gathers the moments that a window's history
holds.  State is one row of moments per open window, never the readings in it, so it
stays small on the densest series.  That works for samples that decide on each reading by itself:
``all`` and ``bernoulli``.  Draws need a window's whole row order (see ``sigmawatch.streaming.monitor``).

Each window's result is final and emitted once, when the watermark has passed all windows it is pooled with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig
from sigmawatch.operators import sampling, stats
from sigmawatch.operators.windows import E
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector
from sigmawatch.sources.readings import valid_metric
from sigmawatch.streaming.jobs import METRIC_SCHEMA, file_stream
from sigmawatch.streaming.monitor import record_dropped, run_to_end


def stateful_monitor(readings: DataFrame, config: DetectorConfig, lateness_s: float) -> DataFrame:
    """Scored windows of a stream of validated readings, each ``reading_id`` once.

    ``lateness_s`` is how far behind the newest reading others may come; later ones are left out.
    """
    if config.sampling == "draws":
        raise ValueError("draws need the order of a window's readings; use 'all' or 'bernoulli'")
    det = SigmaDetector(config)
    span = lambda us: f"{us} microseconds"
    end = lambda window: F.unix_micros(window["end"])
    rows = readings.withWatermark("ts", f"{int(lateness_s)} seconds").dropDuplicatesWithinWatermark(["reading_id"])
    rows = rows.select("series_id", "reading_id", "value", F.window("ts", span(config.size_us), span(config.slide_us)).alias("window"))
    kept = F.col("value")
    if config.sampling == "bernoulli":
        rows = rows.withColumn(E, end(F.col("window")))
        kept = F.when(sampling.bernoulli_keep(det.keys, det.p, "reading_id"), kept)
    moments = rows.withColumn("_kept", kept).groupBy("series_id", "window").agg(
        F.count("*").alias("n_events"), F.count("_kept").alias("n"), F.avg("_kept").alias("mean"),
        (F.var_pop("_kept") * F.count("_kept")).alias("m2"))

    # A window ends with the newest sample it is given; both kinds of windows end on the same grid.
    horizon = (config.history_windows + 1) * config.slide_us
    served = F.window(F.window_time("window"), span(horizon), span(config.slide_us), span(config.size_us % config.slide_us))
    entry = F.struct(end(F.col("window")).alias("end"), "n_events", "n", "mean", "m2")
    gathered = moments.groupBy("series_id", served.alias("served")).agg(F.collect_list(entry).alias("entries")).withColumn(E, end(F.col("served")))
    own = F.get(F.filter("entries", lambda x: x["end"] == F.col(E)), F.lit(0))
    history = F.array_sort(F.filter("entries", lambda x: (x["end"] < F.col(E)) & (x["n"] > 0)))
    pooled = gathered.select("series_id", E, own.alias("own"), stats.pooled(history).alias("all")).where("own IS NOT NULL")
    both = pooled.select("series_id", E, F.col("own.n_events").alias("n_events"),
                         *[F.col(f"{part}.{c}").alias(f"{name}_{c}") for part, name in (("own", "local"), ("all", "global")) for c in ("n", "mean", "m2")])
    return det.score(det.rounded(stats.finish_stats(both, det.group))).select("series_id", *SCORED_COLUMNS)


def exact_monitor_stream(spark: SparkSession, source: str, work_dir: str, config: DetectorConfig, lateness_s: float) -> DataFrame:
    """Append the final result of each closed window to a table as readings arrive in ``source``, and return the table.

    The table ``dropped`` beside it counts the readings that came too late."""
    scored = stateful_monitor(valid_metric(file_stream(spark, source, METRIC_SCHEMA, one_by_one=True)), config, lateness_s)
    out = f"{work_dir}/scored"
    query = (scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{work_dir}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    run_to_end(query)
    record_dropped(spark, query, f"{work_dir}/dropped")
    return spark.read.schema(scored.schema).parquet(out)
