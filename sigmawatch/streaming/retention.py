"""A store of live readings that stays small: old readings are replaced by hourly summaries.

A summary holds the count, mean and squared deviations of an hour, which add up exactly, so windows of whole
hours can still be computed from them.  The store keeps every reading of the last days as it
came.  Late readings enter the summary of their hour; ids of recent arrivals are remembered, so copies of
a reading that was summarised already are not counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.operators.upsert import DAY_US, DayTables, KeyedTable
from sigmawatch.sources.readings import clean_metric
from sigmawatch.streaming.jobs import METRIC_SCHEMA, file_stream
from sigmawatch.streaming.monitor import CLEAN_SCHEMA, run_to_end, start_stream

HOUR_US = 3_600_000_000
HOURS = KeyedTable("series_id bigint, hour_start timestamp, readings bigint, mean_value double, m2 double, min_value double, max_value double",
                   ("series_id", "hour_start"), "hour_start")
TABLES = {"readings": KeyedTable(CLEAN_SCHEMA, ("reading_id",), "ts"), "hours": HOURS,
          "arrivals": KeyedTable("reading_id bigint, ingest_ts timestamp", ("reading_id",), "ingest_ts")}


def summarise(readings: DataFrame) -> DataFrame:
    """One summary per series and UTC hour."""
    hour = F.timestamp_micros((F.floor(F.unix_micros("ts") / HOUR_US) * HOUR_US).cast("bigint"))
    return readings.groupBy("series_id", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"), F.avg("value").alias("mean_value"), (F.var_pop("value") * F.count("*")).alias("m2"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def add_up(summaries: DataFrame) -> DataFrame:
    """Summaries of the same series and hour as one."""
    n, mean = F.col("readings"), F.col("mean_value")
    first = summaries.groupBy("series_id", "hour_start").agg(F.sum(n).alias("_n"), (F.sum(n * mean) / F.sum(n)).alias("_mean"))
    apart = summaries.join(first, ["series_id", "hour_start"])
    total = apart.groupBy("series_id", "hour_start").agg(
        F.first("_n").alias("readings"), F.first("_mean").alias("mean_value"),
        F.sum(F.col("m2") + n * (mean - F.col("_mean")) * (mean - F.col("_mean"))).alias("m2"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"))
    # Rounding must not make equal values differ.
    equal = F.col("min_value") == F.col("max_value")
    return (total.withColumn("m2", F.when(equal, 0.0).otherwise(F.col("m2")))
            .withColumn("mean_value", F.when(equal, F.col("min_value")).otherwise(F.col("mean_value"))))


class RetainedReadings:
    """Clean readings that arrive as Parquet files in ``source``, kept whole for ``keep_days`` of event time.

    ``work_dir`` holds the checkpoint and the tables; calling ``run`` again goes on with what has arrived since.
    """

    def __init__(self, spark: SparkSession, source: str, work_dir: str, keep_days: int = 3):
        self.spark, self.source, self.keep_us = spark, source, keep_days * DAY_US
        self.tables, self.checkpoint = DayTables(spark, f"{work_dir}/tables", TABLES), f"{work_dir}/checkpoint"

    def run(self) -> DataFrame:
        """Process everything available, then return the hourly summaries."""
        run_to_end(start_stream(file_stream(self.spark, self.source, METRIC_SCHEMA), self._process, self.checkpoint))
        return self.tables.read("hours")

    def readings(self) -> DataFrame:
        """The readings that are kept whole."""
        return self.tables.read("readings")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        tables = self.tables
        if tables.committed(batch_id):
            return
        fresh = clean_metric(batch).join(tables.read("arrivals").select("reading_id"), "reading_id", "left_anti").persist()
        latest, arrived = fresh.agg(F.max(F.unix_micros("ts")), F.max(F.unix_micros("ingest_ts"))).first()
        before = tables.mark or {"latest": None, "cutoff": None}
        latest = max((t for t in (latest, before["latest"]) if t is not None), default=None)
        if latest is None:
            return tables.commit(batch_id, None)
        cutoff = (latest - self.keep_us) // HOUR_US * HOUR_US
        old = F.unix_micros("ts") < cutoff
        touched = {r[0] for r in fresh.select(F.floor(F.unix_micros("ts") / DAY_US)).distinct().collect()}
        days = sorted(touched | {d for d in tables.days("readings") if d <= cutoff // DAY_US})
        held = tables.read("readings", days).unionByName(fresh.select(*tables.tables["readings"].schema.names)).persist()
        new = summarise(held.where(old)).persist()
        if new.count():
            hour_days = sorted({d for d in days if d <= cutoff // DAY_US})
            tables.merge("hours", add_up(tables.read("hours", hour_days).join(new, ["series_id", "hour_start"], "left_semi").unionByName(new)))
        tables.replace("readings", held.where(~old), days)
        if arrived is not None:
            tables.merge("arrivals", fresh.select("reading_id", "ingest_ts"))
            forgotten = [d for d in tables.days("arrivals") if d < arrived // DAY_US - 1]
            if forgotten:
                tables.replace("arrivals", tables.read("arrivals", []), forgotten)
        tables.commit(batch_id, {"latest": latest, "cutoff": cutoff})
        for rows in (new, held, fresh):
            rows.unpersist()
