"""Streaming jobs over folders where readings arrive as Parquet files.

Every job takes the source folder, a work folder (below the cluster's shared
checkpoint folder) holding its checkpoint and tables, and returns the
resulting table once the available input is processed.  Calling it again with
the same folders goes on with what has arrived since.  To run until stopped, use
``sigmawatch.streaming.service``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sigmawatch.config import HOURLY, DetectorConfig
from sigmawatch.operators import reports
from sigmawatch.operators.upsert import DayTables, KeyedTable
from sigmawatch.plans.incremental import LATEST, latest_readings
from sigmawatch.plans.monitor import SigmaDetector
from sigmawatch.plans.profiles import profile_params
from sigmawatch.sources.catalog import series_settings
from sigmawatch.sources.raw_values import split_lines
from sigmawatch.sources.readings import metric_quarantine, valid_metric
from sigmawatch.streaming.monitor import CLEAN_SCHEMA, CLOSED, MonitorStream, run_to_end, start_stream
from sigmawatch.streaming.store import BatchStore

FOUR_DAYS_S = 4 * 86_400
METRIC_SCHEMA = ("reading_id bigint, series_id bigint, ts timestamp, value double, "
                 "ingest_ts timestamp, agent string")
FLAG_SCHEMA = "reading_id bigint, series_id bigint, ts timestamp, flag int, ingest_ts timestamp"
RAW_SCHEMA = "line_id bigint, batch_no int, series_name string, payload string"
QUARANTINE_SCHEMA = "reading_id bigint, series_id bigint, ts timestamp, ingest_ts timestamp, reason string"
LATE_SCHEMA = "reading_id bigint, series_id bigint, ts timestamp, ingest_ts timestamp, watermark timestamp, delay_s double"


#: How much of a backlog one micro-batch takes, in bytes of files.
BACKLOG_BYTES = 512 << 20


def file_stream(spark: SparkSession, folder: str, schema: str | StructType, one_by_one: bool = False,
                backlog_bytes: int = BACKLOG_BYTES) -> DataFrame:
    """Parquet files of a folder (and its sub-folders) in arrival order.

    A micro-batch costs seconds however little it holds, so files that wait are taken together, up to
    ``backlog_bytes``.  ``one_by_one`` is for jobs whose watermark has to follow every file.
    """
    limit = ("maxFilesPerTrigger", 1) if one_by_one else ("maxBytesPerTrigger", backlog_bytes)
    return (spark.readStream.schema(schema).option(*limit)
            .option("recursiveFileLookup", "true").option("maxFileAge", "3650d").parquet(folder))


def valid_flags_as_metric(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("flag").isin(0, 1))
            .select("reading_id", "series_id", "ts", F.col("flag").cast("double").alias("value"),
                    "ingest_ts"))


# -- ingest -----------------------------------------------------------------------
def quarantine_store(spark: SparkSession, path: str) -> BatchStore:
    """Rejected readings by day of arrival, as many have no event time."""
    return BatchStore(spark, path, StructType.fromDDL(QUARANTINE_SCHEMA), time="ingest_ts")


def metric_ingest_stream(spark: SparkSession, source: str, work_dir: str):
    """Validate readings as they arrive: clean rows and rejects, each
    reading_id once even when a copy arrives in a later batch, and no reading
    dropped however late it arrives.  Returns (clean, quarantine).
    """
    clean = BatchStore(spark, f"{work_dir}/clean", StructType.fromDDL(CLEAN_SCHEMA))
    rejects = quarantine_store(spark, f"{work_dir}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean.append(valid_metric(batch), batch_id)
        rejects.append(metric_quarantine(batch), batch_id)
        batch.unpersist()

    run_to_end(start_stream(file_stream(spark, source, METRIC_SCHEMA), handle, f"{work_dir}/checkpoint"))
    return clean.read(), rejects.read()


def raw_values_stream_ingest(spark: SparkSession, source: str, catalog: DataFrame, work_dir: str):
    """Parse text lines as upload batches arrive, with the catalog as a fixed
    lookup.  Returns (readings, rejects)."""
    names = catalog.select("series_name", "series_id")
    parsed, rejects = [BatchStore(spark, f"{work_dir}/{name}", rows.schema.add("no_time", "timestamp"), "line_id", "no_time")
                       for name, rows in zip(("readings", "rejects"), split_lines(spark.createDataFrame([], RAW_SCHEMA), names), strict=True)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for store, rows in zip((parsed, rejects), split_lines(batch, names), strict=True):
            store.append(rows.withColumn("no_time", F.lit(None).cast("timestamp")), batch_id, copies=False)
        batch.unpersist()

    run_to_end(start_stream(file_stream(spark, source, RAW_SCHEMA), handle,
                            f"{work_dir}/checkpoint"))
    return parsed.read().drop("no_time"), rejects.read().drop("no_time")


def latest_readings_stream(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Keep the current value per (series_id, ts) as readings and
    corrections arrive; later arrivals win, then larger reading_id."""
    tables = DayTables(spark, f"{work_dir}/tables", {"latest": LATEST})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not tables.committed(batch_id):
            tables.merge("latest", latest_readings(batch))
            tables.commit(batch_id)

    stream = valid_metric(file_stream(spark, source, METRIC_SCHEMA))
    run_to_end(start_stream(stream, handle, f"{work_dir}/checkpoint"))
    return tables.read("latest")


def late_readings_stream(spark: SparkSession, source: str, work_dir: str, lateness_s: float = 300) -> DataFrame:
    """Readings that arrive behind the stream's event-time watermark (the
    largest event time of earlier batches minus the lateness): the rows a
    watermarked detector ignores."""
    tables = DayTables(spark, f"{work_dir}/tables", {"late": KeyedTable(LATE_SCHEMA, ("reading_id",), "ts")})
    lateness_us = int(lateness_s * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.committed(batch_id):
            return
        before, latest = tables.mark, batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        if before is not None:
            mark = F.lit(before - lateness_us)
            tables.merge("late", batch.dropDuplicates(["reading_id"]).where(F.unix_micros("ts") < mark).select(
                "reading_id", "series_id", "ts", "ingest_ts", F.timestamp_micros(mark).alias("watermark"),
                ((F.unix_micros("ingest_ts") - F.unix_micros("ts")) / F.lit(1e6)).alias("delay_s")))
        tables.commit(batch_id, max((t for t in (before, latest) if t is not None), default=None))

    stream = valid_metric(file_stream(spark, source, METRIC_SCHEMA, one_by_one=True))
    run_to_end(start_stream(stream, handle, f"{work_dir}/checkpoint"))
    return tables.read("late")


# -- monitors ----------------------------------------------------------------------
def sigma_monitor_stream(spark: SparkSession, source: str, work_dir: str,
                         config: DetectorConfig = HOURLY, lateness_s: float = FOUR_DAYS_S) -> DataFrame:
    """The per-series monitor kept current as readings arrive."""
    job = MonitorStream(spark, work_dir, SigmaDetector(config), valid_metric, lateness_s)
    return job.run(file_stream(spark, source, METRIC_SCHEMA))


def flag_monitor_stream(spark: SparkSession, source: str, work_dir: str,
                        config: DetectorConfig = HOURLY, lateness_s: float = FOUR_DAYS_S) -> DataFrame:
    """The indicator-rate monitor kept current as flag readings arrive."""
    job = MonitorStream(spark, work_dir, SigmaDetector(config), valid_flags_as_metric, lateness_s)
    return job.run(file_stream(spark, source, FLAG_SCHEMA))


def sigma_monitor_append_stream(spark: SparkSession, source: str, work_dir: str,
                                config: DetectorConfig = HOURLY, lateness_s: float = 3600) -> DataFrame:
    """Each window's final result, emitted once when the watermark passes its
    end; readings later than the lateness are dropped."""
    job = MonitorStream(spark, work_dir, SigmaDetector(config), valid_metric, lateness_s,
                        emit_closed=True)
    job.run(file_stream(spark, source, METRIC_SCHEMA, one_by_one=True))
    return job.tables.read(CLOSED)


def monitor_two_sinks_stream(spark: SparkSession, source: str, work_dir: str,
                             config: DetectorConfig = HOURLY, lateness_s: float = FOUR_DAYS_S):
    """Statistics lines and alert lines from one computation per batch.

    Both sinks change in one commit, so readers see the lines of a batch in both or in neither.
    A window that stops alerting after a later recomputation keeps a row without a line in the
    alert sink.  Returns (statistics sink, alert sink).
    """
    alert_lines = lambda results: results.select("series_id", "window_end", F.when(F.col("is_alert"), reports.alert_line()).alias("line"))
    job = MonitorStream(spark, work_dir, SigmaDetector(config), valid_metric, lateness_s,
                        sinks={"stats_lines": reports.stats_report, "alert_lines": alert_lines})
    job.run(file_stream(spark, source, METRIC_SCHEMA))
    return job.tables.read("stats_lines"), job.tables.read("alert_lines").where(F.col("line").isNotNull())


def arrival_time_monitor_stream(spark: SparkSession, source: str, work_dir: str,
                                config: DetectorConfig = HOURLY) -> DataFrame:
    """The monitor on processing time: each reading is stamped with the clock
    when its micro-batch runs, and windows follow that stamp."""

    def stamp(rows: DataFrame) -> DataFrame:
        return valid_metric(rows).withColumn("arrival_ts", F.current_timestamp())

    det = SigmaDetector(config, ts_col="arrival_ts")
    job = MonitorStream(spark, work_dir, det, stamp, FOUR_DAYS_S, schema=f"{CLEAN_SCHEMA}, arrival_ts timestamp")
    return job.run(file_stream(spark, source, METRIC_SCHEMA))


def profile_monitor_stream(spark: SparkSession, source: str, catalog: DataFrame,
                           profiles: DataFrame, work_dir: str, lateness_s: float = FOUR_DAYS_S) -> DataFrame:
    """Every catalog gauge series under its own profile, kept current."""
    settings = series_settings(catalog, profiles).persist()
    det = SigmaDetector(keys=["series_id"], params=profile_params(), extra_keys=["profile_id"])
    job = MonitorStream(spark, work_dir, det, valid_metric, lateness_s, settings=settings)
    try:
        return job.run(file_stream(spark, source, METRIC_SCHEMA))
    finally:
        settings.unpersist()


def shift_backtest_stream(spark: SparkSession, source: str, work_dir: str, series_id: int = 101,
                          onset: datetime = datetime(2026, 2, 5, tzinfo=timezone.utc),
                          factor: float = 10.0, config: DetectorConfig = HOURLY,
                          lateness_s: float = FOUR_DAYS_S) -> DataFrame:
    """Replay one series with a level shift injected, through the live monitor."""

    def shifted(rows: DataFrame) -> DataFrame:
        clean = valid_metric(rows).where(F.col("series_id") == F.lit(series_id))
        value = F.when(F.col("ts") >= F.lit(onset), F.col("value") * F.lit(float(factor)))
        return clean.withColumn("value", value.otherwise(F.col("value")))

    job = MonitorStream(spark, work_dir, SigmaDetector(config), shifted, lateness_s)
    return job.run(file_stream(spark, source, METRIC_SCHEMA))
