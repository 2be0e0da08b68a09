"""A live detector that runs on the clock: each window is judged once, a stated wait after its end.

The clock follows the arrival times of readings and runs on while none arrive, so an idle stream
still gets the results of its last windows.  A ``rate`` source beside the readings keeps micro-batches coming for that.

When a window is due, its sample is drawn from the readings that have arrived by then and its baseline
from the earlier windows as they were judged.  Readings that come later change no result; they are
written to a table of missed readings and counted.  Statistics lines and alert lines of a batch become
visible in one commit, and every table can be read, without rows, before the first reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sigmawatch.config import HOURLY, DetectorConfig
from sigmawatch.operators import reports
from sigmawatch.operators.upsert import DAY_US, KeyedTable
from sigmawatch.operators.windows import E, to_ts, window_ends
from sigmawatch.plans.incremental import MOMENTS, RESULTS, WINDOW_END, KeptMonitor, rescored
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector
from sigmawatch.sources.readings import valid_metric
from sigmawatch.streaming.jobs import BACKLOG_BYTES, METRIC_SCHEMA, file_stream
from sigmawatch.streaming.monitor import CLEAN_SCHEMA, start_stream
from sigmawatch.streaming.store import BatchStore

#: One row per window that a reading came too late for.
MISSED = KeyedTable("reading_id bigint, series_id bigint, window_end timestamp, ts timestamp, ingest_ts timestamp",
                    ("reading_id", WINDOW_END), WINDOW_END)
#: The window a reading is judged for, while the windows it lies in are sampled apart.
FOR = "_for"


class ClockMonitor:
    """The detector over gauge readings that arrive as Parquet files in ``source``, in order of arrival.

    ``wait_s`` is how long after its end a window is judged.  While no readings arrive the clock runs on
    by ``speed`` seconds a second: 1 in operation, more to replay old data.  ``work_dir`` holds the
    checkpoint and the tables; a new monitor with the same folder resumes the old one.  Files that wait are
    taken together, up to ``backlog_bytes``.
    """

    def __init__(self, spark: SparkSession, source: str, work_dir: str, config: DetectorConfig = HOURLY,
                 wait_s: float = 300, speed: float = 1, backlog_bytes: int = BACKLOG_BYTES):
        self.spark, self.source, self.speed, self.wait = spark, source, speed, int(wait_s * 1_000_000)
        self.checkpoint, self.config, self.backlog_bytes = f"{work_dir}/checkpoint", config, backlog_bytes
        self.det = SigmaDetector(config)
        self.apart = SigmaDetector(config, extra_keys=[FOR])
        error = lambda results: results.where("is_alert").select("series_id", WINDOW_END, reports.alert_line().alias("line"))
        self.kept = KeptMonitor(spark, f"{work_dir}/tables", self.det, sinks={"stats_lines": reports.stats_report, "alert_lines": error},
                                others={"missed": MISSED})
        self.tables = self.kept.tables
        self.store = BatchStore(spark, f"{work_dir}/store", StructType.fromDDL(CLEAN_SCHEMA))

    def start(self) -> StreamingQuery:
        """Start or resume, and return the running query; its ``stop()`` ends the run."""
        beats = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("beat"))
        readings = file_stream(self.spark, self.source, METRIC_SCHEMA, backlog_bytes=self.backlog_bytes)
        return start_stream(readings.unionByName(beats, allowMissingColumns=True), self._process, self.checkpoint, {"processingTime": "1 second"})

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.committed(batch_id):
            return
        fresh = self.store.append(valid_metric(batch.where("beat IS NULL")), batch_id).persist()
        beat, arrived = batch.agg(F.max(F.unix_micros("beat"))).first()[0], fresh.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        before = self.tables.mark or {"clock": None, "beat": None}
        idle = 0 if None in (beat, before["beat"]) else int((beat - before["beat"]) * self.speed)
        times = [arrived] if before["clock"] is None else [before["clock"], arrived or before["clock"] + idle]
        clock = max((t for t in times if t is not None), default=None)
        due = clock is not None and self._passed_an_end(before["clock"], clock)
        if arrived is None and not due:
            fresh.unpersist()
            return  # the next batch counts from the same commit on
        if arrived is not None:
            self.tables.merge("missed", self._windows(fresh).where(~self._in_time()).select(
                "reading_id", "series_id", to_ts(F.col(E)).alias(WINDOW_END), "ts", "ingest_ts"))
        if due:
            self._judge(before["clock"], clock, batch_id)
        self.tables.commit(batch_id, {"clock": clock, "beat": beat or before["beat"]})
        fresh.unpersist()

    def _windows(self, readings: DataFrame) -> DataFrame:
        return readings.withColumn(E, F.explode(window_ends(F.unix_micros("ts"), self.det.p)))

    def _in_time(self) -> Column:
        """Whether a reading arrived before its window was due."""
        return F.unix_micros("ingest_ts") < F.col(E) + self.wait

    def _passed_an_end(self, before: int | None, clock: int) -> bool:
        """Whether any window can have become due since the clock stood at ``before``."""
        ends = lambda t: (t - self.wait - self.config.size_us) // self.config.slide_us
        return before is None or ends(before) < ends(clock)

    def _judge(self, before: int | None, clock: int, batch_id: int) -> None:
        """Judge the windows that became due since the clock stood at ``before``."""
        last = clock - self.wait
        # Before the first reading no window was due; all stored ones up to now are.
        first = None if before is None else before - self.wait
        day = lambda us: us // DAY_US
        stored = self.store.read(None if first is None else [*range(day(first - self.config.size_us), day(last) + 1)], upto=batch_id)
        due = (F.col(E) <= last) if first is None else (F.col(E) > first) & (F.col(E) <= last)
        rows = self._windows(stored).where(due & self._in_time()).withColumn(FOR, F.col(E)).drop(E)
        moments = self.apart.local(self.apart.prepare(rows)).where(F.col(E) == F.col(FOR)).drop(FOR).persist()
        self.tables.merge(MOMENTS, self.kept.stored_moments(moments))
        windows = moments.select("series_id", E)
        pool_days = None if first is None else [*range(day(first - self.config.ttl_us), day(last) + 1)]
        results = rescored(self.kept.known_moments(pool_days), windows, self.det).persist()
        for name, rows in ({RESULTS: lambda r: r} | self.kept.sinks).items():
            self.tables.merge(name, rows(results))
        results.unpersist()
        moments.unpersist()

    # -- what readers see -----------------------------------------------------------
    def clock(self) -> int | None:
        """Where the clock stands, in microseconds; none before the first reading."""
        return (self.tables.mark or {"clock": None})["clock"]

    def scored(self) -> DataFrame:
        """Every judged window with ``missed_events``, the readings that came too late for it.  Windows whose readings
        all came too late were never judged and have no statistics."""
        missed = self.tables.read("missed").groupBy("series_id", WINDOW_END).agg(F.count("*").alias("missed_events"))
        both = self.tables.read(RESULTS).drop("window_start").join(missed, ["series_id", WINDOW_END], "full")
        start = to_ts(F.unix_micros(WINDOW_END) - self.det.p.size).alias("window_start")
        counts = {c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_events", "missed_events", "global_n", "local_n")}
        columns = counts | {"window_start": start, "is_alert": F.coalesce("is_alert", F.lit(False)).alias("is_alert")}
        names = ["series_id", *SCORED_COLUMNS]
        names.insert(names.index("n_events") + 1, "missed_events")
        return both.select(*[columns.get(c, F.col(c)) for c in names])

    def missed(self) -> DataFrame:
        """Readings that came too late, once for each window they missed."""
        return self.tables.read("missed")

    def lines(self) -> tuple[DataFrame, DataFrame]:
        """Statistics lines and alert lines, both as of the same batch."""
        return self.tables.read("stats_lines"), self.tables.read("alert_lines")
