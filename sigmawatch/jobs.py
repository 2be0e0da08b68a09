"""Named detector jobs over a data folder of monitoring tables.

Each function takes a session and the folder holding the tables
(``metric_readings.parquet``, ``series_catalog.parquet``, ...) and returns
the job's result as a DataFrame.  Jobs that maintain tables (result tables,
alert tables, quarantines, text reports) write them through
``sigmawatch.sinks`` into a new folder below the shared folder and return
the written main table, so the result is computed once and later reads do
not re-run the plan.

Hour-scale settings are used for the gauge tables: 2 h windows every hour,
6 h of history, 10% draws, three-sigma alerts, seed 42.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch import sinks
from sigmawatch.config import HOURLY, DetectorConfig
from sigmawatch.operators import changes, episodes, quality, reports
from sigmawatch.operators.sampling import ID
from sigmawatch.operators.shift import inject_level_shift as _inject
from sigmawatch.operators.stats import SOURCE_END
from sigmawatch.operators.windows import E, to_ts
from sigmawatch.plans import backtest, changeover, estimate, incidents, incremental, profiles, status
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector
from sigmawatch.session import fresh_subdir
from sigmawatch.sources import catalog as cat
from sigmawatch.sources import raw_values as raw
from sigmawatch.sources import readings as rd
from sigmawatch.sources import synthetic
from sigmawatch.sources.tables import read_table

REFERENCE_PROFILE_ID = 1
SINGLE_SERIES = 101
SINGLE_CONFIG = DetectorConfig(size_s=600, slide_s=300, ttl_s=1800)
BACKFILL_START = datetime(2026, 2, 5, tzinfo=timezone.utc)
BACKFILL_END = datetime(2026, 2, 6, tzinfo=timezone.utc)
DEMO_ROWS = 10_000_000
#: Alerts up to here teach the triage model, later ones are ranked.
TRIAGE_SPLIT = datetime(2026, 2, 6, tzinfo=timezone.utc)


# -- inputs -------------------------------------------------------------------
def _readings(spark, d):
    return read_table(spark, d, "metric_readings")


def _clean(spark, d):
    return rd.clean_metric(_readings(spark, d))


def _valid(spark, d):
    """Validated readings with re-delivered copies still in, for detector
    runs that drop copies inside their own shuffle."""
    return rd.valid_metric(_readings(spark, d))


def _clean_flags(spark, d):
    return rd.clean_flags(read_table(spark, d, "flag_readings"))


def _catalog(spark, d):
    return read_table(spark, d, "series_catalog")


def _profiles(spark, d):
    return read_table(spark, d, "detector_profiles")


def _detector(config: DetectorConfig = HOURLY) -> SigmaDetector:
    """The gauge detector; it is fed ``_valid`` readings and drops copies itself."""
    return SigmaDetector(config, drop_copies=True)


#: Sampled readings that a baseline needs before its windows are trusted.
MIN_BASELINE = 10


def _scored(spark, d, config: DetectorConfig = HOURLY) -> DataFrame:
    """Scored windows of the clean readings; copies are dropped by the
    detector inside its own shuffle (see ``SigmaDetector``)."""
    return SigmaDetector(config, drop_copies=True).run(_valid(spark, d))


def _out(spark, label: str) -> str:
    return fresh_subdir(spark, label)


# -- ingest and validation ----------------------------------------------------
def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid gauge readings, each reading_id once; rejected readings are
    written to the quarantine table beside the clean table."""
    return sinks.ingest_metric(_readings(spark, data_dir), _out(spark, "metric_ingest"))


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected gauge readings with the first rule each breaks."""
    return rd.metric_quarantine(_readings(spark, data_dir))


def flag_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 0/1 indicator readings, each reading_id once; invalid flags are
    written to the quarantine table beside the clean table."""
    return sinks.ingest_flags(read_table(spark, data_dir, "flag_readings"), _out(spark, "flag_ingest"))


def raw_values_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines parsed into readings of catalog series; rejected lines are
    written to the raw_values_quarantine table beside the parsed table."""
    return sinks.ingest_raw_lines(read_table(spark, data_dir, "raw_values"), _catalog(spark, data_dir),
                                  _out(spark, "raw_values_parse"))


def raw_values_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines rejected by the parser, with the reason."""
    return raw.quarantine_lines(read_table(spark, data_dir, "raw_values"), _catalog(spark, data_dir))


# -- detector stages ------------------------------------------------------------
def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading once per sliding window containing it."""
    det = _detector()
    rows = det.assigned(det.prepare(_valid(spark, data_dir)))
    return rows.select(F.col(ID).alias("reading_id"), "series_id",
                       to_ts(F.col(E) - det.p.size).alias("window_start"), to_ts(F.col(E)).alias("window_end"))


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per series and window, and the draws they allow."""
    det = _detector()
    counts = det.counts(det.prepare(_valid(spark, data_dir)))
    return counts.select("series_id", to_ts(F.col(E) - det.p.size).alias("window_start"),
                         to_ts(F.col(E)).alias("window_end"), "n_events", "k")


def window_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings drawn into every window's sample."""
    det = _detector()
    sample = det.sample(det.prepare(_valid(spark, data_dir)))
    return sample.select("series_id", to_ts(F.col(E)).alias("window_end"),
                         F.col(ID).alias("reading_id"), "value")


def _unrounded(spark, data_dir):
    det = _detector()
    return det, det.stats(det.prepare(_valid(spark, data_dir)))


def local_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean and deviation of every window's sample."""
    det, s = _unrounded(spark, data_dir)
    return s.select("series_id", to_ts(F.col(E)).alias("window_end"), "local_n", "local_mean", "local_sd")


def sample_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier samples retained in every window's history."""
    det = _detector()
    local = det.local(det.prepare(_valid(spark, data_dir)))
    h = det.history(local)
    return h.select("series_id", to_ts(F.col(E)).alias("window_end"),
                    to_ts(F.col(SOURCE_END)).alias("source_window_end"),
                    "sample_n", "sample_mean", "sample_m2")


def baseline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded pooled baseline of every window."""
    det, s = _unrounded(spark, data_dir)
    return s.select("series_id", to_ts(F.col(E)).alias("window_end"), "global_n", "global_mean", "global_sd")


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and sample statistics per window, rounded to four places."""
    det, s = _unrounded(spark, data_dir)
    return det.rounded(s)


def sigma_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and alert decision of every window."""
    return _scored(spark, data_dir).select("series_id", "window_end", "sigma_score", "is_alert")


def sigma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting windows with their statistics and the alert message, written
    to their own table."""
    return sinks.write_alerts(_scored(spark, data_dir), _out(spark, "sigma_alerts"))


def sigma_monitor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored sliding windows of every gauge series, written to a result
    table, with the alert rows written to a second table."""
    return sinks.write_monitor(_scored(spark, data_dir), _out(spark, "sigma_monitor_series")).scored


def monitor_min_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored windows whose baseline holds at least ``MIN_BASELINE`` sampled
    readings: the warm-up that the detector itself lacks."""
    return _scored(spark, data_dir).where(F.col("global_n") >= MIN_BASELINE)


def exact_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor without sampling: every reading of a window counts."""
    return _scored(spark, data_dir, HOURLY.with_(sampling="all"))


def bernoulli_sampled_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor with independent per-reading sampling."""
    return _scored(spark, data_dir, HOURLY.with_(sampling="bernoulli"))


def sampling_mode_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled against exact window means."""
    return backtest.sampling_mode_compare(_scored(spark, data_dir),
                                          _scored(spark, data_dir, HOURLY.with_(sampling="all")))


def arrival_time_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor on arrival time instead of event time."""
    det = SigmaDetector(HOURLY, ts_col="ingest_ts", drop_copies=True)
    return det.run(_valid(spark, data_dir))


def flag_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor on indicator series, the flag as the value."""
    return SigmaDetector(HOURLY).run(rd.flags_as_metric(_clean_flags(spark, data_dir)))


def sigma_monitor_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unkeyed metric (series 101) with 10-minute windows every 5 minutes."""
    valid = _valid(spark, data_dir).where(F.col("series_id") == SINGLE_SERIES)
    return SigmaDetector(SINGLE_CONFIG, keys=(), drop_copies=True).run(valid)


def sigma_monitor_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog gauge series with its own profile's settings; scored
    windows and alert rows are written to two tables."""
    scored = profiles.monitor_by_profile(_valid(spark, data_dir), _catalog(spark, data_dir),
                                         _profiles(spark, data_dir), drop_copies=True)
    return sinks.write_monitor(scored, _out(spark, "sigma_monitor_by_profile")).scored


# -- reports ----------------------------------------------------------------------
def sigma_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring pipeline on the gauge tables: the statistics
    are computed once and written, and both text reports (a statistics line
    per window, an error line per alert) are written from that table.
    Returns every report line, tagged ``stats`` or ``alert``."""
    table = sinks.write_reports(_scored(spark, data_dir), _out(spark, "sigma_monitor")).scored
    stats = reports.stats_report(table).withColumn("report", F.lit("stats"))
    alert = reports.alert_report(table).withColumn("report", F.lit("alert"))
    return stats.unionByName(alert)


def _written_lines(spark: SparkSession, data_dir: str, report, label: str) -> DataFrame:
    """Score once, write the scored table, and take the lines from it."""
    folder = _out(spark, label)
    table = sinks.write_table(_scored(spark, data_dir), f"{folder}/scored")
    return sinks.write_lines(report(table), f"{folder}/lines")


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled line of the four rounded statistics per window, written
    to a text folder."""
    return _written_lines(spark, data_dir, reports.stats_report, "stats_report")


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fixed error line per alerting window, written to a text folder."""
    return _written_lines(spark, data_dir, reports.alert_report, "alert_report")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alerting windows per series, one row each, with
    the first and last window and the peak score."""
    return episodes.alert_episodes(_scored(spark, data_dir), HOURLY.slide_us)


def alerts_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerting windows per environment and service."""
    return backtest.alerts_by_service(_scored(spark, data_dir), _catalog(spark, data_dir))


# -- backtests and tuning ---------------------------------------------------------
def inject_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every planned level shift applied to its series' clean readings."""
    return _inject(_clean(spark, data_dir), read_table(spark, data_dir, "shift_plans"))


def shift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and how fast the detector alerts on each planned shift."""
    return backtest.shift_backtest(_valid(spark, data_dir), read_table(spark, data_dir, "shift_plans"),
                                   HOURLY, drop_copies=True)


def profile_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each valid detector profile tells planned shifts from false
    alerts on each series, and which one does best."""
    return backtest.profile_tuning(_valid(spark, data_dir), read_table(spark, data_dir, "shift_plans"),
                                   _profiles(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts a live detector misses or raises wrongly, per series and for each
    lateness that a valid detector profile allows."""
    waits = [r.lateness_s for r in cat.valid_profiles(_profiles(spark, data_dir)).select("lateness_s").distinct().collect()]
    return backtest.lateness_tradeoff(_clean(spark, data_dir), HOURLY, sorted(waits))


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest detection rate and delay per shift factor."""
    return backtest.detection_summary(shift_backtest(spark, data_dir), _clean(spark, data_dir))


def false_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rate per series on unmodified data."""
    return backtest.false_alert_rate(_scored(spark, data_dir), _catalog(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per series at several thresholds."""
    return backtest.threshold_sweep(_scored(spark, data_dir))


def window_mean_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means estimated from a 10% random sample."""
    return estimate.window_mean_estimate(_clean(spark, data_dir), HOURLY)


# -- incidents ------------------------------------------------------------------
def incident_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each deployed detector profile caught of the logged incidents, how
    fast, and how many of its alerts no incident explains."""
    logged = read_table(spark, data_dir, "incidents")
    return incidents.incident_scorecard(sigma_monitor_by_profile(spark, data_dir), _catalog(spark, data_dir), _profiles(spark, data_dir), logged)


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts after the split, each with the learned probability that an
    incident is behind it; the model is saved and read back."""
    logged, folder = read_table(spark, data_dir, "incidents"), _out(spark, "alert_triage")
    alerts = sinks.write_table(incidents.alert_features(exact_window_stats(spark, data_dir)), f"{folder}/alerts")
    learned = incidents.learn_triage(alerts, logged, TRIAGE_SPLIT, f"{folder}/model")
    later = incidents.label_alerts(alerts.where(F.col("window_end") > F.lit(TRIAGE_SPLIT)), logged)
    ranked = incidents.rank_alerts(later, f"{folder}/model") if learned else later.withColumn("probability", F.lit(None).cast("double"))
    return ranked.select("series_id", "window_end", "is_incident", "probability")


def collector_changeover_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact monitor across the change from the old text collector to the
    gauges; parsed lines without an event time go to a quarantine table."""
    lines = raw.parse_lines(read_table(spark, data_dir, "raw_values"), _catalog(spark, data_dir))
    timed = sinks.write_table(lines.join(read_table(spark, data_dir, "line_times"), "line_id", "left"), f"{_out(spark, 'changeover')}/lines")
    sinks.write_table(timed.where("ts IS NULL").drop("ts"), _out(spark, "changeover-quarantine"))
    return changeover.changeover_monitor(_clean(spark, data_dir), timed.where("ts IS NOT NULL"), HOURLY)


# -- partial recomputation --------------------------------------------------------
def backfill_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results for windows ending on 2026-02-05 (UTC), from only the readings
    they need, replacing that day of a result table partitioned by day."""
    path = _out(spark, "backfill_monitor")
    incremental.backfill_table(spark, _readings(spark, data_dir), HOURLY, BACKFILL_START, BACKFILL_END, path)
    table = spark.read.parquet(path)
    return table.where((F.col("window_end") >= F.lit(BACKFILL_START))
                       & (F.col("window_end") < F.lit(BACKFILL_END))).drop("window_date")


def incremental_monitor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result table after merging every arrival-hour batch of readings."""
    monitor = incremental.incremental_merge(spark, _readings(spark, data_dir), fresh_subdir(spark, "incremental_monitor"), HOURLY)
    return monitor.results()


def latest_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value per series and event time after merging arrival days."""
    tables = incremental.upsert_latest_readings(spark, _readings(spark, data_dir), fresh_subdir(spark, "latest_readings"))
    return tables.read("latest")


def compact_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arrival days into the table of current readings, compact it, and
    report per day what the compacted table keeps."""
    merged = incremental.upsert_latest_readings(spark, _readings(spark, data_dir), fresh_subdir(spark, "latest_readings"))
    compact = merged.compact_to(fresh_subdir(spark, "latest_readings_compact"))
    return quality.compaction_summary(_clean(spark, data_dir), compact.read("latest"))


# -- data quality -------------------------------------------------------------------
def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_readings(_clean(spark, data_dir), _catalog(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(_readings(spark, data_dir))


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.corrected_readings(_clean(spark, data_dir))


def series_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.series_activity(_clean(spark, data_dir))


def ingest_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_delay_summary(rd.clean_metric(_readings(spark, data_dir), extra=["agent"]))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_delay_quantiles(_clean(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_clean(spark, data_dir), lateness_s=300)


def bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings an event-time stream with 5 minutes of allowed lateness
    still counts (those not in late_arrivals), with the watermark each met."""
    return quality.within_lateness(_clean(spark, data_dir), lateness_s=300)


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings stamped with the time the job processed them."""
    return _clean(spark, data_dir).select("reading_id", "series_id",
                                          F.current_timestamp().alias("arrival_ts"))


def silent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = read_table(spark, data_dir, "flag_readings")
    return quality.silent_series(_catalog(spark, data_dir), _readings(spark, data_dir),
                                 _clean(spark, data_dir), flags, rd.clean_flags(flags))


def level_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the reading at which its largest lasting level change began."""
    return changes.level_change_points(incremental.latest_readings(_clean(spark, data_dir)))


def series_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The present state of every catalog gauge under its own detector profile."""
    return status.series_status(_valid(spark, data_dir), _catalog(spark, data_dir), _profiles(spark, data_dir))


def reading_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a gauge series stopped reporting for one or more whole
    windows, which the detector passes over because empty windows have no result."""
    return quality.reading_outages(_clean(spark, data_dir), HOURLY.size_us, HOURLY.slide_us)


# -- catalog and profiles -------------------------------------------------------------
def catalog_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.name_parts(_catalog(spark, data_dir))


def series_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.tag_rows(_catalog(spark, data_dir))


def profile_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.profile_validation(_profiles(spark, data_dir))


def series_profile_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.profile_assignment(_catalog(spark, data_dir), _profiles(spark, data_dir))


# -- synthetic metrics and the demo ----------------------------------------
def _reference(spark, data_dir) -> DetectorConfig:
    return cat.profile_config(_profiles(spark, data_dir), REFERENCE_PROFILE_ID)


def uniform_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten million uniform integers 1..10, 100 ms apart, seeded by the
    detector profile named `reference`."""
    return synthetic.uniform_metric(spark, DEMO_ROWS, seed=_reference(spark, data_dir).seed)


def bernoulli_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten million 0/1 values with probability 0.5, 100 ms apart."""
    return synthetic.bernoulli_series(spark, DEMO_ROWS, seed=_reference(spark, data_dir).seed)


def shifted_uniform_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo input: uniform 1..10 that jumps tenfold after 30 s."""
    return synthetic.shifted_uniform_metric(spark, DEMO_ROWS, seed=_reference(spark, data_dir).seed)


def sigma_monitor_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo: the shifted uniform metric under the detector
    profile named `reference`."""
    config = _reference(spark, data_dir)
    metric = synthetic.shifted_uniform_metric(spark, DEMO_ROWS, seed=config.seed)
    scored = SigmaDetector(config, keys=(), id_col="event_id").run(metric)
    return sinks.write_reports(scored, _out(spark, "sigma_monitor_demo"), keys=()).scored


def bernoulli_rate_demo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated 0/1 series under the detector profile named `reference`."""
    config = _reference(spark, data_dir)
    metric = synthetic.bernoulli_series(spark, DEMO_ROWS, seed=config.seed)
    return SigmaDetector(config, keys=(), id_col="event_id").run(metric)
