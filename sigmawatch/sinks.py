"""Batch writers: result tables, quarantines and text reports.

Each writer materialises the expensive frame once and derives its other
outputs from what was written, so a job's statistics are computed a single
time however many sinks it feeds (the alert table and the alert lines are
filters of the written scored table).  Reading the written table back also
cuts the lineage: a lost executor re-reads Parquet files rather than
re-running the detector.

All paths are folders the caller chooses, normally below the shared folder
(``sigmawatch.session.fresh_subdir``).  Every write uses mode ``overwrite``
of its own folder, so re-running a job with the same folder leaves the same
files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sigmawatch.operators import reports
from sigmawatch.plans.monitor import alerts
from sigmawatch.sources import raw_values as raw
from sigmawatch.sources import readings as rd


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class MonitorOutput:
    scored: DataFrame
    alerts: DataFrame


def write_monitor(scored: DataFrame, out_dir: str) -> MonitorOutput:
    """Scored windows to ``out_dir/scored`` and their alert rows (with the
    message) to ``out_dir/alerts``; the alerts are read from the first table."""
    table = write_table(scored, f"{out_dir}/scored")
    alert_rows = write_table(alerts(table), f"{out_dir}/alerts")
    return MonitorOutput(table, alert_rows)


def write_alerts(scored: DataFrame, out_dir: str) -> DataFrame:
    """Only the alert rows, to their own table ``out_dir/alerts``."""
    return write_table(alerts(scored), f"{out_dir}/alerts")


def write_reports(scored: DataFrame, out_dir: str, keys=("series_id",)) -> MonitorOutput:
    """Scored windows to ``out_dir/scored``, then one statistics line per
    window to the text folder ``out_dir/stats`` and one error line per alert
    to ``out_dir/alerts``."""
    table = write_table(scored, f"{out_dir}/scored")
    reports.write_lines(reports.stats_report(table, keys), f"{out_dir}/stats")
    reports.write_lines(reports.alert_report(table, keys), f"{out_dir}/alerts")
    return MonitorOutput(table, alerts(table))


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Report lines to a text folder; returns ``lines`` unchanged."""
    reports.write_lines(lines, path)
    return lines


def ingest_metric(readings: DataFrame, out_dir: str) -> DataFrame:
    """Rejected gauge readings to ``out_dir/quarantine``, clean readings to
    ``out_dir/clean``; returns the clean table."""
    write_table(rd.metric_quarantine(readings), f"{out_dir}/quarantine")
    return write_table(rd.clean_metric(readings), f"{out_dir}/clean")


def ingest_flags(flags: DataFrame, out_dir: str) -> DataFrame:
    """Invalid indicator readings to ``out_dir/quarantine``, valid ones to
    ``out_dir/clean``; returns the clean table."""
    write_table(rd.flag_quarantine(flags), f"{out_dir}/quarantine")
    return write_table(rd.clean_flags(flags), f"{out_dir}/clean")


def ingest_raw_lines(lines: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Parsed readings to ``out_dir/parsed`` and rejected lines to
    ``out_dir/raw_values_quarantine``; returns the parsed table.  Both are
    filters of one matched frame (a scan and a join against the small
    catalog), so recomputing it for the second write costs less than
    staging it."""
    parsed, rejected = raw.split_lines(lines, catalog)
    write_table(rejected, f"{out_dir}/raw_values_quarantine")
    return write_table(parsed, f"{out_dir}/parsed")
