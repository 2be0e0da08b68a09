"""Jobs against their reference SQL on DuckDB, on sf0.01 and on the odd tables."""

import os

import pytest

from compare import diff, duckdb_result
from sigmawatch import jobs
from sigmawatch.reference_sql import oracle_queries

CORE = ["metric_ingest", "reading_quarantine", "flag_ingest", "raw_values_parse",
        "raw_values_quarantine", "sliding_windows", "window_counts", "window_sample", "local_stats",
        "sample_history", "baseline_stats", "window_stats", "sigma_score", "sigma_alerts",
        "sigma_monitor_series", "exact_window_stats", "bernoulli_sampled_monitor",
        "sampling_mode_compare", "arrival_time_monitor", "flag_rate_monitor", "sigma_monitor_single",
        "sigma_monitor_by_profile", "stats_report", "alert_report", "alerts_by_service", "alert_episodes",
        "inject_level_shift", "shift_backtest", "detection_summary", "false_alert_rate",
        "threshold_sweep", "backfill_monitor", "latest_readings_upsert", "orphan_readings",
        "duplicate_deliveries", "corrected_readings", "series_activity", "ingest_delay_summary",
        "late_arrivals", "bounded_lateness", "sigma_monitor", "silent_series", "catalog_name_parts",
        "series_tags", "profile_validation",
        "series_profile_assignment", "reading_outages", "monitor_min_baseline",
        "compact_latest_readings", "level_change_points", "series_status_board", "lateness_tradeoff",
        "incident_scorecard", "collector_changeover_monitor"]
ODD = ["metric_ingest", "reading_quarantine", "flag_ingest", "raw_values_parse",
       "raw_values_quarantine", "sigma_monitor_series", "exact_window_stats",
       "sigma_monitor_by_profile", "shift_backtest", "alert_episodes", "corrected_readings",
       "duplicate_deliveries",
       "ingest_delay_summary", "late_arrivals", "bounded_lateness", "silent_series", "series_tags",
       "series_profile_assignment", "latest_readings_upsert", "reading_outages",
       "compact_latest_readings", "level_change_points", "series_status_board", "lateness_tradeoff",
        "incident_scorecard", "collector_changeover_monitor"]


def check(spark, name, data_dir):
    df = getattr(jobs, name)(spark, data_dir)
    cols, want = duckdb_result(oracle_queries()[name], data_dir)
    got = [tuple(r) for r in df.select(*cols).collect()]
    only_spark, only_sql = diff(got, want, digits=8)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])


@pytest.mark.parametrize("name", CORE)
def test_sf001(spark, data_root, name):
    check(spark, name, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, data_root, name):
    check(spark, name, os.path.join(data_root, "odd"))
