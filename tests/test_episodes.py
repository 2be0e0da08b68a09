"""Alert episodes against a plain-Python grouping of built scored windows."""

from datetime import datetime, timedelta, timezone

from sigmawatch.operators.episodes import alert_episodes

T0 = datetime(2026, 2, 2, tzinfo=timezone.utc)
HOUR_US = 3_600_000_000


def t(i):
    return int((T0 + timedelta(hours=i)).timestamp())


def test_runs_of_consecutive_alerts(spark):
    inf = float("inf")
    # (series, window index, score, is_alert): series 1 has runs 1-3 and 5,
    # with a tie for the peak in the first run; series 2 alerts once with an
    # infinite score; series 3 never alerts; series 4 has NULL scores.
    marks = [(1, 0, 0.5, False), (1, 1, 3.5, True), (1, 2, 7.0, True), (1, 3, 7.0, True),
             (1, 4, 1.0, False), (1, 5, 4.0, True), (2, 7, inf, True), (2, 8, None, False),
             (3, 1, 0.1, False), (4, 2, None, False)]
    rows = [(s, T0 + timedelta(hours=i - 2), T0 + timedelta(hours=i), score, alert)
            for s, i, score, alert in marks]
    scored = spark.createDataFrame(
        rows, "series_id long, window_start timestamp, window_end timestamp, sigma_score double, "
              "is_alert boolean")
    got = sorted((r.series_id, int(r.first_window_end.timestamp()), int(r.last_window_end.timestamp()),
                  r.windows, r.peak_score, int(r.peak_window_end.timestamp()))
                 for r in alert_episodes(scored, HOUR_US).collect())
    assert got == sorted([(1, t(1), t(3), 3, 7.0, t(2)), (1, t(5), t(5), 1, 4.0, t(5)),
                          (2, t(7), t(7), 1, inf, t(7))])
