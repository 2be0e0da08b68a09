"""Reference SQL of the named jobs, for checking them on DuckDB.

Each constant is one DuckDB query over the monitoring tables registered as
views under their own names (``metric_readings``, ``series_catalog``, ...).
The queries state each result directly -- rank every window's rows with
``row_number``, join the drawn positions, pool the raw sample values of the
retained earlier windows -- without the tick ranking, moment merging or
partial recomputation the Spark jobs use, so agreement checks the design.
Jobs whose output depends on a clock or on random numbers have no entry.
"""

from __future__ import annotations

# Hash H of parts joined by ':' (first 15 hex digits of the MD5, as BIGINT).
_H = "CAST('0x' || substr(md5({parts}), 1, 15) AS BIGINT)"

# Half-away-from-zero rounding to four places, after rounding to nine places.
_R = "CAST(round(CAST({x} AS DECIMAL(38, 9)), 4) AS DOUBLE)"


def _h(*parts: str) -> str:
    return _H.format(parts=" || ':' || ".join(f"CAST({p} AS VARCHAR)" for p in parts))


def _r(x: str) -> str:
    return _R.format(x=x)


def _ts(us: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(CAST({us} AS BIGINT)))"


CLEAN_READINGS_CTE = """clean AS (
  SELECT DISTINCT ON (reading_id) reading_id, series_id, ts, value, ingest_ts, agent
  FROM metric_readings
  WHERE ts IS NOT NULL AND value IS NOT NULL AND isfinite(value))"""

CLEAN_FLAGS_CTE = """clean_flags AS (
  SELECT DISTINCT ON (reading_id) reading_id, series_id, ts, flag, ingest_ts
  FROM flag_readings WHERE flag IN (0, 1))"""

HOURLY = dict(size="7200000000", slide="3600000000", ttl="21600000000", ratio="0.1",
              seed="42", thr="3.0")


def _source(select_from: str, k: str = "series_id", hk: str | None = None, id_: str = "reading_id",
            t: str = "epoch_us(ts)", mode: str = "'draws'", pid: str = "CAST(NULL AS BIGINT)",
            **params) -> str:
    p = dict(HOURLY)
    p.update(params)
    return f"""src AS (
  SELECT {k} AS k, {hk or k} AS hk, {id_} AS id, {t} AS t, CAST(value AS DOUBLE) AS value,
         CAST({p['size']} AS BIGINT) AS size, CAST({p['slide']} AS BIGINT) AS slide,
         CAST({p['ttl']} AS BIGINT) AS ttl, CAST({p['ratio']} AS DOUBLE) AS ratio,
         CAST({p['seed']} AS BIGINT) AS seed, CAST({p['thr']} AS DOUBLE) AS thr,
         {mode} AS mode, {pid} AS pid
  {select_from})"""


# The detector over ``src``: windows, ranks, draws, samples, local and
# baseline statistics, rounding and scores.
MONITOR_CTES = f"""w AS (
  SELECT *, (t // slide - i) * slide + size AS e
  FROM (SELECT *, unnest(range(0, CAST(ceil(size / slide) AS BIGINT))) AS i FROM src)
  WHERE (t // slide - i) * slide + size > t),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k, e ORDER BY t, id) - 1 AS rn FROM w),
wc AS (
  SELECT k, e, any_value(hk) AS hk, count(*) AS n, any_value(size) AS size, any_value(slide) AS slide,
         any_value(ttl) AS ttl, any_value(ratio) AS ratio, any_value(seed) AS seed,
         any_value(thr) AS thr, any_value(mode) AS mode, any_value(pid) AS pid
  FROM w GROUP BY k, e),
draws AS (
  SELECT DISTINCT k, e, {_h('seed', 'hk', 'e', 'j')} % n AS pos
  FROM (SELECT k, e, hk, n, seed, unnest(range(0, CAST(floor(ratio * n) AS BIGINT))) AS j
        FROM wc WHERE mode = 'draws')),
sample AS (
  SELECT r.k, r.e, r.id, r.value, r.slide, r.ttl
  FROM ranked r JOIN draws d ON r.k = d.k AND r.e = d.e AND r.rn = d.pos
  WHERE r.mode = 'draws'
  UNION ALL
  SELECT k, e, id, value, slide, ttl FROM w WHERE mode = 'all'
  UNION ALL
  SELECT k, e, id, value, slide, ttl FROM w
  WHERE mode = 'bernoulli' AND {_h('seed', 'hk', 'e', 'id')} % 1000000 < ratio * 1000000),
hist AS (
  SELECT k, e + i * slide AS te, value
  FROM (SELECT *, unnest(range(1, CAST(ceil(ttl / slide) AS BIGINT))) AS i FROM sample)),
loc AS (
  SELECT wc.k, wc.e, count(s.value) AS ln, avg(s.value) AS lm,
         CASE WHEN count(s.value) = 1 THEN 0.0 ELSE stddev_samp(s.value) END AS lsd
  FROM wc LEFT JOIN sample s ON s.k = wc.k AND s.e = wc.e GROUP BY wc.k, wc.e),
base AS (
  SELECT wc.k, wc.e, count(h.value) AS gn, avg(h.value) AS gm,
         CASE WHEN count(h.value) = 1 THEN 0.0 ELSE stddev_samp(h.value) END AS gsd
  FROM wc LEFT JOIN hist h ON h.k = wc.k AND h.te = wc.e GROUP BY wc.k, wc.e),
st AS (
  SELECT wc.k, wc.hk, wc.e, wc.size, wc.thr, wc.pid, wc.n, base.gn, base.gm AS gm_raw,
         base.gsd AS gsd_raw, loc.ln, loc.lm AS lm_raw, loc.lsd AS lsd_raw,
         {_r('base.gm')} AS gm, {_r('base.gsd')} AS gsd, {_r('loc.lm')} AS lm, {_r('loc.lsd')} AS lsd
  FROM wc JOIN loc ON loc.k = wc.k AND loc.e = wc.e JOIN base ON base.k = wc.k AND base.e = wc.e),
sc AS (
  SELECT *, CASE WHEN gm IS NULL OR gsd IS NULL OR lm IS NULL THEN NULL
                 WHEN gsd > 0 THEN abs(gm - lm) / gsd
                 WHEN gm <> lm THEN CAST('Infinity' AS DOUBLE) ELSE NULL END AS score
  FROM st)"""

_SCORED_COLS = f"""{_ts('e - size')} AS window_start, {_ts('e')} AS window_end, n AS n_events,
  gn AS global_n, gm AS global_mean, gsd AS global_sd, ln AS local_n, lm AS local_mean,
  lsd AS local_sd, score AS sigma_score, COALESCE(score > thr, false) AS is_alert"""


def _monitor(src: str, extra_ctes: str = "") -> str:
    lead = f"WITH {extra_ctes},\n" if extra_ctes else "WITH "
    return f"{lead}{src},\n{MONITOR_CTES}\n"


def _series_monitor(src: str, extra_ctes: str = CLEAN_READINGS_CTE, where: str = "") -> str:
    return _monitor(src, extra_ctes) + f"SELECT k AS series_id, {_SCORED_COLS} FROM sc {where}"


_CLEAN_SRC = _source("FROM clean")

METRIC_INGEST_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT reading_id, series_id, ts, value, ingest_ts FROM clean"""

READING_QUARANTINE_SQL = """SELECT DISTINCT ON (reading_id) reading_id, series_id, ts, ingest_ts,
  CASE WHEN ts IS NULL THEN 'null_ts' WHEN value IS NULL THEN 'null_value'
       ELSE 'non_finite_value' END AS reason
FROM metric_readings WHERE ts IS NULL OR value IS NULL OR NOT isfinite(value)"""

FLAG_INGEST_SQL = f"""WITH {CLEAN_FLAGS_CTE}
SELECT reading_id, series_id, ts, flag FROM clean_flags"""

_RAW_LINES_CTE = r"""lines AS (
  SELECT l.line_id, l.batch_no, l.series_name, l.payload, c.series_id,
         CASE WHEN regexp_full_match(regexp_replace(l.payload, '^[ \t]+|[ \t]+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(l.payload, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS v
  FROM raw_values l LEFT JOIN series_catalog c
    ON c.series_name = translate(regexp_replace(l.series_name, '^[ \t]+|[ \t]+$', '', 'g'),
                                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""

RAW_VALUES_PARSE_SQL = f"""WITH {_RAW_LINES_CTE}
SELECT line_id, batch_no, series_id, v AS value FROM lines
WHERE series_id IS NOT NULL AND v IS NOT NULL"""

RAW_VALUES_QUARANTINE_SQL = f"""WITH {_RAW_LINES_CTE}
SELECT line_id, series_name, payload,
       CASE WHEN series_id IS NULL THEN 'unknown_series' ELSE 'bad_payload' END AS reason
FROM lines WHERE series_id IS NULL OR v IS NULL"""

SLIDING_WINDOWS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT id AS reading_id, k AS series_id, {_ts('e - size')} AS window_start, {_ts('e')} AS window_end FROM w"""

WINDOW_COUNTS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e - size')} AS window_start, {_ts('e')} AS window_end, n AS n_events,
       CAST(floor(ratio * n) AS BIGINT) AS k FROM wc"""

WINDOW_SAMPLE_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end, id AS reading_id, value FROM sample"""

LOCAL_STATS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end, ln AS local_n, lm_raw AS local_mean, lsd_raw AS local_sd FROM st"""

SAMPLE_HISTORY_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f""",
moments AS (SELECT k, e, count(*) AS n, avg(value) AS mean, var_pop(value) * count(*) AS m2
            FROM sample GROUP BY k, e)
SELECT wc.k AS series_id, {_ts('wc.e')} AS window_end, {_ts('m.e')} AS source_window_end,
       m.n AS sample_n, m.mean AS sample_mean, m.m2 AS sample_m2
FROM wc JOIN moments m ON m.k = wc.k AND wc.e - m.e > 0 AND wc.e - m.e < wc.ttl"""

BASELINE_STATS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end, gn AS global_n, gm_raw AS global_mean, gsd_raw AS global_sd FROM st"""

WINDOW_STATS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e - size')} AS window_start, {_ts('e')} AS window_end, n AS n_events,
       gn AS global_n, gm AS global_mean, gsd AS global_sd, ln AS local_n, lm AS local_mean,
       lsd AS local_sd FROM st"""

SIGMA_SCORE_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end, score AS sigma_score,
       COALESCE(score > thr, false) AS is_alert FROM sc"""

SIGMA_ALERTS_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e - size')} AS window_start, {_ts('e')} AS window_end, gn AS global_n,
       gm AS global_mean, gsd AS global_sd, ln AS local_n, lm AS local_mean, lsd AS local_sd,
       score AS sigma_score, 'Error - unexpected fluctuations.' AS message
FROM sc WHERE COALESCE(score > thr, false)"""

SCORED_WINDOWS_SQL = _series_monitor(_CLEAN_SRC)

MIN_BASELINE_SQL = f"SELECT * FROM ({SCORED_WINDOWS_SQL}) WHERE global_n >= 10"

EXACT_WINDOW_STATS_SQL = _series_monitor(_source("FROM clean", mode="'all'"))

BERNOULLI_MONITOR_SQL = _series_monitor(_source("FROM clean", mode="'bernoulli'"))

BACKFILL_SQL = _series_monitor(
    _CLEAN_SRC, where="WHERE e >= epoch_us(TIMESTAMPTZ '2026-02-05 00:00:00+00') "
                      "AND e < epoch_us(TIMESTAMPTZ '2026-02-06 00:00:00+00')")

ARRIVAL_TIME_MONITOR_SQL = _series_monitor(_source("FROM clean", t="epoch_us(ingest_ts)"))

FLAG_RATE_MONITOR_SQL = _series_monitor(
    _source("FROM (SELECT reading_id, series_id, ts, CAST(flag AS DOUBLE) AS value FROM clean_flags)"),
    CLEAN_FLAGS_CTE)

SINGLE_SERIES_MONITOR_SQL = _monitor(
    _source("FROM clean WHERE series_id = 101", k="''", size="600000000", slide="300000000",
            ttl="1800000000"), CLEAN_READINGS_CTE) + f"SELECT {_SCORED_COLS} FROM sc"

_PROFILE_CTES = CLEAN_READINGS_CTE + """,
settings AS (
  SELECT c.series_id, p.profile_id, p.size_s, p.slide_s, p.ttl_s, p.sample_ratio, p.threshold,
         p.sampling, p.hash_seed
  FROM series_catalog c JOIN detector_profiles p ON p.profile_id = c.profile_id
  WHERE c.kind = 'gauge' AND p.slide_s > 0 AND p.slide_s <= p.size_s AND p.ttl_s > p.slide_s
    AND p.sample_ratio >= 0 AND p.sample_ratio <= 1 AND p.sampling IN ('draws', 'bernoulli', 'all'))"""

PROFILE_MONITOR_SQL = _monitor(
    _source("FROM clean JOIN settings USING (series_id)", mode="sampling", pid="profile_id",
            size="size_s * 1000000", slide="slide_s * 1000000", ttl="ttl_s * 1000000",
            ratio="sample_ratio", seed="hash_seed", thr="threshold"),
    _PROFILE_CTES) + f"SELECT k AS series_id, pid AS profile_id, {_SCORED_COLS} FROM sc"


def _java_text(x: str) -> str:
    """A rounded double as Java prints it; NULL as NaN."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    digits = f"rtrim(ltrim(replace({s}, '.', ''), '0'), '0')"
    mant = f"(CASE WHEN length({digits}) = 1 THEN {digits} || '.0' ELSE substr({digits}, 1, 1) || '.' || substr({digits}, 2) END)"
    frac = f"split_part({s}, '.', 2)"
    exp_big = f"(length(split_part({s}, '.', 1)) - 1)"
    exp_small = f"(-(length({frac}) - length(ltrim({frac}, '0')) + 1))"
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    return (f"(CASE WHEN {x} IS NULL THEN 'NaN' WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
            f"WHEN abs({x}) >= 10000000 THEN {sign} || {mant} || 'E' || CAST({exp_big} AS VARCHAR) "
            f"WHEN abs({x}) < 0.001 THEN {sign} || {mant} || 'E' || CAST({exp_small} AS VARCHAR) "
            f"ELSE CAST({x} AS VARCHAR) END)")


STATS_REPORT_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end,
       '(global_mean, global_sd, local_mean, local_sd) : (' || {_java_text('gm')} || ',' ||
       {_java_text('gsd')} || ',' || {_java_text('lm')} || ',' || {_java_text('lsd')} || ')' AS line
FROM sc"""

ALERT_REPORT_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f"""
SELECT k AS series_id, {_ts('e')} AS window_end, '(ERROR) : (Error - unexpected fluctuations.)' AS line
FROM sc WHERE COALESCE(score > thr, false)"""

SIGMA_MONITOR_SQL = f"""SELECT series_id, window_end, line, 'stats' AS report FROM ({STATS_REPORT_SQL})
UNION ALL
SELECT series_id, window_end, line, 'alert' AS report FROM ({ALERT_REPORT_SQL})"""

ALERT_EPISODES_SQL = f"""WITH s AS ({SCORED_WINDOWS_SQL}),
a AS (SELECT *, epoch_us(window_end) // 3600000000
                - row_number() OVER (PARTITION BY series_id ORDER BY window_end) AS run
      FROM s WHERE is_alert)
SELECT series_id, min(window_start) AS first_window_start, min(window_end) AS first_window_end,
       max(window_end) AS last_window_end, count(*) AS windows, max(sigma_score) AS peak_score,
       arg_min(window_end, (-sigma_score, window_end)) AS peak_window_end
FROM a GROUP BY series_id, run"""

_SCORED_CTE = f"""scored AS (
  SELECT k AS series_id, e, {_ts('e')} AS window_end, score AS sigma_score,
         COALESCE(score > thr, false) AS is_alert FROM sc)"""

ALERTS_BY_SERVICE_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f""",
{_SCORED_CTE}
SELECT split_part(c.series_name, '/', 1) AS env, split_part(c.series_name, '/', 2) AS service,
       count(*) AS alerts, count(DISTINCT s.series_id) AS series,
       min(s.window_end) AS first_alert, max(s.window_end) AS last_alert
FROM scored s LEFT JOIN series_catalog c USING (series_id)
WHERE s.is_alert GROUP BY 1, 2"""

FALSE_ALERT_RATE_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f""",
{_SCORED_CTE}
SELECT s.series_id, any_value(c.series_name) AS series_name, count(*) AS windows,
       count(s.sigma_score) AS scored, count(*) FILTER (WHERE s.is_alert) AS alerts,
       count(*) FILTER (WHERE s.is_alert) / count(*) AS alert_rate
FROM scored s LEFT JOIN series_catalog c USING (series_id) GROUP BY s.series_id"""

THRESHOLD_SWEEP_SQL = _monitor(_CLEAN_SRC, CLEAN_READINGS_CTE) + f""",
{_SCORED_CTE},
thresholds AS (SELECT unnest([2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0]) AS threshold)
SELECT s.series_id, t.threshold, count(*) FILTER (WHERE s.sigma_score > t.threshold) AS alerts
FROM scored s CROSS JOIN thresholds t GROUP BY s.series_id, t.threshold"""

SAMPLING_MODE_COMPARE_SQL = f"""WITH {CLEAN_READINGS_CTE},
drawn AS ({SCORED_WINDOWS_SQL.replace('WITH ' + CLEAN_READINGS_CTE + ',', 'WITH')}),
exact AS ({EXACT_WINDOW_STATS_SQL.replace('WITH ' + CLEAN_READINGS_CTE + ',', 'WITH')})
SELECT d.series_id, d.window_end, d.local_mean AS draws_mean, x.local_mean AS exact_mean,
       abs(d.local_mean - x.local_mean) AS abs_diff, d.is_alert AS draws_alert, x.is_alert AS exact_alert
FROM drawn d LEFT JOIN exact x USING (series_id, window_end)"""

INJECT_LEVEL_SHIFT_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT p.plan_id, c.reading_id, c.series_id, c.ts,
       CASE WHEN c.ts >= p.onset THEN c.value * p.factor ELSE c.value END AS value
FROM clean c JOIN shift_plans p USING (series_id)"""

_BACKTEST_CTES = CLEAN_READINGS_CTE + """,
shifted AS (
  SELECT p.plan_id, c.reading_id, c.series_id, c.ts,
         CASE WHEN c.ts >= p.onset THEN c.value * p.factor ELSE c.value END AS value
  FROM clean c JOIN shift_plans p USING (series_id))"""

SHIFT_BACKTEST_SQL = _monitor(
    _source("FROM shifted", k="plan_id", hk="series_id"), _BACKTEST_CTES) + f""",
per_plan AS (
  SELECT sc.k AS plan_id, count(*) AS n_windows,
         count(*) FILTER (WHERE COALESCE(score > thr, false) AND e <= epoch_us(p.onset)) AS alerts_before,
         min(e) FILTER (WHERE COALESCE(score > thr, false) AND e > epoch_us(p.onset)) AS first_e
  FROM sc JOIN shift_plans p ON p.plan_id = sc.k GROUP BY sc.k)
SELECT p.plan_id, p.series_id, p.onset, p.factor, COALESCE(pp.n_windows, 0) AS n_windows,
       COALESCE(pp.alerts_before, 0) AS alerts_before,
       {_ts('pp.first_e')} AS first_alert_end,
       (pp.first_e - epoch_us(p.onset)) / 1000000.0 AS delay_s,
       pp.first_e IS NOT NULL AS detected
FROM shift_plans p LEFT JOIN per_plan pp USING (plan_id)"""

DETECTION_SUMMARY_SQL = f"""WITH {CLEAN_READINGS_CTE},
bt AS ({SHIFT_BACKTEST_SQL.replace('WITH ' + CLEAN_READINGS_CTE + ',', 'WITH')}),
span AS (SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY series_id)
SELECT bt.factor, count(*) AS plans, count(*) FILTER (WHERE detected) AS detected,
       count(*) FILTER (WHERE detected) / count(*) AS detection_rate,
       avg(delay_s) FILTER (WHERE detected) AS mean_delay_s, max(delay_s) FILTER (WHERE detected) AS max_delay_s
FROM bt JOIN span USING (series_id)
WHERE span.first_ts < bt.onset AND bt.onset <= span.last_ts
GROUP BY bt.factor"""

SHIFT_BACKTEST_STREAM_SQL = _series_monitor(_source(
    "FROM (SELECT reading_id, series_id, ts, CASE WHEN ts >= TIMESTAMPTZ '2026-02-05 00:00:00+00' "
    "THEN value * 10 ELSE value END AS value FROM clean WHERE series_id = 101)"))

ORPHAN_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT series_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean WHERE series_id NOT IN (SELECT series_id FROM series_catalog) GROUP BY series_id"""

DUPLICATE_DELIVERIES_SQL = """SELECT reading_id, min(series_id) AS series_id, count(*) AS copies
FROM metric_readings GROUP BY reading_id HAVING count(*) > 1"""

CORRECTED_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE},
v AS (SELECT *, count(*) OVER (PARTITION BY series_id, ts) AS versions,
             row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_ts, reading_id DESC) AS first_rank,
             row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_ts DESC, reading_id DESC) AS last_rank
      FROM clean)
SELECT series_id, ts, any_value(versions) AS versions,
       max(value) FILTER (WHERE first_rank = 1) AS first_value,
       max(value) FILTER (WHERE last_rank = 1) AS final_value
FROM v WHERE versions >= 2 GROUP BY series_id, ts"""

SERIES_ACTIVITY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT series_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(value) END AS sd_value
FROM clean GROUP BY 1, 2"""

INGEST_DELAY_SUMMARY_SQL = f"""WITH {CLEAN_READINGS_CTE},
d AS (SELECT agent, (epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0 AS delay FROM clean),
r AS (SELECT agent, delay, row_number() OVER (PARTITION BY agent ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY agent) AS n FROM d)
SELECT agent, any_value(n) AS readings,
       max(delay) FILTER (WHERE rn = greatest(1, CAST(ceil(0.5 * n) AS BIGINT))) AS p50_s,
       max(delay) FILTER (WHERE rn = greatest(1, CAST(ceil(0.99 * n) AS BIGINT))) AS p99_s,
       max(delay) AS max_s, avg(CASE WHEN delay > 300 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r GROUP BY agent"""

LATE_ARRIVALS_SQL = f"""WITH {CLEAN_READINGS_CTE},
m AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY epoch_us(ingest_ts)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS mark
      FROM clean)
SELECT reading_id, series_id, ts, ingest_ts, {_ts('mark')} AS watermark,
       (epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0 AS delay_s
FROM m WHERE epoch_us(ts) < mark"""

BOUNDED_LATENESS_SQL = f"""WITH {CLEAN_READINGS_CTE},
m AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY epoch_us(ingest_ts)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 300000000 AS mark
      FROM clean)
SELECT reading_id, series_id, ts, value, ingest_ts, {_ts('mark')} AS watermark
FROM m WHERE mark IS NULL OR epoch_us(ts) >= mark"""

SILENT_SERIES_SQL = f"""WITH {CLEAN_READINGS_CTE}, {CLEAN_FLAGS_CTE}
SELECT c.series_id, c.kind, c.series_name,
       CASE WHEN c.kind = 'gauge' THEN (SELECT count(*) FROM metric_readings m WHERE m.series_id = c.series_id)
            ELSE (SELECT count(*) FROM flag_readings f WHERE f.series_id = c.series_id) END AS raw_rows
FROM series_catalog c
WHERE (c.kind = 'gauge' AND c.series_id NOT IN (SELECT series_id FROM clean))
   OR (c.kind = 'indicator' AND c.series_id NOT IN (SELECT series_id FROM clean_flags))
   OR c.kind NOT IN ('gauge', 'indicator')"""

# Every window of every series is listed; runs of empty ones are told apart by their distance to their rank.
READING_OUTAGES_SQL = f"""WITH {CLEAN_READINGS_CTE},
r AS (SELECT series_id, epoch_us(ts) AS t FROM clean),
span AS (SELECT series_id, min(t) AS first_t FROM r GROUP BY series_id),
hours AS (SELECT unnest(range((SELECT min(t) // 3600000000 FROM r), (SELECT max(t) // 3600000000 - 1 FROM r))) AS h),
busy AS (SELECT DISTINCT series_id, t // 3600000000 - d AS h FROM r, (VALUES (0), (1)) AS v(d)),
idle AS (SELECT s.series_id, h.h FROM span s, hours h
  WHERE h.h * 3600000000 > s.first_t AND NOT EXISTS (SELECT 1 FROM busy b WHERE b.series_id = s.series_id AND b.h = h.h)),
runs AS (SELECT series_id, min(h) AS h, count(*) AS n
  FROM (SELECT *, h - row_number() OVER (PARTITION BY series_id ORDER BY h) AS run FROM idle) GROUP BY series_id, run)
SELECT runs.series_id, {_ts("max(r.t) FILTER (WHERE r.t < runs.h * 3600000000)")} AS last_ts,
  {_ts("min(r.t) FILTER (WHERE r.t >= runs.h * 3600000000)")} AS resumed_ts, runs.n AS empty_windows
FROM runs JOIN r USING (series_id) GROUP BY runs.series_id, runs.h, runs.n"""

CATALOG_NAME_PARTS_SQL = """SELECT series_id,
  string_split(series_name, '/')[1] AS env, string_split(series_name, '/')[2] AS service,
  string_split(series_name, '/')[3] AS host,
  CASE WHEN len(string_split(series_name, '/')) >= 4 THEN string_split(series_name, '/')[4] END AS metric,
  CASE WHEN len(string_split(series_name, '/')) >= 5
       THEN regexp_extract(series_name, '^(?:[^/]*/){4}(.*)$', 1) END AS extra
FROM series_catalog"""

SERIES_TAGS_SQL = """SELECT series_id, tag,
  CASE WHEN strpos(tag, ':') > 0 THEN split_part(tag, ':', 1) ELSE tag END AS tag_name,
  CASE WHEN strpos(tag, ':') > 0 THEN substr(tag, strpos(tag, ':') + 1) END AS tag_value
FROM (SELECT series_id, unnest(list_distinct(tags)) AS tag FROM series_catalog)"""

_PROFILE_REASON = """CASE WHEN NOT (slide_s > 0 AND slide_s <= size_s) THEN 'slide'
       WHEN NOT (ttl_s > slide_s) THEN 'history'
       WHEN NOT (sample_ratio >= 0 AND sample_ratio <= 1) THEN 'ratio'
       WHEN sampling NOT IN ('draws', 'bernoulli', 'all') THEN 'sampling' END"""

PROFILE_VALIDATION_SQL = f"""SELECT profile_id, ({_PROFILE_REASON}) IS NULL AS is_valid,
  {_PROFILE_REASON} AS reason FROM detector_profiles"""

SERIES_PROFILE_ASSIGNMENT_SQL = f"""WITH p AS (SELECT *, ({_PROFILE_REASON}) IS NULL AS ok FROM detector_profiles),
a AS (SELECT c.series_id, c.kind, c.profile_id,
             CASE WHEN c.profile_id IS NULL THEN 'no_profile' WHEN p.profile_id IS NULL THEN 'unknown_profile'
                  WHEN NOT p.ok THEN 'invalid_profile' ELSE 'ok' END AS status,
             p.size_s, p.slide_s, p.ttl_s, p.sample_ratio, p.threshold, p.sampling
      FROM series_catalog c LEFT JOIN p ON p.profile_id = c.profile_id)
SELECT series_id, kind, profile_id, status,
  CASE WHEN status = 'ok' THEN size_s END AS size_s, CASE WHEN status = 'ok' THEN slide_s END AS slide_s,
  CASE WHEN status = 'ok' THEN ttl_s END AS ttl_s, CASE WHEN status = 'ok' THEN sample_ratio END AS sample_ratio,
  CASE WHEN status = 'ok' THEN threshold END AS threshold, CASE WHEN status = 'ok' THEN sampling END AS sampling
FROM a"""

LATEST_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT series_id, ts, value, reading_id, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY ingest_ts DESC, reading_id DESC) AS rk
  FROM clean) WHERE rk = 1"""

INCIDENT_SCORECARD_SQL = f"""WITH scored AS ({PROFILE_MONITOR_SQL}),
met AS (SELECT s.*, i.incident_id, i.started_at FROM scored s JOIN incidents i ON i.series_id = s.series_id
        AND s.window_end > i.started_at AND (i.ended_at IS NULL OR s.window_start < i.ended_at)),
watched AS (SELECT series_id, profile_id FROM ({SERIES_PROFILE_ASSIGNMENT_SQL}) WHERE kind = 'gauge' AND status = 'ok'),
first_alert AS (SELECT incident_id, min(window_end) AS caught_at FROM met WHERE is_alert GROUP BY 1),
logged AS (SELECT w.profile_id, count(*) AS incidents, count(caught_at) AS caught,
                  avg((epoch_us(caught_at) - epoch_us(i.started_at)) / 1e6) AS mean_delay_s
           FROM incidents i LEFT JOIN watched w USING (series_id) LEFT JOIN first_alert USING (incident_id) GROUP BY 1),
seen AS (SELECT profile_id, count(*) AS windows, count(*) FILTER (is_alert) AS alerts FROM scored GROUP BY 1),
explained AS (SELECT profile_id, count(*) AS incident_windows, count(*) FILTER (is_alert) AS incident_alerts
              FROM (SELECT DISTINCT profile_id, series_id, window_end, is_alert FROM met) GROUP BY 1)
SELECT coalesce(l.profile_id, s.profile_id) AS profile_id, coalesce(incidents, 0) AS incidents, coalesce(caught, 0) AS caught, mean_delay_s,
       coalesce(windows, 0) AS windows, coalesce(incident_windows, 0) AS incident_windows, coalesce(alerts, 0) AS alerts,
       coalesce(incident_alerts, 0) AS incident_alerts
FROM logged l FULL JOIN seen s ON l.profile_id = s.profile_id LEFT JOIN explained e ON e.profile_id = s.profile_id"""

CHANGEOVER_MONITOR_SQL = _monitor(_source("FROM joint", mode="'all'"), CLEAN_READINGS_CTE + f""",
parsed AS ({RAW_VALUES_PARSE_SQL}),
first AS (SELECT series_id, min(ts) AS first_ts FROM clean GROUP BY 1),
texts AS (SELECT p.line_id AS reading_id, p.series_id, t.ts, p.value FROM parsed p JOIN line_times t USING (line_id)
          LEFT JOIN first f ON f.series_id = p.series_id WHERE t.ts IS NOT NULL AND (first_ts IS NULL OR t.ts < first_ts)),
joint AS (SELECT reading_id, series_id, ts, value FROM clean UNION ALL SELECT * FROM texts)""") + f""",
counted AS (SELECT k AS series_id, {_SCORED_COLS} FROM sc)
SELECT c.*, (SELECT count(*) FROM texts t WHERE t.series_id = c.series_id AND t.ts >= c.window_start AND t.ts < c.window_end) AS text_events
FROM counted c"""

HOURLY_SUMMARIES_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT series_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings, avg(value) AS mean_value,
       CASE WHEN min(value) = max(value) THEN 0 ELSE var_pop(value) * count(*) END AS m2, min(value) AS min_value, max(value) AS max_value
FROM clean WHERE ts < (SELECT date_trunc('hour', max(ts) - INTERVAL 3 DAY) FROM clean) GROUP BY 1, 2"""

COMPACTION_SQL = f"""WITH {CLEAN_READINGS_CTE},
latest AS ({LATEST_READINGS_SQL}),
kept AS (SELECT CAST(ts AS DATE) AS day, count(*) AS current_rows, min(value) AS min_value, max(value) AS max_value
         FROM latest GROUP BY 1)
SELECT day, readings, current_rows, readings - current_rows AS superseded, min_value, max_value
FROM (SELECT CAST(ts AS DATE) AS day, count(*) AS readings FROM clean GROUP BY 1) JOIN kept USING (day)"""

# The error of every split is stated directly, from the variances of its two parts.
LEVEL_CHANGE_SQL = f"""WITH latest AS ({LATEST_READINGS_SQL}),
parts AS (
  SELECT series_id, ts, count(*) OVER a AS n1, avg(value) OVER a AS m1, var_pop(value) OVER a AS v1,
         count(*) OVER b AS n2, avg(value) OVER b AS m2, var_pop(value) OVER b AS v2
  FROM latest
  WINDOW a AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         b AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
whole AS (SELECT series_id, count(*) AS readings, var_pop(value) * count(*) AS total, max(value) > min(value) AS varies
          FROM latest GROUP BY 1),
errors AS (SELECT *, n1 * v1 + n2 * v2 AS error, min(n1 * v1 + n2 * v2) OVER (PARTITION BY series_id) AS least
           FROM parts JOIN whole USING (series_id) WHERE n1 > 0 AND varies),
best AS (SELECT DISTINCT ON (series_id) series_id, ts, m1, m2, 1 - error / total AS explained
         FROM errors WHERE error <= least + 1e-9 * total ORDER BY series_id, ts)
SELECT series_id, readings, ts AS change_ts, m1 AS mean_before, m2 AS mean_after, explained
FROM whole LEFT JOIN best USING (series_id)"""

SERIES_STATUS_SQL = f"""WITH {CLEAN_READINGS_CTE},
latest AS ({LATEST_READINGS_SQL}),
present AS (SELECT max(ts) AS now FROM clean),
ends AS (SELECT series_id, max(ts) AS last_ts, arg_max(value, ts) AS last_value FROM latest GROUP BY 1),
windows AS (SELECT * FROM ({PROFILE_MONITOR_SQL}), present WHERE window_end <= now
            QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY window_end DESC) = 1),
usable AS (SELECT profile_id, ttl_s FROM detector_profiles WHERE ({_PROFILE_REASON}) IS NULL)
SELECT c.series_id, series_name, last_ts, last_value, window_end AS last_window_end, sigma_score,
  CASE WHEN u.profile_id IS NULL THEN 'unwatched'
       WHEN last_ts IS NULL OR last_ts <= present.now - to_seconds(ttl_s) THEN 'silent'
       WHEN is_alert THEN 'alerting' WHEN sigma_score IS NULL THEN 'unscored' ELSE 'normal' END AS state
FROM series_catalog c CROSS JOIN present LEFT JOIN usable u ON u.profile_id = c.profile_id
LEFT JOIN ends ON ends.series_id = c.series_id LEFT JOIN windows w ON w.series_id = c.series_id
WHERE kind = 'gauge'"""

# Wait NULL stands for the final result, which holds every reading.
LATENESS_TRADEOFF_SQL = f"""WITH {CLEAN_READINGS_CTE},
waits AS (SELECT DISTINCT lateness_s AS wait FROM detector_profiles WHERE ({_PROFILE_REASON}) IS NULL),
held AS (
  SELECT series_id, wait, e, value FROM (
    SELECT series_id, value, ingest_ts, (epoch_us(ts) // 3600000000 + 1 + unnest([0, 1])) * 3600000000 AS e FROM clean),
    (SELECT wait FROM waits UNION ALL SELECT NULL)
  WHERE wait IS NULL OR epoch_us(ingest_ts) < e + wait * 1000000),
loc AS (SELECT series_id, wait, e, count(*) AS n, avg(value) AS m FROM held GROUP BY ALL),
base AS (
  SELECT series_id, wait, e + i * 3600000000 AS e, avg(value) AS m,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(value) END AS sd
  FROM held, (SELECT unnest(range(1, 6)) AS i) GROUP BY ALL),
rounded AS (
  SELECT l.series_id, l.wait, l.e, l.n, {_r('l.m')} AS lm, {_r('b.m')} AS gm, {_r('b.sd')} AS gsd
  FROM loc l LEFT JOIN base b ON b.series_id = l.series_id AND b.wait IS NOT DISTINCT FROM l.wait AND b.e = l.e),
scored AS (
  SELECT series_id, wait, e, n,
         COALESCE(CASE WHEN gsd > 0 THEN abs(gm - lm) / gsd > 3 ELSE gm <> lm END, false) AS alert FROM rounded)
SELECT f.series_id, waits.wait AS lateness_s, CAST(sum(f.n - COALESCE(l.n, 0)) AS BIGINT) AS late_readings,
  count(*) FILTER (f.alert) AS final_alerts, count(*) FILTER (f.alert AND NOT COALESCE(l.alert, false)) AS missed_alerts,
  count(*) FILTER (NOT f.alert AND l.alert) AS extra_alerts
FROM scored f CROSS JOIN waits LEFT JOIN scored l ON l.series_id = f.series_id AND l.e = f.e AND l.wait = waits.wait
WHERE f.wait IS NULL GROUP BY 1, 2"""

_SEED = "(SELECT hash_seed FROM detector_profiles WHERE profile_id = 1)"
_START_US = "epoch_us(TIMESTAMPTZ '2026-02-02 00:00:00+00')"

UNIFORM_METRIC_SQL = f"""SELECT range AS event_id, {_ts(f'{_START_US} + range * 100000')} AS ts,
  CAST(1 + {_h(_SEED, "'uniform'", 'range')} % 10 AS DOUBLE) AS value
FROM range(0, 10000000)"""

BERNOULLI_SERIES_SQL = f"""SELECT range AS event_id, {_ts(f'{_START_US} + range * 100000')} AS ts,
  CAST({_h(_SEED, "'bernoulli'", 'range')} % 1000000 < 0.5 * 1000000 AS INTEGER) AS value
FROM range(0, 10000000)"""

SHIFTED_UNIFORM_METRIC_SQL = f"""SELECT event_id, ts,
  CASE WHEN event_id >= 300 THEN value * 10 ELSE value END AS value
FROM ({UNIFORM_METRIC_SQL})"""

_REFERENCE_PARAMS = dict(
    size="(SELECT size_s FROM detector_profiles WHERE profile_id = 1) * 1000000",
    slide="(SELECT slide_s FROM detector_profiles WHERE profile_id = 1) * 1000000",
    ttl="(SELECT ttl_s FROM detector_profiles WHERE profile_id = 1) * 1000000",
    ratio="(SELECT sample_ratio FROM detector_profiles WHERE profile_id = 1)",
    seed=_SEED, thr="(SELECT threshold FROM detector_profiles WHERE profile_id = 1)")

SIGMA_MONITOR_DEMO_SQL = _monitor(_source(
    f"FROM ({SHIFTED_UNIFORM_METRIC_SQL})", k="''", id_="event_id", **_REFERENCE_PARAMS)) + \
    f"SELECT {_SCORED_COLS} FROM sc"

BERNOULLI_RATE_DEMO_SQL = _monitor(_source(
    f"FROM ({BERNOULLI_SERIES_SQL})", k="''", id_="event_id", **_REFERENCE_PARAMS)) + \
    f"SELECT {_SCORED_COLS} FROM sc"


def oracle_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "compact_latest_readings": COMPACTION_SQL,
        "incident_scorecard": INCIDENT_SCORECARD_SQL,
        "collector_changeover_monitor": CHANGEOVER_MONITOR_SQL,
        "retire_old_readings": HOURLY_SUMMARIES_SQL,
        "level_change_points": LEVEL_CHANGE_SQL,
        "series_status_board": SERIES_STATUS_SQL,
        "lateness_tradeoff": LATENESS_TRADEOFF_SQL,
        "metric_ingest": METRIC_INGEST_SQL,
        "reading_quarantine": READING_QUARANTINE_SQL,
        "flag_ingest": FLAG_INGEST_SQL,
        "raw_values_parse": RAW_VALUES_PARSE_SQL,
        "raw_values_quarantine": RAW_VALUES_QUARANTINE_SQL,
        "sliding_windows": SLIDING_WINDOWS_SQL,
        "window_counts": WINDOW_COUNTS_SQL,
        "window_sample": WINDOW_SAMPLE_SQL,
        "local_stats": LOCAL_STATS_SQL,
        "sample_history": SAMPLE_HISTORY_SQL,
        "baseline_stats": BASELINE_STATS_SQL,
        "window_stats": WINDOW_STATS_SQL,
        "sigma_score": SIGMA_SCORE_SQL,
        "sigma_alerts": SIGMA_ALERTS_SQL,
        "sigma_monitor_series": SCORED_WINDOWS_SQL,
        "exact_window_stats": EXACT_WINDOW_STATS_SQL,
        "bernoulli_sampled_monitor": BERNOULLI_MONITOR_SQL,
        "sampling_mode_compare": SAMPLING_MODE_COMPARE_SQL,
        "arrival_time_monitor": ARRIVAL_TIME_MONITOR_SQL,
        "flag_rate_monitor": FLAG_RATE_MONITOR_SQL,
        "sigma_monitor_single": SINGLE_SERIES_MONITOR_SQL,
        "sigma_monitor_by_profile": PROFILE_MONITOR_SQL,
        "stats_report": STATS_REPORT_SQL,
        "alert_report": ALERT_REPORT_SQL,
        "alerts_by_service": ALERTS_BY_SERVICE_SQL,
        "inject_level_shift": INJECT_LEVEL_SHIFT_SQL,
        "shift_backtest": SHIFT_BACKTEST_SQL,
        "detection_summary": DETECTION_SUMMARY_SQL,
        "false_alert_rate": FALSE_ALERT_RATE_SQL,
        "threshold_sweep": THRESHOLD_SWEEP_SQL,
        "backfill_monitor": BACKFILL_SQL,
        "incremental_monitor_merge": SCORED_WINDOWS_SQL,
        "latest_readings_upsert": LATEST_READINGS_SQL,
        "orphan_readings": ORPHAN_READINGS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "corrected_readings": CORRECTED_READINGS_SQL,
        "series_activity": SERIES_ACTIVITY_SQL,
        "ingest_delay_summary": INGEST_DELAY_SUMMARY_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "bounded_lateness": BOUNDED_LATENESS_SQL,
        "sigma_monitor": SIGMA_MONITOR_SQL,
        "alert_episodes": ALERT_EPISODES_SQL,
        "silent_series": SILENT_SERIES_SQL,
        "reading_outages": READING_OUTAGES_SQL,
        "monitor_min_baseline": MIN_BASELINE_SQL,
        "catalog_name_parts": CATALOG_NAME_PARTS_SQL,
        "series_tags": SERIES_TAGS_SQL,
        "profile_validation": PROFILE_VALIDATION_SQL,
        "series_profile_assignment": SERIES_PROFILE_ASSIGNMENT_SQL,
        "uniform_metric": UNIFORM_METRIC_SQL,
        "bernoulli_series": BERNOULLI_SERIES_SQL,
        "shifted_uniform_metric": SHIFTED_UNIFORM_METRIC_SQL,
        "sigma_monitor_demo": SIGMA_MONITOR_DEMO_SQL,
        "bernoulli_rate_demo": BERNOULLI_RATE_DEMO_SQL,
        "metric_ingest_stream": METRIC_INGEST_SQL,
        "sigma_monitor_stream": SCORED_WINDOWS_SQL,
        "monitor_two_sinks_stream": STATS_REPORT_SQL,
        "flag_monitor_stream": FLAG_RATE_MONITOR_SQL,
        "raw_values_stream_ingest": RAW_VALUES_PARSE_SQL,
        "latest_readings_stream": LATEST_READINGS_SQL,
        "profile_monitor_stream": PROFILE_MONITOR_SQL,
        "shift_backtest_stream": SHIFT_BACKTEST_STREAM_SQL,
    }
