"""The sliding-window sigma monitor as one declarative Spark plan.

Stage 1 groups rows by (series, window) and reduces each window's sample to
moments; stage 2 sends each sample's moments forward to the later windows
whose history retains it and pools them into the baseline; the result is
rounded, scored and optionally filtered to alerts.  No sample depends on an
earlier result, so the plan needs no sequential state and runs the same on a
full table, a time range or one micro-batch's affected windows.

Readings are shuffled by the series *and* a time unit (tick, window, or window
and drawn position), so a hot series is spread over many tasks.  Window tables
have one row per series and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig
from sigmawatch.functions.numeric import round_half_up
from sigmawatch.operators import detect, sampling, stats
from sigmawatch.operators.params import Params
from sigmawatch.operators.windows import E, T, draw_quota, explode_windows, to_ts

SCORED_COLUMNS = ["window_start", "window_end", "n_events", "global_n", "global_mean",
                  "global_sd", "local_n", "local_mean", "local_sd", "sigma_score", "is_alert"]
STAT_COLUMNS = ["global_mean", "global_sd", "local_mean", "local_sd"]


class SigmaDetector:
    """Sliding-window sigma detection over a metric frame.

    ``keys`` are the series columns (none for one unkeyed metric); ``id_col``
    breaks ties of equal times in the sample order; ``ts_col`` and
    ``value_col`` name the event time and the reading.  ``params`` overrides
    the settings with per-row columns (see ``Params.from_columns``).
    ``extra_keys`` split the runs further without entering the hash (for
    example a backtest plan id, so each plan replays its series' own draws).
    ``drop_copies`` accepts input that repeats an id (re-delivered copies,
    which agree in every column) and keeps each id once; in ``draws`` mode
    this happens inside the ranking shuffle instead of a shuffle of its own.
    """

    def __init__(self, config: DetectorConfig | None = None, keys=("series_id",),
                 id_col: str = "reading_id", ts_col: str = "ts", value_col: str = "value",
                 params: Params | None = None, extra_keys=(), drop_copies: bool = False):
        self.config = config or DetectorConfig()
        self.p = params or Params.of(self.config)
        self.keys = list(keys)
        self.extra = list(extra_keys)
        self.group = self.keys + self.extra + [c for c in self.p.carry if c not in self.keys]
        self.id_col, self.ts_col, self.value_col = id_col, ts_col, value_col
        self.drop_copies = drop_copies

    # -- inputs ---------------------------------------------------------
    def prepare(self, metric: DataFrame) -> DataFrame:
        """Rows of the metric frame with epoch-microsecond time ``_t`` and id ``_id``."""
        return metric.select(*self.group, F.col(self.id_col).alias(sampling.ID),
                             F.unix_micros(F.col(self.ts_col)).alias(T),
                             F.col(self.value_col).cast("double").alias("value"))

    def assigned(self, rows: DataFrame) -> DataFrame:
        """Rows once per window containing them (copies dropped first when
        ``drop_copies`` is set)."""
        return explode_windows(self._unique(rows), self.p)

    # -- stage 1: window samples and their moments -------------------------
    def _unique(self, rows: DataFrame) -> DataFrame:
        """Rows with each id once, for the modes that do not rank, dealt out by id so
        that a series which a join put into one task is spread again."""
        if not self.drop_copies:
            return rows
        return rows.repartition(*self.group, sampling.ID).dropDuplicates([*self.group, sampling.ID])

    def _drawn(self, rows: DataFrame) -> DataFrame:
        """The sample of every window, and one row without a reading per window (see ``sampling.drawn_rows``)."""
        ticked = sampling.in_ticks(rows, self.p)
        windows = sampling.window_ticks(ticked, self.group, self.p, self.drop_copies)
        return sampling.drawn_rows(ticked, sampling.draws(windows, self.group, self.keys, self.p), self.group, self.drop_copies)

    def _local_draws(self, rows: DataFrame) -> DataFrame:
        return stats.sample_moments(self._drawn(rows), self.group, F.max("_n").alias("n_events"))

    def _local_filtered(self, rows: DataFrame, keep) -> DataFrame:
        assigned = self.assigned(rows)
        sv = F.when(keep, F.col("value")) if keep is not None else F.col("value")
        assigned = assigned.withColumn("_sv", sv)
        return assigned.groupBy(*self.group, E).agg(
            F.count(F.lit(1)).alias("n_events"), F.count("_sv").alias("local_n"),
            F.avg("_sv").alias("local_mean"),
            (F.var_pop("_sv") * F.count("_sv")).alias("local_m2"))

    def local(self, rows: DataFrame) -> DataFrame:
        """Per non-empty window: n_events and the sample's n, mean and m2."""
        mode = self.p.sampling
        bern = sampling.bernoulli_keep(self.keys, self.p)
        if isinstance(mode, str):
            if mode == "draws":
                return self._local_draws(rows)
            if mode == "all":
                return self._local_filtered(rows, None)
            return self._local_filtered(rows, bern)
        draws = self._local_draws(rows.where(mode == "draws"))
        keep = F.when(mode == "all", F.lit(True)).otherwise(bern)
        other = self._local_filtered(rows.where(mode != "draws"), keep)
        return draws.unionByName(other)

    def sample(self, rows: DataFrame) -> DataFrame:
        """The sampled rows of every window: group..., ``_e``, ``_t``, ``_id``, value."""
        mode = self.p.sampling
        cols = [*self.group, E, T, sampling.ID, "value"]
        if isinstance(mode, str):
            if mode == "draws":
                return self._drawn(rows).where(F.col(T).isNotNull()).select(*cols)
            assigned = self.assigned(rows)
            if mode == "bernoulli":
                assigned = assigned.where(sampling.bernoulli_keep(self.keys, self.p))
            return assigned.select(*cols)
        keep = (mode == "all") | sampling.bernoulli_keep(self.keys, self.p)
        return (self._drawn(rows.where(mode == "draws")).where(F.col(T).isNotNull()).select(*cols)
                .unionByName(self.assigned(rows.where(mode != "draws")).where(keep).select(*cols)))

    def counts(self, rows: DataFrame) -> DataFrame:
        """n_events and the draw quota k of every non-empty window."""
        windows = self.assigned(rows).groupBy(*self.group, E).agg(
            F.count(F.lit(1)).alias("n_events"))
        return windows.withColumn("k", draw_quota(F.col("n_events"), self.p.ratio))

    # -- stage 2: history and baseline -------------------------------------
    def history(self, local: DataFrame) -> DataFrame:
        """Retained earlier samples of every non-empty window."""
        entries = stats.history_entries(local, self.group, self.p)
        return entries.join(local.select(*self.group, E), [*self.group, E], "left_semi")

    def stats(self, rows: DataFrame) -> DataFrame:
        """Unrounded counts, means and deviations of every non-empty window."""
        return self.stats_of(self.local(rows))

    def stats_of(self, local: DataFrame) -> DataFrame:
        """As ``stats`` from the moments that ``local`` gives."""
        return stats.finish_stats(stats.window_and_baseline(local, self.group, self.p), self.group)

    # -- rounding and scoring ------------------------------------------------
    def rounded(self, unrounded: DataFrame) -> DataFrame:
        d = self.p.digits
        return unrounded.select(
            *self.group, to_ts(F.col(E) - self.p.size).alias("window_start"),
            to_ts(F.col(E)).alias("window_end"), "n_events", "global_n",
            round_half_up(F.col("global_mean"), d).alias("global_mean"),
            round_half_up(F.col("global_sd"), d).alias("global_sd"), "local_n",
            round_half_up(F.col("local_mean"), d).alias("local_mean"),
            round_half_up(F.col("local_sd"), d).alias("local_sd"))

    def score(self, window_stats: DataFrame) -> DataFrame:
        score = detect.sigma_score(F.col("global_mean"), F.col("global_sd"), F.col("local_mean"))
        return (window_stats.withColumn("sigma_score", score)
                .withColumn("is_alert", detect.is_alert(F.col("sigma_score"), self.p.threshold)))

    def run(self, metric: DataFrame) -> DataFrame:
        """Scored windows: the keys and extra keys, then ``SCORED_COLUMNS``."""
        return self.run_prepared(self.prepare(metric))

    def run_prepared(self, rows: DataFrame) -> DataFrame:
        """As ``run`` for rows already passed through ``prepare``."""
        return self.run_moments(self.local(rows))

    def run_moments(self, local: DataFrame) -> DataFrame:
        """As ``run`` from the moments that ``local`` gives."""
        scored = self.score(self.rounded(self.stats_of(local)))
        return scored.select(*self.keys, *self.extra, *SCORED_COLUMNS)

    @property
    def reach(self):
        """How far before a window's end its result can look: size + ttl (microseconds)."""
        return self.p.size + self.p.ttl


def alerts(scored: DataFrame) -> DataFrame:
    """Alerting windows with the fixed message; the keys come first."""
    return (scored.where(F.col("is_alert"))
            .drop("is_alert", "n_events")
            .withColumn("message", detect.alert_message()))


def monitor(metric: DataFrame, config: DetectorConfig | None = None, keys=("series_id",),
            **kwargs) -> DataFrame:
    """Scored windows of ``metric`` under ``config``."""
    return SigmaDetector(config, keys, **kwargs).run(metric)
