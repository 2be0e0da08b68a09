"""The detector against the incidents people logged: a scorecard, and a ranking of new alerts.

A window meets an incident of its series if the two overlap; an incident without an end is still open.
Overlaps are found by series and day, so a series with many windows or incidents is spread over tasks,
and each overlap is counted on the day on which it begins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.operators.upsert import day_of
from sigmawatch.sources.catalog import profile_assignment

#: What an alert is judged by, see ``alert_features``.
FEATURES = ["level_change", "level_distance"]


def overlaps(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every window with each incident of its series that it meets: the columns of ``windows`` and
    ``incident_id`` and ``started_at``."""
    last = windows.agg(F.max("window_end")).first()[0]
    until = F.greatest("started_at", F.coalesce("ended_at", F.lit(last)))
    days = lambda rows, first, end: rows.withColumn("_day", F.explode(F.sequence(day_of(first), day_of(end))))
    logged = days(incidents.select("series_id", "incident_id", "started_at", "ended_at", until.alias("_until")), "started_at", "_until")
    pairs = days(windows, "window_start", "window_end").join(logged, ["series_id", "_day"])
    meets = (F.col("window_end") > F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("window_start") < F.col("ended_at")))
    begins = pairs.withColumn("_begins", F.greatest("window_start", "started_at"))
    return begins.where(meets & (F.col("_day") == day_of("_begins"))).drop("_day", "_begins", "_until", "ended_at")


def incident_scorecard(scored: DataFrame, catalog: DataFrame, profiles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per detector profile, the incidents it caught and how fast, and the alerts that no incident explains.

    ``scored`` has each series' windows under its own profile.  Incidents of series that no
    profile watches share the row without a ``profile_id``.
    """
    windows = scored.select("series_id", "profile_id", "window_start", "window_end", "is_alert")
    met = overlaps(windows, incidents).persist()
    alerting = F.col("is_alert").cast("bigint")
    per_window = met.groupBy("profile_id", "series_id", "window_end").agg(F.max(alerting).alias("alert"))
    explained = per_window.groupBy("profile_id").agg(F.count("*").alias("incident_windows"), F.sum("alert").alias("incident_alerts"))
    totals = windows.groupBy("profile_id").agg(F.count("*").alias("windows"), F.sum(alerting).alias("alerts"))

    first_alert = met.where("is_alert").groupBy("incident_id").agg(F.min("window_end").alias("caught_at"))
    watched = profile_assignment(catalog, profiles).where("kind = 'gauge' AND status = 'ok'").select("series_id", "profile_id")
    delay = (F.unix_micros("caught_at") - F.unix_micros("started_at")) / F.lit(1e6)
    logged = (incidents.select("incident_id", "series_id", "started_at").join(watched, "series_id", "left").join(first_alert, "incident_id", "left")
              .groupBy("profile_id").agg(F.count("*").alias("incidents"), F.count("caught_at").alias("caught"), F.avg(delay).alias("mean_delay_s")))
    seen = totals.join(explained, "profile_id", "left")
    both = logged.withColumnRenamed("profile_id", "_p").join(seen, F.col("_p").eqNullSafe(F.col("profile_id")), "full")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return both.select(F.coalesce("profile_id", "_p").alias("profile_id"), count("incidents"), count("caught"), "mean_delay_s",
                       count("windows"), count("incident_windows"), count("alerts"), count("incident_alerts"))


# -- ranking alerts ---------------------------------------------------------------------
def alert_features(scored: DataFrame) -> DataFrame:
    """The alerts of exactly scored windows, with how far each lies from its series' level so far.

    A baseline of a few hours says little about a sparse series, and soon holds a lasting
    disturbance itself; the mean over all earlier windows does not.
    """
    earlier = Window.partitionBy("series_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
    level = F.sum(F.col("local_mean") * F.col("local_n")).over(earlier) / F.sum("local_n").over(earlier)
    size = lambda x: F.log(F.abs(x) + F.lit(1e-9))
    change = F.coalesce(size(F.col("local_mean")) - size(level), F.lit(0.0))
    return (scored.select("series_id", "window_start", "window_end", "is_alert", change.alias("level_change"))
            .withColumn("level_distance", F.abs("level_change")).where("is_alert").drop("is_alert"))


def label_alerts(alerts: DataFrame, incidents: DataFrame) -> DataFrame:
    """``alerts`` with ``is_incident``: whether an incident of the series explains them."""
    real = overlaps(alerts.select("series_id", "window_start", "window_end"), incidents).select("series_id", "window_end").distinct()
    return alerts.join(real.withColumn("is_incident", F.lit(True)), ["series_id", "window_end"], "left").na.fill(False, ["is_incident"])


def learn_triage(alerts: DataFrame, incidents: DataFrame, split: datetime, path: str) -> bool:
    """Learn from the alerts up to ``split`` and what was logged by then, and save the model in ``path``.

    Returns False, and saves nothing, if the alerts are not of both kinds.
    """
    past = incidents.where(F.col("started_at") < F.lit(split)).withColumn("ended_at", F.when(F.col("ended_at") < F.lit(split), F.col("ended_at")))
    known = label_alerts(alerts.where(F.col("window_end") <= F.lit(split)), past).withColumn("label", F.col("is_incident").cast("double"))
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return False
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
              LogisticRegression(featuresCol="scaled", regParam=1e-3)]
    Pipeline(stages=stages).fit(known).write().save(path)
    return True


def rank_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """``alerts`` with the saved model's ``probability`` that an incident is behind them."""
    scored = PipelineModel.load(path).transform(alerts)
    return scored.select(*alerts.columns, vector_to_array("probability")[1].alias("probability"))
