"""One history from two collectors: the old one's text lines up to a series' first gauge reading, then the gauges.

The detector runs across the change, so baselines carry over and a jump that the change causes raises an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig
from sigmawatch.operators.windows import E, to_ts
from sigmawatch.plans.monitor import SCORED_COLUMNS, SigmaDetector


def joint_history(gauges: DataFrame, lines: DataFrame) -> DataFrame:
    """Readings of both collectors: ``series_id``, ``reading_id``, ``ts``, ``value`` and ``is_text``.

    Text readings count only before their series' first gauge reading.
    """
    first = gauges.groupBy("series_id").agg(F.min("ts").alias("_first"))
    before = lines.join(first, "series_id", "left").where(F.col("_first").isNull() | (F.col("ts") < F.col("_first")))
    text = before.select("series_id", F.col("line_id").alias("reading_id"), "ts", "value", F.lit(True).alias("is_text"))
    return gauges.select("series_id", "reading_id", "ts", "value", F.lit(False).alias("is_text")).unionByName(text)


def changeover_monitor(gauges: DataFrame, lines: DataFrame, config: DetectorConfig) -> DataFrame:
    """Exactly scored windows of the joint history, with ``text_events``, the text readings in each."""
    history, detector = joint_history(gauges, lines), SigmaDetector(config.with_(sampling="all"))
    text = detector.counts(detector.prepare(history.where("is_text")))
    text = text.select("series_id", to_ts(F.col(E)).alias("window_end"), F.col("n_events").alias("text_events"))
    scored = detector.run(history).join(text, ["series_id", "window_end"], "left").na.fill(0, ["text_events"])
    columns = ["series_id", *SCORED_COLUMNS]
    columns.insert(columns.index("n_events") + 1, "text_events")
    return scored.select(*columns)
