"""Validation of gauge and indicator readings.

Collectors re-deliver rows (same ``reading_id``, every column equal), send
readings without an event time, or with a missing or non-finite value.
``clean_metric`` hands on each valid reading once; ``metric_quarantine`` lists
each rejected reading once with the first rule it breaks.  Together they
account for every reading_id exactly once.

Re-deliveries are removed with ``dropDuplicates`` on ``reading_id``: a hash
aggregation with map-side partial deduplication, so copies never all meet in
one task before they are reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["reading_id", "series_id", "ts", "value", "ingest_ts"]
QUARANTINE_COLUMNS = ["reading_id", "series_id", "ts", "ingest_ts", "reason"]


def finite(col: Column) -> Column:
    return ~F.isnan(col) & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf")))


def metric_reject_reason(ts: Column = None, value: Column = None) -> Column:
    """First validation rule a gauge reading breaks, or NULL when it is valid."""
    ts = F.col("ts") if ts is None else ts
    value = F.col("value") if value is None else value
    return (F.when(ts.isNull(), F.lit("null_ts"))
            .when(value.isNull(), F.lit("null_value"))
            .when(~finite(value), F.lit("non_finite_value")))


def valid_metric(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid gauge readings, re-delivered copies still included.

    For consumers that drop copies inside a shuffle they need anyway (the
    detector's ranking), saving the separate de-duplication shuffle.
    """
    cols = METRIC_COLUMNS + list(extra or [])
    return (readings.select(*cols)
            .where(F.col("ts").isNotNull() & F.col("value").isNotNull() & finite(F.col("value"))))


def clean_metric(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid gauge readings, one row per reading_id.

    Validation runs before deduplication so the filter is pushed into the
    Parquet scan; copies agree in every column, so the order is immaterial.
    """
    return valid_metric(readings, extra).dropDuplicates(["reading_id"])


def metric_quarantine(readings: DataFrame) -> DataFrame:
    """Rejected gauge readings, one row per reading_id, with the reason."""
    reason = metric_reject_reason()
    return (readings.select("reading_id", "series_id", "ts", "ingest_ts", "value")
            .where(reason.isNotNull())
            .dropDuplicates(["reading_id"])
            .select(*QUARANTINE_COLUMNS[:-1], reason.alias("reason")))


def clean_flags(flags: DataFrame) -> DataFrame:
    """Valid 0/1 indicator readings, one row per reading_id."""
    return (flags.select("reading_id", "series_id", "ts", "flag")
            .where(F.col("flag").isin(0, 1))
            .dropDuplicates(["reading_id"]))


def flag_quarantine(flags: DataFrame) -> DataFrame:
    """Indicator readings whose flag is NULL or not 0/1, one row per reading_id."""
    reason = F.when(F.col("flag").isNull(), F.lit("null_flag")).otherwise(F.lit("invalid_flag"))
    return (flags.select("reading_id", "series_id", "ts", "flag", "ingest_ts")
            .where(F.col("flag").isNull() | ~F.col("flag").isin(0, 1))
            .dropDuplicates(["reading_id"])
            .withColumn("reason", reason))


def flags_as_metric(clean: DataFrame) -> DataFrame:
    """Indicator readings in the metric frame, the flag as a double value."""
    return clean.select("reading_id", "series_id", "ts", F.col("flag").cast("double").alias("value"))
