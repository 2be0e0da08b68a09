"""Parsing of text lines from the old text-based collector.

A line names its series as typed by the sender and carries its value as
text.  The name is cleaned (spaces and tabs trimmed, ASCII letters lowered)
and matched exactly against the catalog; the payload must be a plain ASCII
decimal with optional sign, fraction and exponent.  Lines failing either
check go to the quarantine with the reason.

The catalog match is an equi-join on the cleaned name; Spark's adaptive
execution broadcasts the catalog when it is small and otherwise splits the
hot names' partitions of the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmawatch.functions.text import lower_ascii, parse_decimal, strip_blanks


def _matched(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    names = catalog.select(F.col("series_name").alias("_name"), "series_id")
    lines = raw.select("line_id", "batch_no", "series_name", "payload",
                       lower_ascii(strip_blanks(F.col("series_name"))).alias("_name"))
    return (lines.join(names, "_name", "left")
            .withColumn("value", parse_decimal(F.col("payload"))))


def parse_lines(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted lines as readings: line_id, batch_no, series_id, value."""
    m = _matched(raw, catalog)
    return (m.where(F.col("series_id").isNotNull() & F.col("value").isNotNull())
            .select("line_id", "batch_no", "series_id", "value"))


def quarantine_lines(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rejected lines with reason 'unknown_series' or 'bad_payload'."""
    m = _matched(raw, catalog)
    reason = (F.when(F.col("series_id").isNull(), F.lit("unknown_series"))
              .otherwise(F.lit("bad_payload")))
    return (m.where(F.col("series_id").isNull() | F.col("value").isNull())
            .select("line_id", "series_name", "payload", reason.alias("reason")))


def split_lines(raw: DataFrame, catalog: DataFrame):
    """Both outputs from one match, for jobs that write both sinks."""
    m = _matched(raw, catalog)
    ok = F.col("series_id").isNotNull() & F.col("value").isNotNull()
    reason = (F.when(F.col("series_id").isNull(), F.lit("unknown_series"))
              .otherwise(F.lit("bad_payload")))
    return (m.where(ok).select("line_id", "batch_no", "series_id", "value"),
            m.where(~ok).select("line_id", "series_name", "payload", reason.alias("reason")))
