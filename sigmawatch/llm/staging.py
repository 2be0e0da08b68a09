"""Staging tables: cut a plan's lineage through files every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigmawatch.session import fresh_subdir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and return the written table.

    A lost executor then re-reads files instead of repeating the work, and Spark
    knows the table's real size when it chooses joins.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
