"""Access to the monitoring tables stored as Parquet, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmawatch.session import deal_by_size

TABLES = ("metric_readings", "flag_readings", "series_catalog", "detector_profiles",
          "raw_values", "shift_plans", "line_times", "incidents")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; columns are pruned by later selects.
    Later shuffles get as many tasks as its size asks for."""
    path = table_path(data_dir, name)
    deal_by_size(spark, path)
    return spark.read.parquet(path)
