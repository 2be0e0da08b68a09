from datetime import datetime, timezone

from pyspark.sql import functions as F

EPOCH_2024 = int(datetime(2024, 1, 1, tzinfo=timezone.utc).timestamp())


def metric(spark, rows):
    """A metric frame from (event_id, seconds after 2024-01-01, value) tuples."""
    df = spark.createDataFrame([(i, int(round((EPOCH_2024 + s) * 1_000_000)), float(v)) for i, s, v in rows],
                               "event_id long, us long, value double")
    return df.select("event_id", F.timestamp_micros("us").alias("ts"), "value")


def level_shift_rows(n=700, shift_from=300):
    """Fixture F2: one row per 100 ms, values 1..10 cycling, times 10 from ``shift_from``."""
    return [(i, i / 10, (i % 10 + 1) * (10 if i >= shift_from else 1)) for i in range(n)]


def second_of(ts):
    return int(round(ts.timestamp())) - EPOCH_2024
