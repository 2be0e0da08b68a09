"""The sigma rule: score a window and decide whether it alerts.

The score is the distance of the sample mean from the baseline mean in
baseline deviations, computed from the rounded statistics:

* any of the baseline mean, baseline deviation or sample mean NULL -> NULL;
* baseline deviation > 0 -> |baseline mean - sample mean| / deviation;
* deviation 0 and means differ -> +Infinity (alerts); equal -> NULL.

A window alerts when the score is not NULL and strictly above the threshold.
Undefined statistics are NULL rather than NaN, because NaN compares greater
than every number in Spark SQL and would alert.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmawatch.config import ALERT_MESSAGE


def sigma_score(global_mean: Column, global_sd: Column, local_mean: Column) -> Column:
    undefined = global_mean.isNull() | global_sd.isNull() | local_mean.isNull()
    return (F.when(undefined, F.lit(None).cast("double"))
            .when(global_sd > 0, F.abs(global_mean - local_mean) / global_sd)
            .when(global_mean != local_mean, F.lit(float("inf")))
            .otherwise(F.lit(None).cast("double")))


def is_alert(score: Column, threshold) -> Column:
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.coalesce(score > thr, F.lit(False))


def alert_message() -> Column:
    return F.lit(ALERT_MESSAGE)
