"""Exact nearest-rank percentiles without sorting a group in one task.

The q-percentile of a group of n values is the smallest value d such that at
least q * n of the values are <= d, i.e. the value at rank ceil(q * n).
Sorting each group (a window function or ``percentile_disc``) would put a
hot group -- say a third of all rows -- into one task or one aggregation
buffer.  Instead the values (integers, e.g. microseconds) are counted, and each
target rank is followed down through ever finer buckets: a level sorts only
the buckets inside one bucket of the level above, a few thousand at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.operators.params import floor_div

#: Bucket widths from coarse to exact, each a multiple of the next; in microseconds the first is 41 seconds.
WIDTHS = (6400 ** 2, 6400, 1)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner"):
    right = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                         *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(right, cond, how).drop(*[f"_r_{c}" for c in cols])


def exact_percentiles(df: DataFrame, group: list[str], value: str, qs: list[float],
                      widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """One row per group and q: columns group..., ``q``, ``pct`` (a value of
    the column).  ``value`` must be an integral column; NULL group keys form
    a group of their own, NULL values do not count."""
    v = F.col("_v")
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("bigint").alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    rank = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("q") * F.col("_n")).cast("bigint"))
    targets = (counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
               .withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
               .select(*group, "q", F.lit(0).cast("bigint").alias("_in"), rank.alias("_rank")))
    outer = None
    for width in widths:
        inside = F.lit(0).cast("bigint") if outer is None else _bucket(v, outer)
        upto = Window.partitionBy(*group, "_in").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        buckets = (counts.groupBy(*group, inside.alias("_in"), _bucket(v, width).alias("_b")).agg(F.sum("_c").alias("_c"))
                   .withColumn("_cum", F.sum("_c").over(upto)))
        before = F.col("_cum") - F.col("_c")
        targets = (_null_safe_join(buckets, targets, [*group, "_in"])
                   .where((before < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
                   .select(*group, "q", F.col("_b").alias("_in"), (F.col("_rank") - before).alias("_rank")))
        outer = width
    return targets.select(*group, "q", F.col("_in").alias("pct"))


def _bucket(v: Column, width: int) -> Column:
    return floor_div(v, F.lit(width).cast("bigint"))


def pivot_percentiles(pcts: DataFrame, group: list[str], names: dict[float, str]) -> DataFrame:
    """Percentile rows to one column per q, named by ``names``."""
    aggs = [F.max(F.when(F.abs(F.col("q") - F.lit(q)) < 1e-12, F.col("pct"))).alias(n)
            for q, n in names.items()]
    return pcts.groupBy(*group).agg(*aggs)
