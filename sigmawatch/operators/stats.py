"""Window moments, sample history and the pooled baseline.

A window's sample is reduced to (n, mean, m2), m2 being the sum of squared
deviations from the mean.  Spark's ``var_pop`` aggregate is numerically
stable and runs as a partial (map-side) plus final aggregation.

The baseline of window e pools the samples of the earlier windows p with
``0 < e - p < ttl``, at most ``ceil(ttl / slide) - 1`` of them.  They are
gathered within stretches of consecutive windows of a series; moments are then
merged exactly with Chan, Golub and LeVeque's pairwise update::

    n = na + nb;  d = mb - ma;  mean = ma + d * nb / n;
    m2 = m2a + m2b + d^2 * na * nb / n

The merge runs over a list whose length is bounded by the settings (five
entries at the defaults), never by the data, and is sorted by window end so
the floating-point result does not depend on shuffle order.

Long histories of short steps, such as a day in steps of 5 s, hold thousands of
windows.  There samples are first pooled in blocks of 1, 2, 4, 8, ... windows, and a
history is put together from the few blocks that cover it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.functions.numeric import sample_sd
from sigmawatch.operators.params import Params, floor_div
from sigmawatch.operators.windows import E

SOURCE_END = "_pe"
#: Histories of more windows are pooled from blocks.
DIRECT_HISTORY = 32
#: So many consecutive windows of a series get their baselines in one group.
STRETCH = 256
_REACH = 1_000_000


def sample_moments(sample: DataFrame, group: list[str], *more: Column) -> DataFrame:
    """Moments of every window's sampled values, after ``more`` aggregates."""
    v = F.col("value")
    return sample.groupBy(*group, E).agg(
        *more, F.count(v).alias("local_n"), F.avg(v).alias("local_mean"),
        (F.var_pop(v) * F.count(v)).alias("local_m2"))


def history_entries(local: DataFrame, group: list[str], p: Params) -> DataFrame:
    """Every non-empty sample paired with each later window end it can serve:
    columns group..., ``_e`` (the serving target), ``_pe`` (its own end)."""
    src = local.where(F.col("local_n") > 0)
    shifted = src.withColumn("_i", F.explode(F.sequence(F.lit(1), p.history_windows.cast("int"))))
    return shifted.select(
        *group, (F.col(E) + F.col("_i") * p.slide).alias(E), F.col(E).alias(SOURCE_END),
        F.col("local_n").alias("sample_n"), F.col("local_mean").alias("sample_mean"),
        F.col("local_m2").alias("sample_m2"))


def _merge(acc, x):
    n = acc["n"] + x["n"]
    d = x["mean"] - acc["mean"]
    merged = F.struct(
        n.alias("n"),
        (acc["mean"] + d * x["n"] / n).alias("mean"),
        (acc["m2"] + x["m2"] + d * d * acc["n"] * x["n"] / n).alias("m2"))
    first = F.struct(x["n"].alias("n"), x["mean"].alias("mean"), x["m2"].alias("m2"))
    return F.when(acc["n"] == 0, first).otherwise(merged)


def pooled(history: Column) -> Column:
    """Moments of all samples in an array of ``n``, ``mean`` and ``m2``, none of them empty."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    return F.aggregate(history, zero, _merge)


def window_and_baseline(local: DataFrame, group: list[str], p: Params) -> DataFrame:
    """Each window's own moments and its pooled baseline.

    The window table is shuffled once, by series and stretch of time, and nearly each
    row goes to one place only: just the last samples of a stretch are needed in the next one too.

    Long histories go through ``_from_blocks`` instead.
    """
    if p.longest_history is None:
        long = p.history_windows > DIRECT_HISTORY
        return _directly(local.where(~long), group, p).unionByName(_from_blocks(local.where(long), group, p))
    return (_directly if p.longest_history <= DIRECT_HISTORY else _from_blocks)(local, group, p)


def _with_baseline(windows: DataFrame, group: list[str], history: str) -> DataFrame:
    """The windows with the pooled moments of their ``history`` array, whose entries start with their place."""
    return windows.withColumn("_p", pooled(F.col(history))).select(
        *group, E, "n_events", "local_n", "local_mean", "local_m2",
        F.col("_p.n").alias("global_n"), F.col("_p.mean").alias("global_mean"), F.col("_p.m2").alias("global_m2"))


def _covering(first: Column, last: Column, levels: Column) -> Column:
    """The fewest blocks that hold exactly the windows ``first`` to ``last``: structs of ``level`` and ``block``.

    Block b of level l holds the windows from b * 2**l on.  From the smallest blocks up, one is taken at an
    end of the range wherever its neighbour in the next larger block lies outside.
    """
    block = lambda level, b: F.array(F.struct(level.alias("level"), b.alias("block")))
    none = F.array().cast("array<struct<level:int,block:bigint>>")

    def up(found, level):
        a, b = found["first"], found["last"]
        left, right = (a <= b) & (F.pmod(a, F.lit(2)) == 1), (a <= b) & (F.pmod(b, F.lit(2)) == 0)
        # A single block at both ends is taken once.
        taken = F.concat(found["blocks"], F.when(left, block(level, a)).otherwise(none),
                         F.when(right & ~(left & (a == b)), block(level, b)).otherwise(none))
        a, b = a + left.cast("bigint"), b - right.cast("bigint")
        # Halving can make an empty range look full again, but not this one.
        return F.struct(F.when(a <= b, F.shiftright(a, 1)).otherwise(0).alias("first"), F.when(a <= b, F.shiftright(b, 1)).otherwise(-1).alias("last"),
                        taken.alias("blocks"))

    start = F.struct(first.alias("first"), last.alias("last"), none.alias("blocks"))
    return F.aggregate(levels, start, up)["blocks"]


def _from_blocks(local: DataFrame, group: list[str], p: Params) -> DataFrame:
    """Baselines from pooled blocks: a window is copied once per block size, not once per later window."""
    levels = F.sequence(F.lit(0), F.ceil(F.log2(p.history_windows.cast("double") + 1)).cast("int"))
    placed = local.withColumn("_k", floor_div(F.col(E), p.slide))
    entry = F.struct(F.col("_k").alias("place"), F.col("local_n").alias("n"), F.col("local_mean").alias("mean"), F.col("local_m2").alias("m2"))
    blocks = (placed.where("local_n > 0").withColumn("_level", F.explode(levels))
              .groupBy(*group, "_level", F.expr("shiftright(_k, _level)").alias("_block")).agg(F.array_sort(F.collect_list(entry)).alias("_h"))
              .select(*group, "_level", "_block", F.struct("_block", pooled(F.col("_h")).alias("m")).alias("_b")))
    wanted = placed.withColumn("_c", F.explode_outer(_covering(F.col("_k") - p.history_windows, F.col("_k") - 1, levels)))
    wanted = wanted.withColumn("_level", F.col("_c.level")).withColumn("_block", F.col("_c.block")).drop("_c", "_k")
    own = [E, "n_events", "local_n", "local_mean", "local_m2"]
    held = F.when(F.col("_b").isNotNull(), F.struct((F.col("_block") * F.expr("shiftleft(1L, _level)")).alias("place"), "_b.m.n", "_b.m.mean", "_b.m.m2"))
    found = (wanted.join(blocks, [*group, "_level", "_block"], "left")
             .groupBy(*group, *own).agg(F.array_sort(F.collect_list(held)).alias("_h")))
    return _with_baseline(found, group, "_h")


def _in_stretches(local: DataFrame, group: list[str], p: Params) -> DataFrame:
    """Every window with its place ``_k`` in its stretch ``_s``, and the last samples of
    a stretch also in the next one, as far as that one's windows look back."""
    stretch = lambda place: floor_div(place, F.lit(STRETCH))
    until = F.col("_k") + F.when(F.col("local_n") > 0, p.history_windows).otherwise(0)
    placed = local.select(*group, E, "n_events", "local_n", "local_mean", "local_m2", floor_div(F.col(E), p.slide).alias("_k"))
    return placed.withColumn("_s", F.explode(F.sequence(stretch(F.col("_k")), stretch(until)))).withColumn("_own", F.col("_s") == stretch(F.col("_k")))


def _directly(local: DataFrame, group: list[str], p: Params) -> DataFrame:
    """Baselines from the windows that stand before each one in its stretch."""
    # Histories of every length reach back equally far in these units, as a frame has one length for all rows.
    unit = floor_div(F.lit(_REACH), F.greatest(p.history_windows, F.lit(1)))
    before = Window.partitionBy(*group, "_s").orderBy(F.col("_k") * unit).rangeBetween(-_REACH, -1)
    entry = F.when(F.col("local_n") > 0, F.struct(F.col(E).alias("end"), F.col("local_n").alias("n"),
                                                  F.col("local_mean").alias("mean"), F.col("local_m2").alias("m2")))
    found = _in_stretches(local, group, p).withColumn("_h", F.collect_list(entry).over(before)).where("_own")
    return _with_baseline(found, group, "_h")


def finish_stats(joined: DataFrame, group: list[str]) -> DataFrame:
    """Unrounded statistics of every non-empty window from its own and its
    baseline moments."""
    gn = F.coalesce(F.col("global_n"), F.lit(0).cast("bigint"))
    ln = F.coalesce(F.col("local_n"), F.lit(0).cast("bigint"))
    return joined.select(
        *group, E, "n_events",
        gn.alias("global_n"),
        F.when(gn > 0, F.col("global_mean")).alias("global_mean"),
        sample_sd(gn, F.col("global_m2")).alias("global_sd"),
        ln.alias("local_n"),
        F.when(ln > 0, F.col("local_mean")).alias("local_mean"),
        sample_sd(ln, F.col("local_m2")).alias("local_sd"))
