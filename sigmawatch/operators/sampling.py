"""Reproducible window samples.

``draws``: a window of n rows, ordered by (time, id),
makes ``k = floor(ratio * n)`` draws of positions ``H(seed, series, end, j) %
n`` for ``j = 0..k-1``; the rows at the distinct drawn positions form the
sample.  Positions need each row's rank within its window.  Ranking every
window separately would sort every row twice (each row lies in two windows)
and put a dense window in one task, so rows are ranked once within *ticks*
(time slices that tile every window: the pane, gcd(size, slide), or a finer
divisor).  A first pass counts the rows of each tick, and a window's drawn positions are
located in its list of tick counts.  The second pass brings draws and rows together by (series, tick).
So the rows are shuffled twice, once with their times and ids only, however many
windows contain them, and one window spreads over many tasks.

Draws are generated in blocks of at most ``Params.block`` per row, so a very
large window's draws are produced by many tasks rather than one.

``bernoulli`` keeps a row when ``H(seed, series, end, id) % 10^6 < ratio *
10^6``; ``all`` keeps every row.  Both need no ranking: they are a filter
inside the window aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigmawatch.functions.hashing import hash_parts
from sigmawatch.operators.params import Params, floor_div
from sigmawatch.operators.windows import E, T, draw_quota, window_ends
from sigmawatch.session import shuffle_tasks

ID = "_id"
TICK = "_tick"
RANK_IN_TICK = "_r"


def series_text(keys: list[str]) -> Column:
    """The series part of the hash: key values joined by ':', '' without keys."""
    if not keys:
        return F.lit("")
    return F.concat_ws(":", *[F.col(k).cast("string") for k in keys])


def in_ticks(rows: DataFrame, p: Params) -> DataFrame:
    return rows.withColumn(TICK, floor_div(F.col(T), p.tick))


def window_ticks(ticked: DataFrame, group: list[str], p: Params, drop_copies: bool = False) -> DataFrame:
    """Row count ``_n`` of every non-empty window, and its ticks with their counts in order of time."""
    if drop_copies:
        ticked = ticked.select(*group, TICK, T, ID).repartition(*group, TICK).distinct()
    counts = ticked.groupBy(*group, TICK).agg(F.count(F.lit(1)).alias("_c"))
    # Dealt out first: lists do not get smaller by being put together in two steps.
    placed = counts.withColumn(E, F.explode(window_ends(F.col(TICK) * p.tick, p))).repartition(*group, E)
    return placed.groupBy(*group, E).agg(F.sum("_c").alias("_n"), F.array_sort(F.collect_list(F.struct(TICK, "_c"))).alias("_ticks"))


def _locate(position: Column) -> Column:
    """The tick that holds a window's ``position``, and the rank there."""
    at = lambda rank, tick: F.struct(rank.alias(RANK_IN_TICK), tick.cast("bigint").alias(TICK))

    def step(found, tick):
        here = found[RANK_IN_TICK] < tick["_c"]
        return (F.when(found[TICK].isNotNull(), found).when(here, at(found[RANK_IN_TICK], tick[TICK]))
                .otherwise(at(found[RANK_IN_TICK] - tick["_c"], F.lit(None))))

    return F.aggregate("_ticks", at(position, F.lit(None)), step)


def draws(windows: DataFrame, group: list[str], keys: list[str], p: Params) -> DataFrame:
    """Every window's draws as (tick, rank in tick), repeats included, and one row of rank -1 that draws nothing."""
    block = F.lit(p.block).cast("bigint")
    quota = windows.withColumn("_k", draw_quota(F.col("_n"), p.ratio)).withColumn("_ticks", F.when(F.col("_k") > 0, F.col("_ticks")))
    last = floor_div(F.greatest(F.col("_k") - 1, F.lit(0)), block)
    blocks = quota.withColumn("_b", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    blocks = blocks.repartition(shuffle_tasks(windows.sparkSession), *group, E, "_b")
    first = F.when(F.col("_b") == 0, F.lit(-1)).otherwise(F.col("_b") * block)
    each = blocks.withColumn("_j", F.explode(F.sequence(first, F.least((F.col("_b") + 1) * block, F.col("_k")) - 1)))
    pos = F.pmod(hash_parts(p.seed, series_text(keys), F.col(E), F.col("_j")), F.col("_n"))
    nothing = F.struct(F.lit(-1).cast("bigint").alias(RANK_IN_TICK), floor_div(F.col(E) - p.size, p.tick).alias(TICK))
    found = each.withColumn("_at", F.when(F.col("_j") < 0, nothing).otherwise(_locate(pos)))
    return found.select(*group, E, "_n", f"_at.{TICK}", f"_at.{RANK_IN_TICK}")


def drawn_rows(ticked: DataFrame, drawn: DataFrame, group: list[str], drop_copies: bool = False) -> DataFrame:
    """The rows of every window's sample, with the window's end and row count, and one row without time, id and value per window.

    Rows and draws of a tick meet in one task, where each draw takes the row of its rank.
    With ``drop_copies``, rows that repeat an id are passed over; copies agree in series and time.
    """
    # Asked for outright: rows that come from a join on the series would otherwise be ranked where
    # that join left them, a whole series in one task.
    both = ticked.unionByName(drawn, allowMissingColumns=True).repartition(*group, TICK)
    tick, is_row = Window.partitionBy(*group, TICK), F.col(E).isNull()
    by_time, by_rank = tick.orderBy(T, ID), tick.orderBy(RANK_IN_TICK, E)
    repeats = lambda order, *columns: F.coalesce(F.lag(F.struct(*columns)).over(order).eqNullSafe(F.struct(*columns)), F.lit(False))
    counts = is_row & ~repeats(by_time, T, ID) if drop_copies else is_row
    upto = lambda order: order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = both.withColumn("_counts", counts).withColumn(
        RANK_IN_TICK, F.when(is_row, F.sum(F.col("_counts").cast("bigint")).over(upto(by_time)) - 1).otherwise(F.col(RANK_IN_TICK)))
    row = F.last(F.when(is_row, F.struct(T, ID, "value")), ignorenulls=True).over(upto(by_rank))
    met = (ranked.where(~is_row | F.col("_counts")).withColumn("_row", row)
           .withColumn("_again", repeats(by_rank, RANK_IN_TICK, E)))
    return met.where(~is_row & ~F.col("_again")).select(*group, E, "_n", "_row.*")


def bernoulli_keep(keys: list[str], p: Params, id_col: str = ID) -> Column:
    """True when the reproducible coin keeps the row in window ``_e``."""
    h = hash_parts(p.seed, series_text(keys), F.col(E), F.col(id_col))
    return F.pmod(h, F.lit(1_000_000)) < p.ratio * F.lit(1_000_000.0)
