"""Sliding-window assignment and window counts.

Windows are half-open ``[start, start + size)`` with starts at multiples of
the slide from the epoch, so a row at time t lies in the windows whose index
m satisfies ``floor((t - size) / slide) < m <= floor(t / slide)``.  The
assignment is one ``explode`` per row (two windows at the default 2:1 ratio),
a narrow operation inside whole-stage code generation; no shuffle is needed
until rows are grouped by window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmawatch.operators.params import Params, floor_div

T = "_t"      # event time in epoch microseconds
E = "_e"      # window end in epoch microseconds


def window_ends(t: Column, p: Params) -> Column:
    """Array of the ends (microseconds) of every window containing time t."""
    lo = floor_div(t - p.size, p.slide) + 1
    hi = floor_div(t, p.slide)
    return F.transform(F.sequence(lo, hi), lambda m: m * p.slide + p.size)


def explode_windows(df: DataFrame, p: Params) -> DataFrame:
    """One row per input row and window containing it, with column ``_e``."""
    return df.withColumn(E, F.explode(window_ends(F.col(T), p)))


def to_ts(col: Column) -> Column:
    return F.timestamp_micros(col)


def draw_quota(n: Column, ratio: Column) -> Column:
    """k = floor(ratio * n), the product in double precision."""
    return F.floor(ratio * n.cast("double")).cast("bigint")
