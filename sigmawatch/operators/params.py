"""Detector parameters as column expressions.

A run with fixed settings uses literals, which Catalyst folds into the plan.
A run where every series carries its own settings (per-profile monitoring)
uses columns instead; those columns are then carried through every grouping
as extra keys.  They are functions of the series, so they never split a
group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from sigmawatch.config import DetectorConfig


@dataclass
class Params:
    size: Column          # window length, microseconds
    slide: Column         # window step, microseconds
    ttl: Column           # history retention, microseconds
    pane: Column          # greatest common divisor of size and slide, microseconds
    tick: Column          # ranking slice, microseconds; divides the pane
    ratio: Column
    seed: Column
    threshold: Column
    sampling: str | Column
    digits: int = 4
    carry: list[str] = field(default_factory=list)
    block: int = 100_000  # draws generated per task-sized block
    longest_history: int | None = None  # windows in a history, where all rows share it

    @staticmethod
    def of(config: DetectorConfig) -> "Params":
        config.validate()
        # Microsecond settings are BIGINT whatever their size: a 10-minute
        # window would otherwise be an INT literal, and size + ttl overflows.
        return Params(size=_us(config.size_us), slide=_us(config.slide_us),
                      ttl=_us(config.ttl_us), pane=_us(config.pane_us), tick=_us(config.tick_us),
                      ratio=F.lit(float(config.ratio)), seed=_us(int(config.seed)),
                      threshold=F.lit(float(config.threshold)), sampling=config.sampling,
                      digits=config.digits, longest_history=config.history_windows)

    @staticmethod
    def from_columns(size_us: str, slide_us: str, ttl_us: str, pane_us: str, tick_us: str, ratio: str,
                     seed: str, threshold: str, sampling: str, digits: int = 4) -> "Params":
        names = [size_us, slide_us, ttl_us, pane_us, tick_us, ratio, seed, threshold, sampling]
        return Params(size=F.col(size_us), slide=F.col(slide_us), ttl=F.col(ttl_us),
                      pane=F.col(pane_us), tick=F.col(tick_us), ratio=F.col(ratio), seed=F.col(seed),
                      threshold=F.col(threshold), sampling=F.col(sampling), digits=digits,
                      carry=names)

    @property
    def history_windows(self) -> Column:
        """Number of earlier window ends p with 0 < e - p < ttl."""
        return floor_div(self.ttl + self.slide - 1, self.slide) - 1


def _us(value: int) -> Column:
    return F.lit(int(value)).cast("bigint")


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of BIGINT microsecond values (also below zero)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def pane_tick_column(pane: Column, most: int) -> Column:
    """``pane`` cut into the largest number of equal slices up to ``most``
    (the column form of ``config.pane_slices``)."""
    slices = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.lit(most).cast("bigint")),
                         F.lit(1).cast("bigint"),
                         lambda acc, d: F.when(F.pmod(pane, d) == 0, d).otherwise(acc))
    return (pane / slices).cast("bigint")


def gcd_column(a: Column, b: Column) -> Column:
    """Greatest common divisor of two positive BIGINT columns (Euclid, bounded)."""
    start = F.struct(a.cast("bigint").alias("x"), b.cast("bigint").alias("y"))
    steps = F.sequence(F.lit(1), F.lit(92))
    result = F.aggregate(
        steps, start,
        lambda acc, _: F.when(acc["y"] == 0, acc).otherwise(
            F.struct(acc["y"].alias("x"), F.pmod(acc["x"], acc["y"]).alias("y"))))
    return result["x"]
