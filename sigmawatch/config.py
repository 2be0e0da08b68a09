"""Detector settings and their validation rules."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

SAMPLING_MODES = ("draws", "bernoulli", "all")

# Default number of ranking slices per pane (see DetectorConfig.rank_tick_s).
TICKS_PER_PANE = 64

# The message attached to every alert.
ALERT_MESSAGE = "Error - unexpected fluctuations."


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of one detector run.

    size_s / slide_s: sliding window length and step, in seconds; windows are
    half-open ``[start, start + size)`` with starts at multiples of the slide.
    ttl_s: history retention -- a window's baseline is the samples of the
    earlier windows that ended less than ``ttl_s`` before it.
    lateness_s: allowed out-of-order delay for streaming runs.
    ratio: share of a window's rows to draw; threshold: alert when the sample
    mean is more than this many baseline deviations from the baseline mean.
    sampling: ``draws`` (k = floor(ratio * n) positions drawn with
    replacement, repeats collapsed), ``bernoulli`` (each row kept with
    probability ratio) or ``all`` (no sampling).
    seed: seed of the reproducible hash; digits: rounding of the statistics.
    rank_tick_s: length of the time slices in which rows are ranked before
    their window positions are derived; it must divide the pane (the greatest
    common divisor of size and slide).  One slice of one series is ranked by
    one task, so the slice bounds the work of a task on a hot series.
    ``None`` cuts the pane into the largest number of equal slices up to
    ``TICKS_PER_PANE`` (64 for an hour pane: 56.25 s slices); a coarser tick
    gives a smaller offset table, a finer one spreads dense series further.
    """

    size_s: float = 10.0
    slide_s: float = 5.0
    ttl_s: float = 30.0
    lateness_s: float = 1.0
    ratio: float = 0.1
    threshold: float = 3.0
    digits: int = 4
    sampling: str = "draws"
    seed: int = 42
    rank_tick_s: float | None = None

    @property
    def size_us(self) -> int:
        return int(round(self.size_s * 1_000_000))

    @property
    def slide_us(self) -> int:
        return int(round(self.slide_s * 1_000_000))

    @property
    def ttl_us(self) -> int:
        return int(round(self.ttl_s * 1_000_000))

    @property
    def pane_us(self) -> int:
        return math.gcd(self.size_us, self.slide_us)

    @property
    def tick_us(self) -> int:
        if self.rank_tick_s is None:
            return self.pane_us // pane_slices(self.pane_us)
        tick = int(round(self.rank_tick_s * 1_000_000))
        if tick <= 0 or self.pane_us % tick:
            raise ValueError("rank_tick_s must divide the pane (gcd of size and slide)")
        return tick

    @property
    def history_windows(self) -> int:
        """How many earlier windows can lie within the retention."""
        return max(0, -(-self.ttl_us // self.slide_us) - 1)

    def validate(self) -> "DetectorConfig":
        reason = validation_reason(self.size_s, self.slide_s, self.ttl_s,
                                   self.ratio, self.sampling)
        if reason:
            raise ValueError(f"invalid detector settings: rule '{reason}' fails")
        return self

    def with_(self, **changes) -> "DetectorConfig":
        return replace(self, **changes)


def pane_slices(pane_us: int, most: int = TICKS_PER_PANE) -> int:
    """The largest number of equal whole-microsecond slices, up to ``most``,
    that a pane of ``pane_us`` microseconds can be cut into."""
    return max(d for d in range(1, most + 1) if pane_us % d == 0)


def validation_reason(size_s, slide_s, ttl_s, ratio, sampling) -> str | None:
    """First parameter rule that fails, or None.

    The rules, in order: 'slide' needs 0 < slide <= size; 'history' needs
    ttl > slide; 'ratio' needs 0 <= ratio <= 1; 'sampling' needs a known mode.
    """
    if not (0 < slide_s <= size_s):
        return "slide"
    if not ttl_s > slide_s:
        return "history"
    if not (0 <= ratio <= 1):
        return "ratio"
    if sampling not in SAMPLING_MODES:
        return "sampling"
    return None


# Second-scale settings for fast metrics: 10 s windows every 5 s, 30 s history.
REFERENCE = DetectorConfig()

# Settings for the hour-scale monitoring of gauge series.
HOURLY = DetectorConfig(size_s=7200, slide_s=3600, ttl_s=21600, lateness_s=345600)
