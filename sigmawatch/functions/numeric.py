"""Numeric helpers: rounding and deviations with the detector's edge rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Places kept before the final rounding; this absorbs floating-point noise of
# sums and merges, so a mean that is exactly a half in decimal (95.14825)
# rounds away from zero however its double was computed.
PRE_ROUND_DIGITS = 9


def round_half_up(col: Column, digits: int = 4) -> Column:
    """Round to ``digits`` places with halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.00005
    becomes 1.0001, as decimal rounding of the printed value would.  The
    value is first rounded to ``PRE_ROUND_DIGITS`` places, so results differ
    from rounding the exact double only within 5e-10 of a half.  NULL stays
    NULL.
    """
    return F.round(F.round(col, PRE_ROUND_DIGITS), digits)


def sample_sd(n: Column, m2: Column) -> Column:
    """Standard deviation with divisor n - 1 from a count and a sum of squared
    deviations: 0 for one value, NULL for none."""
    return (F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
            .when(n == 1, F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))
