"""Display formatting for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Places kept before rounding for display. Means of values recorded to 0.01
# carry floating-point noise far below this (1410.875 may be computed as
# 1410.8749999999998); dropping it first keeps half-up rounding faithful.
NOISE_PLACES = 8


def round_half_up(x: Column, places: int = 2) -> Column:
    """``x`` rounded half up to ``places`` decimals after dropping float noise."""
    return F.round(F.round(x, NOISE_PLACES), places)


def two_decimals(x: Column) -> Column:
    """``x`` rounded half up to two places and printed with exactly two decimals.

    ``round`` works on the decimal form of the double, so 1.005 becomes 1.01;
    the already rounded value then prints without a second rounding step.
    """
    return F.format_string("%.2f", round_half_up(x, 2))
