"""Decimal money helpers.

Money stays decimal end to end so that sums do not depend on partition order.
Spark's ``round`` on decimals rounds half away from zero, which is the rounding
every report uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def money(col: Column | str, precision: int = 38, scale: int = 2) -> Column:
    """Cast to a wide decimal money type without rounding beyond ``scale``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(precision, scale))


def round_half_up(col: Column | str, scale: int = 2, precision: int = 38) -> Column:
    """Round half away from zero to ``scale`` places and fix the decimal type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale).cast(DecimalType(precision, scale))


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` with decimal precision, NULL when ``count`` is 0.

    ``avg`` on decimals rounds to six places first, which can move a later
    two-place rounding by a cent. Dividing a decimal(30, scale) sum by the count
    keeps at least ten places, enough for exact half-up rounding of a mean over
    fewer than ten billion rows. ``scale`` is the scale of ``total``.
    """
    return F.try_divide(total.cast(DecimalType(28, scale)), count.cast(DecimalType(19, 0)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of money sums with fourteen decimal places; NULL when the
    denominator is 0 or NULL."""
    den = denominator.cast(DecimalType(24, 2))
    return F.try_divide(numerator.cast(DecimalType(24, 2)), F.when(den != 0, den))


def share_pct(part: Column, whole: Column, scale: int = 2, precision: int = 10) -> Column:
    """100 * part / whole rounded half away from zero; NULL when ``whole`` is 0."""
    return round_half_up(ratio(part.cast(DecimalType(22, 2)) * F.lit(100), whole), scale, precision)
