"""Exact money arithmetic.

Money columns are ``decimal(18,2)``.  Line values multiply a price by an integer
quantity and stay decimal, and sums are widened to ``decimal(38,2)`` so that a total over
billions of lines neither overflows nor loses cents.  A NULL price adds nothing to a sum;
a sum whose every input is NULL is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)
RATE = DecimalType(18, 3)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(quantity="quantity", unit_price="unit_price") -> Column:
    """``unit_price * quantity`` as an exact decimal."""
    return (col_of(unit_price).cast(MONEY) * col_of(quantity).cast("int")).cast(TOTAL)


def money_sum(c) -> Column:
    """Sum of money values as ``decimal(38,2)``."""
    return F.sum(col_of(c)).cast(TOTAL)


def round_half_up(c, scale: int, precision: int = 38) -> Column:
    """Round a decimal half up to ``scale`` digits and give it a fixed decimal type."""
    return F.round(col_of(c), scale).cast(DecimalType(precision, scale))


def decimal_mean(total, count, scale: int = 6, precision: int = 22) -> Column:
    """Mean of decimals from a partial sum and count, rounded half up.

    Reports aggregate lines per invoice before joining, so a mean is carried as a sum and
    a count and divided only at the end; the division stays decimal.
    """
    total, count = col_of(total), col_of(count)
    return F.when(count > 0, round_half_up(total.cast(DecimalType(38, 2)) / count.cast("decimal(20,0)"),
                                           scale, precision))
