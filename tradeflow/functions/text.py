"""Text matching with the model's case-insensitive collation.

Names are compared ignoring case and trailing spaces, as a case-insensitive SQL collation
does for ``=``: the comparison key is ``lower(rtrim(name))``.  Pattern tests lower both
sides and test the stored text, so leading spaces still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.money import col_of


def name_key(c) -> Column:
    """Equality key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col_of(c)))


def equals_ignoring_case(c, value: str) -> Column:
    return name_key(c) == F.lit(value.rstrip(" ").lower())


def contains_ignoring_case(c, needle: str) -> Column:
    return F.lower(col_of(c)).contains(needle.lower())


def starts_with_ignoring_case(c, prefix: str) -> Column:
    return F.lower(col_of(c)).startswith(prefix.lower())


def bracket_label(c) -> Column:
    """Text between the first ``(`` and the next ``)`` after it; NULL without such a pair.

    ``Corner Shop (Milltown, XX)`` gives ``Milltown, XX``.
    """
    s = col_of(c)
    open_at = F.instr(s, "(")
    close_at = F.call_function("locate", F.lit(")"), s, open_at + 1)
    return F.when((open_at > 0) & (close_at > 0), s.substr(open_at + 1, close_at - open_at - 1))


def right_aligned(c, width: int = 10) -> Column:
    """A number right-aligned in ``width`` characters; longer ones are written in full."""
    text = col_of(c).cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))
