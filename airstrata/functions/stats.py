"""Averages computed from exact decimal sums.

``avg`` over a decimal column rounds its result to a fixed scale before it is
turned into a double; summing exactly and dividing once as double gives the
correctly rounded mean, the same in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-NULL values as double; NULL when there are none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def avg_from_state(total: Column, n: Column) -> Column:
    """Mean from a kept exact sum and non-NULL count."""
    return F.try_divide(total.cast("double"), n.cast("double"))
