"""Deterministic averages that do not depend on row order.

The mean of a few two-decimal speeds is often an exact rounding tie, where the last bit of a
floating-point sum determines the rounding direction. Each value is therefore split into whole
thousandths, which sum exactly, and a remainder that is zero at sensor precision.
The two sums can also be stored and updated incrementally.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, get, rint, shiftright, when

_MAX_SPLIT_MAGNITUDE = 1e6


def to_thousandths(value: Column) -> Column:
    """Return the nearest whole number of thousandths, or 0 for very large or infinite values."""
    return when(F.abs(value) < _MAX_SPLIT_MAGNITUDE, rint(value * 1000)).otherwise(0.0)


def remainder(value: Column) -> Column:
    """Return the residual not captured by ``to_thousandths``."""
    return value - to_thousandths(value) / 1000


def mean_from_sums(
    thousandths_sum: Column, remainder_sum: Column, count: Column
) -> Column:
    """Compute the mean from the two sums and ``count``, rounded half up to two decimal places."""
    return F.round(thousandths_sum / (count * 1000) + remainder_sum / count, 2)


def rounded_mean(value: Column) -> Column:
    """Return an aggregate for the arithmetic mean, rounded half up to two decimal places."""
    return mean_from_sums(
        F.sum(to_thousandths(value)), F.sum(remainder(value)), F.count(value)
    )


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even sizes."""
    size = array_size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
