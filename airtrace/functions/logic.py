"""Helpers for combining predicates and checking doubles for null, NaN and infinity."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import isnan


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_present(value: Column) -> Column:
    """Check that a value is neither null nor NaN.

    Spark orders NaN above all numbers, so ``> 0`` alone does not filter it out.
    """
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN; null for null input.

    Uses a range check to allow Parquet predicate pushdown.
    """
    return (value > -math.inf) & (value < math.inf)
