"""Numeric expressions that safely handle null, NaN and infinite values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*columns: Column | str) -> Column:
    """Return true where every column is finite, and false or null otherwise."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return reduce(operator.and_, (F.abs(column) < math.inf for column in columns))


def finite_or_null(column: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(column), column)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(column, F.lit(None))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def truncate_to_long(column: Column) -> Column:
    """Truncate a double toward zero, returning null if it is not finite or would overflow a 64-bit integer."""
    return F.when((column >= -(2.0**63)) & (column < 2.0**63), column.cast("long"))
