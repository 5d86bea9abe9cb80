"""Sum and ratio expressions shared by all reports."""

from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def zero_if_null(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def total(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return zero_if_null(F.sum(col))


def totals(*col_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in col_names]


def sum_columns(cols: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, cols)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def safe_divide(numerator_col: str, denominator_col: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(
        F.col(denominator_col) > 0, F.col(numerator_col) / F.col(denominator_col)
    )
