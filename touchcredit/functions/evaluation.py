"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(col: Column | str) -> Column:
    """Evaluate the expression once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines projected expressions into filters, so a parser would be re-evaluated
    for every reference, and ahead of cheaper filters. Spark never inlines generator output, so
    ``explode`` acts as an optimisation barrier.
    """
    return explode(array(col))
