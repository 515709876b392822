"""Optimizer barrier that prevents repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use the result as a top-level column.

    Catalyst inlines a plain projection into every filter on its result, which would re-parse a string
    for each field that is tested. It does not inline through a generator.
    """
    return explode(array(expr))
