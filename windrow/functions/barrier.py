"""Predicate pushdown barrier that prevents filters from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Project expressions as columns through a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which re-evaluates
    them at every reference. Filters on a generator's output columns are not pushed down.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
