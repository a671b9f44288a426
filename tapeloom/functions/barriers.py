"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(value: Column) -> Column:
    """Return `value` unchanged behind a predicate pushdown barrier. Use it as a top-level column.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference, and it
    infers such a filter from every `explode`. This can parse a JSON payload a dozen times. A filter cannot be
    pushed below the generator that produces its column, and exploding a single-element array adds no rows.
    """
    return F.explode_outer(F.array(value))
