"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project the named columns so that downstream filters do not re-evaluate their expressions.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would reparse a file for every predicate on it. A generator blocks this predicate pushdown,
    and this one emits exactly one row per input row.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
