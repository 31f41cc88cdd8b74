"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression at every reference, and for every element inside a higher-order
    array function. Binding it to a lambda variable prevents both.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.size(split_words(F.coalesce(text, F.lit(""))))
