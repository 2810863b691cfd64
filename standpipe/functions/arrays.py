"""Helpers for working with array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Spark evaluates it only once per row.

    The optimizer may inline a regular expression into the filters and array lambdas that use it,
    which would re-parse a file for each of its cells. Generators are never inlined.
    """
    return F.explode(F.array(value))


def collect_array_union(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. Use only on bounded-size groups."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
