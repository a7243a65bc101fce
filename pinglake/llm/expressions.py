"""Helpers for operators that are written as Spark expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates expressions referenced in a lambda for every element, and may inline a column's entire
    expression there. Binding the value to a lambda variable makes each reference a simple lookup.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
