"""Helpers for algorithms that are written as Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])
