"""Helpers for Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluated once: Spark recomputes subexpressions inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
