"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap `expr` so that downstream filters reference its result instead of inlining it.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    This duplicates work and can make the generated method too large for JIT compilation. Spark
    cannot push such a filter through a generator, so a single-row `explode` acts as a barrier.
    """
    return F.explode(F.array(expr))
