"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for ``withColumn`` so that it is evaluated only once per row.

    Predicate pushdown inlines a column's expression at every reference in the filter. Spark does
    not push a filter on an exploded column below the explode, so that acts as a barrier.
    """
    return explode_outer(array(expr))
