"""Expressions for formatting composite keys and labeling rule violations."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, concat, lit, when


def concat_key_columns(first_col: str, *other_cols: str) -> Column:
    """Concatenate key columns with ``-``, returning null if any of them is null."""
    parts = [col(first_col).cast("string")]
    for name in other_cols:
        parts += [lit("-"), col(name).cast("string")]
    return concat(*parts)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in order. The array may be empty, never null."""
    return array_compact(
        array(*[when(cond, label) for label, cond in conditions.items()])
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    labels = [when(cond, label) for label, cond in conditions.items()]
    return coalesce(*labels, lit(otherwise))
