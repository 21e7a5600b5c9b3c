"""Generic DataFrame helpers for deduplication, skew joins, unions and incremental totals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tillhouse.functions.labels import any_of


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Uses an aggregate rather than a window: partial aggregation keeps one row per key in each task
    before the shuffle, so heavily duplicated keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(df.columns)


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Allow skew join optimization when an aggregate is joined on its grouping key.

    Spark splits a skewed join only if both sides come directly from a shuffle, but an aggregate on
    the join key needs no further shuffle. A no-op coalesce hides its partitioning to force one.
    """
    return aggregated.coalesce(2**31 - 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def adjust_totals(
    totals: DataFrame, key: str, add: DataFrame, retract: DataFrame
) -> DataFrame:
    """Compute ``totals + add - retract`` per key. Inputs must share their sum and count columns.

    Keys whose resulting measures are all zero or null are dropped.
    """
    measures = [field for field in totals.schema if field.name != key]
    negated = retract.select(key, *[(-col(m.name)).alias(m.name) for m in measures])
    adjusted = (
        union_all([totals, add, negated])
        .groupBy(key)
        .agg(*[F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures])
    )
    return adjusted.filter(any_of(col(m.name) != 0 for m in measures))
