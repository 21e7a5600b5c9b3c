"""Skew-resistant running totals, exact percentiles and as-of joins.

Spark processes each window partition in one task, or the whole table if the window is
unpartitioned. These operators instead range-partition rows evenly, splitting large groups as
needed. Each partition is scanned independently, then combined with the carry from earlier ones.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.rows import enable_skew_join, union_all
from tillhouse.sources.scratch import materialize


def running_sum(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    values: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of each of ``values`` per group, including the current row.

    The running sum of 1 is the row number. ``order_cols`` must have no ties within a group.
    """
    return _scan(
        df, order_cols, values, group_cols, F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def running_max(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    values: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative maximum of each of ``values``, ignoring nulls. See ``running_sum``."""
    return _scan(df, order_cols, values, group_cols, F.max, greatest)


def _scan(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    ranged = df.repartitionByRange(*group_cols, *order_cols)
    partitioned = materialize(ranged.withColumn("_slice", spark_partition_id()))
    join_key = struct("_slice", *group_cols)

    totals = partitioned.groupBy("_slice", *group_cols).agg(
        *[agg_fn(v).alias(n) for n, v in values.items()]
    )
    carry_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        join_key.alias("_piece"),
        struct(*[agg_fn(name).over(carry_window).alias(name) for name in values]).alias(
            "_carry"
        ),
        count("*").over(carry_window).alias("_earlier_slices"),
    ).filter(col("_earlier_slices") > 0)

    local_window = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Repartition by id: hashing would assign several ranges to some tasks and leave others idle.
    balanced = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), "_slice"
    )
    local_scan = balanced.withColumns(
        {name: agg_fn(value).over(local_window) for name, value in values.items()}
    )
    # Only a partition's first group can span earlier partitions, so each has at most one carry.
    joined = local_scan.join(broadcast(carries), join_key == col("_piece"), "left")
    cumulative_cols = {
        name: combine_fn(col(name), col("_carry")[name]).cast(
            local_scan.schema[name].dataType
        )
        for name in values
    }
    return joined.withColumns(cumulative_cols).select(*df.columns, *values)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at rank ``ceil(quantile * n)`` of each group's ``n`` sorted non-null values."""
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_counts = running_sum(
        value_counts, [value_col], {"_reached": col("count")}, group_cols
    )
    group_key = struct(*group_cols)
    group_sizes = cumulative_counts.groupBy(group_key.alias("_group")).agg(
        F.max("_reached").alias("_size")
    )

    def compute_quantile(quantile: Fraction) -> Column:
        meets_rank = (
            col("_reached") * quantile.denominator >= col("_size") * quantile.numerator
        )
        return F.min(when(meets_rank, col(value_col)))

    return (
        cumulative_counts.join(
            enable_skew_join(group_sizes), group_key == col("_group")
        )
        .groupBy(*group_cols)
        .agg(
            *[
                compute_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ]
        )
    )


def as_of_join(
    df: DataFrame, observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add the latest ``value_col`` observed for each row's ``key`` at or before its ``time_col``.

    Both DataFrames must have ``key`` and ``time_col``. Timestamp ties resolve to the maximum value.
    The cost is one sort of the observations and distinct lookups, with no Cartesian product.
    """
    valid_observations = observations.filter(
        col(time_col).isNotNull() & col(value_col).isNotNull()
    )
    timeline = (
        union_all(
            [
                valid_observations.select(key, time_col, value_col),
                df.select(key, time_col),
            ]
        )
        .filter(col(key).isNotNull())
        .groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    observation = when(col(value_col).isNotNull(), struct(time_col, value_col))
    forward_filled = running_max(timeline, [time_col], {"_known": observation}, [key])
    lookup = forward_filled.select(
        key, time_col, col("_known")[value_col].alias(value_col)
    )
    return df.join(lookup, [key, time_col], "left").select(*df.columns, value_col)
