"""Key-range filters that prune stored rows by a batch's keys, and batch rows by the stored keys."""

from collections.abc import Sequence
from heapq import nlargest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import IntegralType

from tillhouse.sources.scratch import materialize

_MAX_RANGES = 32
_MAX_BUCKETS = 10_000
_MAX_INTERVALS = 100_000


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` value in ``df`` with few false positives.

    A batch contains mostly new ids plus some redelivered old ones, so a single range would span
    nearly everything. Instead, the ids are grouped into coarse buckets and the widest gaps between
    buckets are excluded. String keys have no measurable gaps, so they use a single range.
    """
    min_max = [F.min(key).alias("low"), F.max(key).alias("high")]
    if not isinstance(df.schema[key].dataType, IntegralType):
        return col(key).between(*map(lit, df.agg(*min_max).first()))

    for shift_bits in range(10, 64, 6):
        buckets = df.dropna(subset=key).groupBy(
            shiftright(col(key).cast("long"), shift_bits)
        )
        ranges = sorted(buckets.agg(*min_max).limit(_MAX_BUCKETS + 1).collect())
        if len(ranges) <= _MAX_BUCKETS:
            break
    if not ranges:
        return lit(False)
    indices = range(1, len(ranges))
    splits = nlargest(
        _MAX_RANGES - 1, indices, key=lambda i: ranges[i].low - ranges[i - 1].high
    )
    gaps = [(ranges[i - 1].high, ranges[i].low) for i in sorted(splits)]
    return col(key).between(ranges[0].low, ranges[-1].high) & _is_outside_gaps(
        gaps, key
    )


def filter_to_stored_key_ranges(
    df: DataFrame,
    stored_df: DataFrame,
    key: str,
    min_key: int | str,
    max_key: int | str,
) -> DataFrame:
    """Drop the rows of ``df`` whose ``key`` falls in a wide gap between the keys of ``stored_df``.

    The stored keys span ``min_key`` to ``max_key``. With multiple id sequences or an outlier, new
    ids can fall within that span without being near any stored id. String keys are not filtered.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df
    shift_bits = ((max_key - min_key) // _MAX_INTERVALS).bit_length()
    bucket = shiftright(col(key).cast("long"), shift_bits).alias("_stretch")
    # Materialize the buckets so Spark knows they are small enough to broadcast, avoiding a shuffle.
    buckets_df = materialize(stored_df.select(bucket).distinct())
    return (
        df.select("*", bucket)
        .join(buckets_df, "_stretch", "left_semi")
        .drop("_stretch")
    )


def _is_outside_gaps(gaps: Sequence[tuple[int, int]], key: str) -> Column:
    """Check that ``key`` is in none of the sorted gaps. Uses binary search, as it runs per row."""
    if not gaps:
        return lit(True)
    middle = len(gaps) // 2
    gap_start, gap_end = gaps[middle]
    below = (col(key) <= gap_start) & _is_outside_gaps(gaps[:middle], key)
    above = (col(key) >= gap_end) & _is_outside_gaps(gaps[middle + 1 :], key)
    return below | above
