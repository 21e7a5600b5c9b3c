"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode_outer,
    spark_partition_id,
    trunc,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import from_units, to_units
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.rows import union_labelled

# 2 ** 15 registers give a standard error of 0.6%, and small counts are exact.
_HLL_PRECISION_BITS = 15
# The maximum normalized rank error is about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192
# The maximum count error is about 0.02% of the total row count.
_TRACKED_SKUS = 10_000
_MERGE_GROUPS = 256


def active_customers(headers: DataFrame) -> DataFrame:
    """Count sales and estimate distinct buyers by day, month and overall from daily sketches."""
    # Hash the IDs because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION_BITS)
    daily = (
        headers.dropna(subset=["customer_id", "datetime"])
        .groupBy(utc_date("datetime").alias("period_start"))
        .agg(count("*").alias("sale_count"), sketch.alias("buyers"))
    )
    rollups = [
        F.sum("sale_count").alias("sale_count"),
        hll_union_agg("buyers").alias("buyers"),
    ]
    monthly = daily.groupBy(trunc("period_start", "month").alias("period_start")).agg(
        *rollups
    )
    grains = {"day": daily, "month": monthly, "all": monthly.agg(*rollups)}
    return union_labelled("grain", grains).select(
        "grain",
        "period_start",
        zeroifnull("sale_count").alias("sale_count"),
        hll_sketch_estimate("buyers").alias("active_customers"),
    )


def discount_quantiles(
    priced_lines: DataFrame, percentiles: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate line discount percentiles per month. Each estimate is an observed value."""
    sketch = kll_sketch_agg_bigint(
        to_units(col("discount_perc")), _QUANTILE_SKETCH_SIZE
    )
    monthly = (
        priced_lines.filter(col("datetime").isNotNull())
        .groupBy(utc_month("datetime").alias("month"))
        .agg(count("discount_perc").alias("line_count"), sketch.alias("sketch"))
        .filter(col("line_count") > 0)
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([p / 100 for p in percentiles])
    )
    return monthly.select(
        "*", posexplode_outer(quantiles).alias("index", "units")
    ).select(
        "month",
        lit(list(percentiles))[col("index")].alias("percentile"),
        "line_count",
        from_units(col("units")).alias("discount"),
    )


def best_sellers(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return SKUs estimated to appear on at least ``min_share`` of all lines, with line counts.

    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    sketch = call_function("approx_top_k_accumulate", "product_sku", lit(_TRACKED_SKUS))
    combined_sketch = call_function(
        "approx_top_k_combine", "sketch", lit(_TRACKED_SKUS)
    )
    merged = (
        lines.filter(col("product_sku").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Group by a constant because an ungrouped merge fails on empty input.
        .groupBy(lit("all"))
        .agg(combined_sketch.alias("sketch"), F.sum("lines").alias("total_lines"))
    )
    top_skus = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return merged.select(
        inline(top_skus).alias("product_sku", "estimated_lines"), "total_lines"
    ).filter(col("estimated_lines") >= col("total_lines") * min_share)
