"""Month-over-month revenue variance analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, when

from tillhouse.functions.money import coalesce_money_total, prorate
from tillhouse.functions.times import utc_month


def revenue_bridge(sales_lines: DataFrame) -> DataFrame:
    """Decompose the revenue change from the previous calendar month into five effects.

    A product sold in both months has a volume effect at its previous average price, and the
    remainder is its price effect. Other products count as gained or lost. Lines without a product,
    amount or positive quantity have no price and go into ``other_effect``. The effects sum exactly
    to the total change. Months without lines are omitted.
    """
    sku = when(col("amount").isNotNull() & (col("quantity") > 0), col("product_sku"))
    monthly = (
        sales_lines.filter(col("datetime").isNotNull())
        .groupBy(utc_month("datetime").alias("month"), sku.alias("sku"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("revenue"),
        )
    )
    month_over_month = (
        monthly.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(add_months("month", col("months_ago")).alias("month"), "sku")
        .agg(
            *[
                F.max(when(col("months_ago") == lag, col(metric))).alias(
                    prefix + metric
                )
                for lag, prefix in enumerate(["", "previous_"])
                for metric in ("lines", "units", "revenue")
            ]
        )
    )
    current = col("revenue")
    previous = col("previous_revenue")
    volume_effect = prorate(
        previous, col("units") - col("previous_units"), col("previous_units")
    )
    product_effects = {
        "volume_effect": volume_effect,
        "price_effect": current - previous - volume_effect,
        "gained_effect": when(previous.isNull(), current),
        "lost_effect": when(current.isNull(), -previous),
    }
    is_product = col("sku").isNotNull()
    metrics = {
        "revenue": current,
        "previous_revenue": previous,
        **{name: when(is_product, effect) for name, effect in product_effects.items()},
        "other_effect": when(
            ~is_product, coalesce_money_total(current) - coalesce_money_total(previous)
        ),
    }
    totals = [
        coalesce_money_total(F.sum(expr)).alias(name) for name, expr in metrics.items()
    ]
    bridge = month_over_month.groupBy("month").agg(
        *totals, F.sum("lines").alias("lines")
    )
    return bridge.filter(col("lines") > 0).drop("lines")
