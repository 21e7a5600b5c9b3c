"""Product sales analytics. ``sales_lines`` holds line items with their sale's ``datetime``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    unix_date,
    zeroifnull,
)

from tillhouse.datasets import MONEY_TOTAL
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import MONEY_SCALE_FACTOR, coalesce_money_total, to_units
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.ordered import running_sum
from tillhouse.sources.scratch import materialize

# Upper bound of each class as a cumulative percentage of revenue. The remainder is class C.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def top_products_by_month(
    sales_lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top SKUs by revenue and their prior-month rank, even beyond ``top_n``.

    To avoid fully sorting each month, the top SKUs come from a per-task top-k, and the previous
    rank is computed by counting the SKUs that ranked at least as high in the previous month.
    """
    monthly = materialize(
        sales_lines.dropna(subset=["product_sku", "amount", "datetime"])
        .groupBy(utc_month("datetime").alias("month"), "product_sku")
        .agg(F.sum("amount").alias("revenue"))
    )
    rank_window = Window.partitionBy("month").orderBy(desc("revenue"), "product_sku")
    ranked = monthly.withColumn("rank", row_number().over(rank_window))
    top_skus = materialize(ranked.filter(col("rank") <= top_n))

    prior_month = monthly.withColumn("month", add_months("month", 1))
    comparison_skus = prior_month.toDF("month", "rival", "rival_revenue")
    ranks_at_or_above = (col("rival_revenue") > col("revenue")) | (
        (col("rival_revenue") == col("revenue")) & (col("rival") <= col("product_sku"))
    )
    # Both broadcast DataFrames have at most `top_n` rows per month.
    prior_revenues = prior_month.join(
        broadcast(top_skus), ["month", "product_sku"], "left_semi"
    )
    prior_ranks = (
        comparison_skus.join(broadcast(prior_revenues), "month")
        .groupBy("month", "product_sku")
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_rank"))
    )
    return (
        top_skus.join(prior_ranks, ["month", "product_sku"], "left")
        .join(products, "product_sku", "left")
        .select(
            "month", "rank", "product_sku", "description", "revenue", "previous_rank"
        )
    )


def rolling_sales(
    sales_lines: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily units and revenue per SKU, with rolling totals over ``window_days``.

    Windows span calendar days. Lines are pre-aggregated by day, so even a high-volume SKU has at
    most one row per day in its window.
    """
    daily = (
        sales_lines.dropna(subset=["product_sku", "datetime"])
        .groupBy("product_sku", utc_date("datetime").alias("sale_date"))
        .agg(
            zeroifnull(F.sum("quantity")).alias("units"),
            coalesce_money_total(F.sum("amount")).alias("revenue"),
        )
    )
    sku_window = Window.partitionBy("product_sku").orderBy("day_no")
    rolling_totals = {}
    for days in window_days:
        frame = sku_window.rangeBetween(1 - days, 0)
        rolling_totals[f"units_{days}d"] = F.sum("units").over(frame)
        rolling_totals[f"revenue_{days}d"] = (
            F.sum("revenue").over(frame).cast(MONEY_TOTAL)
        )
    return (
        daily.withColumn("day_no", unix_date("sale_date"))
        .withColumns(rolling_totals)
        .drop("day_no")
    )


def revenue_classes(sales_lines: DataFrame) -> DataFrame:
    """Assign ABC classes to SKUs with positive revenue by the share of higher-ranked SKUs."""
    revenues = materialize(
        sales_lines.filter(col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(F.sum("amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    total = revenues.select(F.sum("revenue").cast(MONEY_TOTAL)).scalar()
    ranked = running_sum(
        revenues,
        [desc("revenue"), "product_sku"],
        {"rank": lit(1), "cumulative_revenue": col("revenue")},
    ).withColumn("cumulative_revenue", col("cumulative_revenue").cast(MONEY_TOTAL))
    preceding_revenue = col("cumulative_revenue") - col("revenue")
    conditions = {
        name: preceding_revenue * 100 < total * pct
        for name, pct in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.withColumn(
        "revenue_class", first_matching_label(conditions, otherwise="C")
    )


def discount_response(priced_lines: DataFrame, min_observations: int = 30) -> DataFrame:
    """Fit ``quantity = intercept + slope * discount`` per SKU by ordinary least squares.

    Free lines and lines sold at more than twice the list price are excluded. The fit uses exact
    integer sums, so it is independent of row order and stays accurate when discounts barely vary.
    """
    x = col("x")
    y = col("quantity").cast("bigint")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = (
        priced_lines.withColumn("x", evaluate_once(to_units(col("discount_perc"))))
        .filter((x >= -MONEY_SCALE_FACTOR) & (x < MONEY_SCALE_FACTOR))
        .groupBy("product_sku")
        .agg(
            count("*").alias("observations"),
            *[
                F.sum(term.cast("decimal(20,0)")).alias(name)
                for name, term in terms.items()
            ],
        )
    )

    def scaled_cov(a: str, b: str) -> Column:
        return (col("observations") * col(a + b) - col(a) * col(b)).cast("double")

    xx = scaled_cov("x", "x")
    xy = scaled_cov("x", "y")
    yy = scaled_cov("y", "y")
    return sums.filter((col("observations") >= min_observations) & (xx > 0)).select(
        "product_sku",
        "observations",
        ((col("y") - xy / xx * col("x")) / col("observations")).alias("intercept"),
        (xy / xx * MONEY_SCALE_FACTOR).alias("slope"),
        try_divide(xy * xy, xx * yy).alias("r_squared"),
    )
