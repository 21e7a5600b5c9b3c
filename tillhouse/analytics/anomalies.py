"""Detect anomalous sales, such as point-of-sale errors and possible fraud.

Each sale is measured on several signals, and each metric is converted to a *surprisal*: -log10 of
the fraction of sales that are at least as extreme. A value of 2 means "one sale in a hundred" for
every signal, regardless of its distribution, so thresholds need no per-shop tuning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exp,
    floor,
    lit,
    ln,
    log10,
    log1p,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.datasets import INGESTION_TS
from tillhouse.functions.labels import all_matching_labels
from tillhouse.functions.money import coalesce_money_total
from tillhouse.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tillhouse.sources.scratch import materialize

SIGNALS = {
    "markdown": "the most money that one line gives away against its list price",
    "markup": "the most that one line charges above its list price",
    "refund": "the money paid out on lines with a negative amount",
    "quantity": "the line furthest above its product's usual quantity",
    "basket": "the number of lines",
    "total": "the gap between the stated total and the lines",
    "clock": "a date after, or long before, the load",
    "hour": "a quiet hour of the week",
}

# Bucket metrics by natural log with a width of 0.1, giving at most a few hundred buckets.
_STEPS_PER_E_FOLD = 10
_HOURS_PER_WEEK = 168
_BEST_SELLERS = 50_000


def unusual_sales(
    lines: DataFrame, headers: DataFrame, products: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Return every sale with its surprisal for each of ``SIGNALS`` and their sum as ``score``.

    ``reasons`` lists the signals at or above ``threshold``. Null metrics have zero surprisal.
    """
    sales = materialize(
        _compute_sale_metrics(headers, _compute_basket_metrics(lines, products))
    )
    surprisal_maps = materialize(_build_surprisal_maps(sales))
    surprisal_cols = {}
    for signal in SIGNALS:
        surprisal_map = (
            surprisal_maps.filter(col("signal") == signal).select("scale").scalar()
        )
        surprisal_cols[f"{signal}_surprise"] = zeroifnull(
            try_element_at(surprisal_map, signal)
        )

    flag_conditions = {
        signal: col(f"{signal}_surprise") >= threshold for signal in SIGNALS
    }
    return sales.withColumns(surprisal_cols).select(
        *sales.drop(*SIGNALS).columns,
        F.round(sum(map(col, surprisal_cols)), 3).alias("score"),
        all_matching_labels(flag_conditions).alias("reasons"),
        *surprisal_cols,
    )


def _with_product_baselines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``usual_quantity`` (geometric mean) and list price to each line.

    Baselines for the best sellers are broadcast to avoid join skew on these hot keys. Only lines
    for the remaining products may be shuffled.
    """
    usual_quantity = exp(avg(ln(col("quantity").cast("double")))).alias(
        "usual_quantity"
    )
    sku_stats = lines.groupBy("product_sku").agg(
        usual_quantity, count("*").alias("times_sold")
    )
    prices = products.filter(col("unit_amount") > 0).select(
        "product_sku", "unit_amount"
    )
    baselines = materialize(sku_stats.join(prices, "product_sku", "left"))
    sorted_counts = baselines.orderBy(desc("times_sold")).select("times_sold")
    cutoff_row = sorted_counts.offset(_BEST_SELLERS).first()
    is_hot_key = col("times_sold") > (cutoff_row.times_sold if cutoff_row else 0)
    hot_baselines = broadcast(baselines.filter(is_hot_key))
    tail_lines = lines.join(hot_baselines, "product_sku", "left_anti").join(
        baselines, "product_sku", "left"
    )
    return lines.join(hot_baselines, "product_sku").unionByName(tail_lines)


def _compute_basket_metrics(lines: DataFrame, products: DataFrame) -> DataFrame:
    quantity = col("quantity").cast("double")
    amount = col("amount")
    markup = amount - col("unit_amount") * quantity
    return (
        _with_product_baselines(lines, products)
        .groupBy(col("sale_id").alias("id"))
        .agg(
            count("*").alias("line_count"),
            F.sum(amount).alias("line_total"),
            F.max(-markup).alias("markdown"),
            F.max(markup).alias("markup"),
            F.sum(when(amount < 0, -amount.cast("double")).otherwise(0)).alias(
                "refund"
            ),
            F.max(F.abs(quantity) / col("usual_quantity") - 1).alias("quantity"),
        )
    )


def _compute_sale_metrics(headers: DataFrame, basket_metrics: DataFrame) -> DataFrame:
    sold_at = unix_seconds("datetime")
    lag = unix_seconds(INGESTION_TS) - sold_at
    # Weight a sale dated one minute after ingestion the same as one that arrived a day late.
    clock_error = when(lag < 0, -lag / 60).otherwise(lag / SECONDS_PER_DAY)
    line_total = coalesce_money_total("line_total")
    return headers.join(basket_metrics, "id", "left").select(
        "id",
        "datetime",
        "customer_id",
        "total_amount",
        zeroifnull("line_count").alias("line_count"),
        line_total.alias("line_total"),
        *[
            _log_bucket(col(name)).alias(name)
            for name in ("markdown", "markup", "refund", "quantity")
        ],
        _log_bucket(col("line_count")).alias("basket"),
        _log_bucket(F.abs(col("total_amount") - line_total)).alias("total"),
        _log_bucket(clock_error).alias("clock"),
        pmod(floor(sold_at / SECONDS_PER_HOUR), lit(_HOURS_PER_WEEK)).alias("hour"),
    )


def _log_bucket(metric: Column) -> Column:
    return when(metric <= 0, 0).otherwise(floor(log1p(metric) * _STEPS_PER_E_FOLD))


def _build_surprisal_maps(sales: DataFrame) -> DataFrame:
    """Map buckets to surprisal per signal. Higher buckets, or rarer hours, are more extreme."""
    severity = when(col("signal") == "hour", -col("count")).otherwise(col("step"))
    signal_window = Window.partitionBy("signal")
    tail_window = signal_window.orderBy(severity.desc())
    surprisal = log10(
        F.sum("count").over(signal_window) / F.sum("count").over(tail_window)
    )
    return (
        sales.unpivot([], list(SIGNALS), "signal", "step")
        .dropna()
        .groupBy("signal", "step")
        .count()
        .select("signal", struct("step", F.round(surprisal, 3)).alias("entry"))
        .groupBy("signal")
        .agg(map_from_entries(sort_array(collect_list("entry"))).alias("scale"))
    )
