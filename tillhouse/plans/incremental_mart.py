"""Incrementally refresh the calendar mart, matching a full rebuild while joining only changed lines.

The mart stores its KPI components (sums and counts) and the silver versions they reflect. A refresh
reads only the silver key ranges containing newly loaded sales, subtracts those sales' previous
contribution and adds their current one. Only a price change requires a full scan of the lines, as
it restates the product's whole history; old and new discounts are computed in the same pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillhouse.datasets import FACT_SOURCES
from tillhouse.functions.money import discount
from tillhouse.functions.times import utc_date
from tillhouse.operators import models
from tillhouse.operators.rows import adjust_totals, union_all
from tillhouse.sources.key_ranges import build_key_range_filter
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize

MART = "incremental_calendar_kpis"


def refresh_calendar_mart(lake: Lakehouse) -> DataFrame:
    """Refresh the mart from silver and return a per-day diff against its previous version.

    Falls back to a full rebuild on the first refresh or after a silver table was replaced.
    """
    mart = lake.gold(MART)
    tables = [lake.silver(dataset) for dataset in FACT_SOURCES]
    current_versions = [table.version() for table in tables]
    current = [table.read(version) for table, version in zip(tables, current_versions)]
    previous_versions = mart.marks().get("silver_versions", [])
    changes = [
        table.written_between(*version_range)
        for table, *version_range in zip(tables, previous_versions, current_versions)
    ]

    if changes and all(df is not None for df in changes):
        previous = [
            table.read(version) for table, version in zip(tables, previous_versions)
        ]
        components = _apply_incremental_changes(
            mart.read().drop(*models.KPIS), changes, previous, current
        )
    else:
        components = _compute_daily_components(*current)

    new_mart = models.add_kpis(components)
    old_mart = mart.read() if previous_versions else new_mart.limit(0)
    mart.replace(new_mart, marks={"silver_versions": current_versions})
    return models.diff_mart_versions(old_mart, mart.read(), "day")


def _compute_daily_components(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    return models.aggregate_kpi_components(
        models.sales_item(lines, headers, products), models.calendar_day()
    )


def _apply_incremental_changes(
    components: DataFrame,
    changes: list[DataFrame],
    previous: list[DataFrame],
    current: list[DataFrame],
) -> DataFrame:
    """Update the daily KPI components for the rows loaded since the last refresh.

    ``changes``, ``previous`` and ``current`` each hold lines, headers and products, in that order.
    """
    changed_sale_ids = materialize(
        changes[0].select("sale_id").union(changes[1].select("id")).distinct()
    )
    in_key_range = build_key_range_filter(changed_sale_ids, "sale_id")
    additions = [_compute_sales_contribution(changed_sale_ids, in_key_range, *current)]
    price_changes = materialize(
        _detect_price_changes(changes[2], previous[2], current[2])
    )
    if not price_changes.isEmpty():
        additions.append(
            _compute_discount_restatement(price_changes, changed_sale_ids, *current[:2])
        )
    return adjust_totals(
        components,
        "day",
        union_all(additions),
        _compute_sales_contribution(changed_sale_ids, in_key_range, *previous),
    )


def _compute_sales_contribution(
    sale_ids: DataFrame,
    in_key_range: Column,
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute the daily KPI components for ``sale_ids`` only."""
    pruned_headers = headers.withColumn("sale_id", col("id")).filter(in_key_range)
    matched_lines = lines.filter(in_key_range).join(sale_ids, "sale_id", "left_semi")
    return _compute_daily_components(
        matched_lines, pruned_headers.join(sale_ids, "sale_id", "left_semi"), products
    )


def _detect_price_changes(
    loaded_products: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    def select_prices(products: DataFrame, alias: str) -> DataFrame:
        matched_products = products.join(loaded_products, "product_sku", "left_semi")
        return matched_products.select("product_sku", col("unit_amount").alias(alias))

    prices = select_prices(current, "new_price").join(
        select_prices(previous, "old_price"), "product_sku", "left"
    )
    return prices.filter(~col("new_price").eqNullSafe(col("old_price")))


def _compute_discount_restatement(
    price_changes: DataFrame,
    changed_sale_ids: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
) -> DataFrame:
    """Compute daily discount deltas caused by price changes, excluding ``changed_sale_ids``."""
    repriced_lines = lines.join(price_changes, "product_sku").join(
        changed_sale_ids, "sale_id", "left_anti"
    )
    discounts = {
        name: discount(col("amount"), col(f"{name}_price"), col("quantity"))
        for name in ("old", "new")
    }
    return (
        models.join_sale_headers(repriced_lines.withColumns(discounts), headers)
        .groupBy(utc_date("datetime").cast("timestamp_ntz").alias("day"))
        .agg(
            (zeroifnull(F.sum("new")) - zeroifnull(F.sum("old"))).alias("discount_sum"),
            (count("new") - count("old")).alias("discount_count"),
        )
    )
