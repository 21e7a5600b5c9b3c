"""Gold-layer models: two dimensions, the line-level sales fact, and the marts built on it.

Joins deliberately omit broadcast hints. Catalogs grow over time, so Spark broadcasts one only
while its measured size allows, and otherwise splits the skewed partitions of best-selling SKUs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    row_number,
    struct,
    trunc,
    when,
)

from tillhouse.datasets import INGESTION_TS, MONEY_TOTAL
from tillhouse.functions.labels import concat_key_columns
from tillhouse.functions.money import discount, mean_from_totals
from tillhouse.functions.times import local_date, utc_wall_time
from tillhouse.operators.rows import union_labelled

KPIS = ("total_units", "total_revenue", "avg_discount")


def dim_product(products: DataFrame) -> DataFrame:
    """Return one row per distinct product version, so key checks can detect duplicate keys."""
    return products.groupBy(
        col("product_sku").alias("product_id"), "description", "supplier", "unit_amount"
    ).agg(F.max(INGESTION_TS).alias("_last_ingestion_ts"))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per distinct customer version. Contact list order is significant."""
    return customers.groupBy("customer_id", "emails", "phone_numbers").agg(
        F.max(INGESTION_TS).alias("_last_ingestion_ts")
    )


def join_sale_headers(
    lines: DataFrame, headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the sale time and customer to each line. By default, drop lines without a header."""
    header_cols = [
        name for name in ("datetime", "customer_id") if name in headers.columns
    ]
    return lines.join(
        headers.select(col("id").alias("sale_id"), *header_cols), "sale_id", how
    )


def join_product_details(
    lines: DataFrame, products: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Add product details and ``discount_perc`` to each line, keeping lines with unknown SKUs."""
    catalog = products.select("product_sku", "description", "supplier", "unit_amount")
    discount_perc = discount(
        col("amount"), col("unit_amount"), col("quantity"), strict=strict
    )
    return lines.join(catalog, "product_sku", "left").withColumn(
        "discount_perc", discount_perc
    )


def sales_item(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    *extra_cols: str,
    strict: bool = False
) -> DataFrame:
    """Build the sales fact: one row per line that has a header, with ``extra_cols`` first.

    Discounts use the current list price, so a price change restates history. With ``strict``, a
    sold product priced at 0 fails the build instead of producing a null discount.
    """
    return fact_rows(
        join_product_details(
            join_sale_headers(lines, headers), products, strict=strict
        ),
        *extra_cols,
    )


def fact_rows(enriched_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Project lines joined with their header and product onto the published fact schema."""
    return enriched_lines.select(
        *extra_cols,
        concat_key_columns("sale_id", "line_no").alias("sales_item_id"),
        utc_wall_time("datetime").alias("sales_datetime"),
        col("amount").alias("item_amount"),
        "product_sku",
        col("quantity").cast("decimal(10,0)").alias("item_quantity"),
        col("description").alias("product_description"),
        "discount_perc",
    )


def calendar_day() -> Column:
    """Truncate ``sales_datetime`` to midnight UTC."""
    return col("sales_datetime").cast("date").cast("timestamp_ntz").alias("day")


def aggregate_kpis(fact: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate units, revenue and the unweighted mean of rounded discounts, ignoring nulls."""
    return fact.groupBy(*group_cols).agg(
        F.sum(col("item_quantity").cast("bigint"))
        .cast("decimal(20,0)")
        .alias("total_units"),
        F.sum("item_amount").alias("total_revenue"),
        avg("discount_perc").alias("avg_discount"),
    )


def mart_daily_kpis(fact: DataFrame) -> DataFrame:
    """Aggregate KPIs by day of month, so 15 January and 15 February share a row."""
    return aggregate_kpis(fact, dayofmonth("sales_datetime").alias("day"))


def sort_by_day(daily_kpis: DataFrame) -> DataFrame:
    """Sort and number the rows of the day-of-month mart (at most 32), with the null day last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("day")))
    return daily_kpis.withColumn("position", position).orderBy("position")


def mart_calendar_kpis(fact: DataFrame) -> DataFrame:
    """Aggregate KPIs by UTC date."""
    return aggregate_kpis(fact, calendar_day())


def mart_sales_by_customer(fact: DataFrame) -> DataFrame:
    """Aggregate KPIs by customer and UTC date. ``fact`` must include ``customer_id``."""
    return aggregate_kpis(fact, "customer_id", calendar_day())


def mart_local_day_kpis(fact: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate KPIs by calendar date in the shop's local time zone."""
    return aggregate_kpis(
        fact, local_date("sales_datetime", time_zone).alias("local_date")
    )


def mart_supplier_rollup(fact: DataFrame) -> DataFrame:
    """Roll up KPIs by supplier and month, by supplier, and overall. Requires ``supplier``.

    Avoids ``rollup``, which would triple every fact row and omit the grand total for empty input.
    """
    month = trunc(col("sales_datetime").cast("date"), "month").alias("month")
    monthly = aggregate_kpi_components(fact, "supplier", month)
    sums = [F.sum(name).alias(name) for name in monthly.columns[2:]]
    levels = {
        "month": monthly,
        "supplier": monthly.groupBy("supplier").agg(*sums),
        "total": monthly.agg(*sums),
    }
    return add_kpis(union_labelled("level", levels)).select(
        "level", "supplier", "month", *KPIS
    )


def aggregate_kpi_components(fact: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the KPIs' sums and counts, which, unlike a mean, can be added and retracted."""
    return fact.groupBy(*group_cols).agg(
        count("*").alias("line_count"),
        F.sum(col("item_quantity").cast("bigint")).alias("units_sum"),
        count("item_quantity").alias("units_count"),
        F.sum("item_amount").alias("revenue_sum"),
        count("item_amount").alias("revenue_count"),
        F.sum("discount_perc").alias("discount_sum"),
        count("discount_perc").alias("discount_count"),
    )


def add_kpis(components: DataFrame) -> DataFrame:
    """Add the three KPI columns, derived from their component sums and counts."""
    units = when(col("units_count") > 0, col("units_sum"))
    revenue = when(col("revenue_count") > 0, col("revenue_sum"))
    return components.withColumns(
        {
            "total_units": units.cast("decimal(20,0)"),
            "total_revenue": revenue.cast(MONEY_TOTAL),
            "avg_discount": mean_from_totals(
                col("discount_sum"), col("discount_count")
            ),
        }
    )


def diff_mart_versions(old_mart: DataFrame, new_mart: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` in either mart version with its new KPIs and change type."""
    before = old_mart.select(col(key).alias("old_key"), struct(*KPIS).alias("before"))
    after = new_mart.select(key, struct(*KPIS).alias("after"))
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("after").isNull(), "deleted")
        .when(col("before") == col("after"), "unchanged")
        .otherwise("updated")
    )
    return before.join(after, col("old_key").eqNullSafe(col(key)), "full").select(
        coalesce(key, "old_key").alias(key), "after.*", change_type.alias("change")
    )
