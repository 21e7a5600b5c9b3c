"""Flatten nested sales into headers and lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, posexplode

from tillhouse.datasets import HEADERS, LINES
from tillhouse.functions.times import iso_instant
from tillhouse.operators.rows import get_latest_per_key


def extract_sale_headers(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one header row per sale, with or without lines, passing through ``extra_cols``."""
    return sales.select(*extra_cols, *HEADERS.payload.names)


def explode_sale_lines(sales: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``items`` into one row per line, numbered from 1 by position, without a shuffle."""
    return sales.select(
        *extra_cols, "id", posexplode("items").alias("index", "item")
    ).select(
        *extra_cols,
        col("id").alias("sale_id"),
        (col("index") + 1).alias("line_no"),
        "item.*"
    )


def full_join_lines_and_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Full outer join lines to headers, keeping orphan lines and headers without lines."""
    sales = headers.select(col("id").alias("sale_id"), *HEADERS.attributes)
    return lines.join(sales, "sale_id", "full").select(
        *LINES.keys, *HEADERS.attributes, *LINES.attributes
    )


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Drop duplicate deliveries. The feed is at-least-once, and duplicates are exact copies."""
    return feed.distinct()


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each sale with a non-null id."""
    return get_latest_per_key(
        feed.filter(col("id").isNotNull()), ["id"], ["delivery_no"]
    )


def merge_deliveries(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines and sale times that would result from upserting every delivery in order.

    Upserts never delete, so a sale redelivered with fewer lines keeps its stale trailing lines.
    """
    deliveries = feed.filter(col("id").isNotNull())
    headers = deliveries.groupBy("id").agg(
        max_by(iso_instant(col("datetime")), "delivery_no").alias("datetime")
    )
    lines = get_latest_per_key(
        explode_sale_lines(deliveries, "delivery_no"), LINES.keys, ["delivery_no"]
    )
    return lines.drop("delivery_no"), headers
