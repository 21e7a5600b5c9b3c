"""Keyset pagination over tables and detection of missing id ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    try_add,
    when,
    zeroifnull,
)

from tillhouse.datasets import MAX_PAGE_SIZE, SALE_SCHEMA
from tillhouse.functions.money import coalesce_money_total, integer_divide
from tillhouse.operators.ordered import running_max, running_sum
from tillhouse.operators.rows import union_all
from tillhouse.operators.sales import get_latest_deliveries

DEFAULT_PAGE_SIZE = 10


def check_page_size(limit: int) -> int:
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} records, not {limit}")
    return limit


def get_catalog_page(
    catalog: DataFrame, key: str, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page by key, with ``position`` and the full catalog's ``total_items``."""
    page = catalog.orderBy(key).limit(check_page_size(limit))
    return page.withColumns(
        {
            "position": row_number().over(Window.orderBy(key)),
            "total_items": catalog.select(count("*")).scalar(),
        }
    )


def sales_page(
    feed: DataFrame, start_id: int = 1, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a page of the latest sale versions from ``start_id`` (inclusive), with ``next_start``.

    Ids are selected from the id column alone, so full rows are shuffled only for this page's sales.
    """
    if start_id < 1:
        raise ValueError(f"sale ids start at 1, not {start_id}")
    candidates = feed.filter(col("id") >= start_id)
    page_ids = (
        candidates.select("id").distinct().orderBy("id").limit(check_page_size(limit))
    )
    id_window = Window.orderBy("id")
    page_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return get_latest_deliveries(candidates.join(broadcast(page_ids), "id")).select(
        row_number().over(id_window).alias("position"),
        *SALE_SCHEMA.names,
        (F.max("id").over(page_window) + 1).alias("next_start"),
    )


def plan_sales_pages(
    lines: DataFrame, headers: DataFrame, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Split all sales into fixed-size pages by id, with control totals to verify each page."""
    numbered = running_sum(headers.select("id"), ["id"], {"sale_no": lit(1)})
    page_no = integer_divide(col("sale_no") - 1, check_page_size(page_size)) + 1
    sale_totals = lines.groupBy(col("sale_id").alias("id")).agg(
        count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    return (
        numbered.join(sale_totals, "id", "left")
        .groupBy(page_no.alias("page_no"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (F.max("id") + 1).alias("next_start"),
            count("*").cast("int").alias("sale_count"),
            zeroifnull(F.sum("lines")).alias("line_count"),
            coalesce_money_total(F.sum("amount")).alias("line_amount"),
        )
    )


def id_gaps(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find the gaps between the minimum and maximum sale id, and count the orphan lines in each.

    A gap may span billions of ids, so it is identified by its boundaries: the missing id just
    after a stored one and the missing id just before the next stored one.
    """
    offsets = headers.select("id", explode(lit([-1, 0, 1])).alias("step"))
    neighbours = offsets.select(try_add("id", "step").alias("id"), "step")
    missing_ids = (
        union_all([neighbours, lines.select(col("sale_id").alias("id"))])
        .groupBy("id")
        .agg(
            count_if(col("step") == 0).alias("stored"),
            bool_or(col("step") == 1).alias("opens"),
            bool_or(col("step") == -1).alias("closes"),
            count_if(col("step").isNull()).alias("lines"),
        )
        .filter((col("stored") == 0) & col("id").isNotNull())
    )
    gaps = (
        running_max(missing_ids, ["id"], {"gap_start": when(col("opens"), col("id"))})
        .groupBy("gap_start")
        .agg(
            F.max(when(col("closes"), col("id"))).alias("gap_end"),
            F.sum("lines").alias("orphan_lines"),
        )
        .dropna(subset=["gap_start", "gap_end"])
    )
    gap_size = (col("gap_end") - col("gap_start") + 1).alias("missing_ids")
    return gaps.select("gap_start", "gap_end", gap_size, "orphan_lines")
