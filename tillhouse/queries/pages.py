"""Queries that paginate stored data the same way as the source API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import CATALOGS, HEADERS, LINES, MAX_PAGE_SIZE
from tillhouse.operators import paging
from tillhouse.operators.rows import union_labelled
from tillhouse.plans.cursor import FIRST_SALE_ID, start_id
from tillhouse.sources.snapshot import Snapshot


def keyset_page(
    spark: SparkSession, folder: str, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return the next page of sales from the stored cursor, ordered by ID."""
    snapshot = Snapshot(spark, folder)
    return paging.sales_page(
        snapshot.feed(), max(start_id(snapshot.state()), FIRST_SALE_ID), limit
    )


def catalog_page(
    spark: SparkSession, folder: str, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return the keys on the first page of each catalog, with the catalog's total record count."""
    snapshot = Snapshot(spark, folder)
    pages = {}
    for catalog in CATALOGS:
        keys = snapshot.silver(catalog).select(col(catalog.keys[0]).alias("record_key"))
        page = paging.get_catalog_page(keys, "record_key", limit)
        pages[catalog.name] = page.select("position", "record_key", "total_items")
    return union_labelled("catalog", pages)


def paginate_sales(
    spark: SparkSession, folder: str, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Split the full sales history into keyset pages with control totals for parallel backfill."""
    snapshot = Snapshot(spark, folder)
    return paging.plan_sales_pages(
        snapshot.silver(LINES), snapshot.silver(HEADERS), limit
    )
