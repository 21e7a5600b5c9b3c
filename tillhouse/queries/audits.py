"""Audits of silver sales for missing, duplicate, stale and late-arriving records."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import anomalies, freshness
from tillhouse.datasets import FACT_SOURCES, HEADERS, LINES, PRODUCTS
from tillhouse.operators import paging, reconcile
from tillhouse.plans.cursor import start_id
from tillhouse.sources.snapshot import Snapshot


def reconcile_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales whose header total differs from the line total used by the marts."""
    return reconcile.total_mismatches(*_read_sales_tables(Snapshot(spark, folder)))


def discount_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines per month by discount outcome, including the reasons for a missing discount."""
    return reconcile.discount_coverage(
        *map(Snapshot(spark, folder).silver, FACT_SOURCES)
    )


def sale_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale id ranges that are missing from silver and should be refetched."""
    return paging.id_gaps(*_read_sales_tables(Snapshot(spark, folder)))


def stale_trailing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines that still count as revenue although their sale was resent without them."""
    return reconcile.stale_trailing_lines(*_read_sales_tables(Snapshot(spark, folder)))


def corrections_below_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected or missing sales below the cursor, which incremental ingestion skips."""
    snapshot = Snapshot(spark, folder)
    cursor = start_id(snapshot.state())
    return reconcile.find_missed_corrections(
        snapshot.feed(), cursor, *_read_sales_tables(snapshot)
    )


def double_booked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate sales that were recorded under a new id."""
    return reconcile.double_bookings(*_read_sales_tables(Snapshot(spark, folder)))


def revenue_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily revenue overstatement from duplicate sales and stale trailing lines."""
    return reconcile.overstated_revenue(*_read_sales_tables(Snapshot(spark, folder)))


def misspelled_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return unknown SKUs on sale lines, with their total amount and likely product match."""
    return reconcile.misspelled_skus(
        *map(Snapshot(spark, folder).silver, (LINES, PRODUCTS))
    )


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion lag and the number of restated sale dates for each load date."""
    return freshness.late_arrivals(Snapshot(spark, folder).silver(HEADERS))


def unusual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Score each sale for anomalies in its prices, quantities, basket, total and timing."""
    return anomalies.unusual_sales(*map(Snapshot(spark, folder).silver, FACT_SOURCES))


def _read_sales_tables(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    return snapshot.silver(LINES), snapshot.silver(HEADERS)
