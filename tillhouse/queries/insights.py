"""Product and customer analytics: reports, approximate aggregates and predictive models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    customers,
    estimates,
    predictions,
    products,
    revenue,
)
from tillhouse.analytics.recommendations import recommend
from tillhouse.datasets import CUSTOMERS, HEADERS, LINES, PRODUCTS
from tillhouse.operators.models import join_product_details, join_sale_headers
from tillhouse.sources.snapshot import Snapshot

# Default training cutoffs. Sales at or after the cutoff are held out for evaluation.
FORECAST_CUTOFF = datetime(2025, 6, 2, tzinfo=timezone.utc)
CUSTOMER_CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top ten products by revenue, with their previous month's rank."""
    snapshot = Snapshot(spark, folder)
    return products.top_products_by_month(
        _read_sold_lines(snapshot), snapshot.silver(PRODUCTS)
    )


def rolling_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's daily sales with trailing 7-day and 28-day totals."""
    return products.rolling_sales(_read_sold_lines(Snapshot(spark, folder)))


def product_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return products.revenue_classes(_read_sold_lines(Snapshot(spark, folder)))


def discount_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of line quantity on discount for each product."""
    snapshot = Snapshot(spark, folder)
    return products.discount_response(
        join_product_details(*map(snapshot.silver, (LINES, PRODUCTS)))
    )


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose monthly revenue change into volume, price and gained or lost product effects."""
    return revenue.revenue_bridge(_read_sold_lines(Snapshot(spark, folder)))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs sold together at least five times, with confidence and lift."""
    return baskets.compute_pair_lift(
        baskets.Baskets.of(Snapshot(spark, folder).silver(LINES))
    )


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of 2-4 products with at least five baskets and 0.1% support."""
    return baskets.frequent_sets(
        baskets.Baskets.of(Snapshot(spark, folder).silver(LINES))
    )


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for every known customer."""
    return customers.compute_rfm_scores(
        *map(Snapshot(spark, folder).silver, (LINES, HEADERS, CUSTOMERS))
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase."""
    return customers.cohort_retention(Snapshot(spark, folder).silver(HEADERS))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into five segments by frequency, spend and basket size."""
    return customers.segments(*map(Snapshot(spark, folder).silver, (LINES, HEADERS)))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer identities by clustering accounts that share an email or phone number."""
    return customers.identity_clusters(Snapshot(spark, folder).silver(CUSTOMERS))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyer counts per day, per month and overall."""
    return estimates.active_customers(Snapshot(spark, folder).silver(HEADERS))


def approx_discount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly line discount quantiles to show the spread that the mean alone hides."""
    snapshot = Snapshot(spark, folder)
    return estimates.discount_quantiles(
        join_product_details(_read_sold_lines(snapshot), snapshot.silver(PRODUCTS))
    )


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return products on roughly 0.5% or more of sale lines, with estimated line counts."""
    return estimates.best_sellers(Snapshot(spark, folder).silver(LINES))


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast weekly units per product for the four weeks starting at the cutoff."""
    return predictions.weekly_demand(_read_sold_lines(Snapshot(spark, folder)), cutoff)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: datetime = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten catalog products per customer, excluding their purchases before the cutoff."""
    snapshot = Snapshot(spark, folder)
    return recommend(_read_sold_lines(snapshot), snapshot.silver(PRODUCTS), cutoff)


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: datetime = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days of the cutoff."""
    return predictions.repeat_purchase(Snapshot(spark, folder).silver(HEADERS), cutoff)


def _read_sold_lines(snapshot: Snapshot) -> DataFrame:
    return join_sale_headers(snapshot.silver(LINES), snapshot.silver(HEADERS))
