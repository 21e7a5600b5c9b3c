"""Audits and analyses of a lakehouse's silver tables, stored in its ``reports`` layer."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    anomalies,
    baskets,
    customers,
    estimates,
    freshness,
    predictions,
    products,
    revenue,
)
from tillhouse.analytics.recommendations import recommend
from tillhouse.datasets import DATASETS
from tillhouse.operators import checks, models, paging, reconcile
from tillhouse.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class ReportInputs:
    """The four silver tables and the as-of timestamp for predictions."""

    products: DataFrame
    customers: DataFrame
    headers: DataFrame
    lines: DataFrame
    now: datetime

    @property
    def sold(self) -> DataFrame:
        return models.join_sale_headers(self.lines, self.headers)

    @property
    def week_start(self) -> datetime:
        today = self.now.astimezone(timezone.utc).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        return today - timedelta(days=today.weekday())

    def priced(self, lines: DataFrame) -> DataFrame:
        return models.join_product_details(lines, self.products)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "broken_links": lambda s: checks.broken_links(
        s.lines, s.headers, s.products, s.customers
    ),
    "total_mismatches": lambda s: reconcile.total_mismatches(s.lines, s.headers),
    "discount_coverage": lambda s: reconcile.discount_coverage(
        s.lines, s.headers, s.products
    ),
    "id_gaps": lambda s: paging.id_gaps(s.lines, s.headers),
    "stale_trailing_lines": lambda s: reconcile.stale_trailing_lines(
        s.lines, s.headers
    ),
    "double_bookings": lambda s: reconcile.double_bookings(s.lines, s.headers),
    "overstated_revenue": lambda s: reconcile.overstated_revenue(s.lines, s.headers),
    "misspelled_skus": lambda s: reconcile.misspelled_skus(s.lines, s.products),
    "late_arrivals": lambda s: freshness.late_arrivals(s.headers),
    "unusual_sales": lambda s: anomalies.unusual_sales(s.lines, s.headers, s.products),
    "top_products": lambda s: products.top_products_by_month(s.sold, s.products),
    "rolling_sales": lambda s: products.rolling_sales(s.sold),
    "revenue_classes": lambda s: products.revenue_classes(s.sold),
    "revenue_bridge": lambda s: revenue.revenue_bridge(s.sold),
    "discount_response": lambda s: products.discount_response(s.priced(s.lines)),
    "basket_pairs": lambda s: baskets.compute_pair_lift(baskets.Baskets.of(s.lines)),
    "frequent_sets": lambda s: baskets.frequent_sets(baskets.Baskets.of(s.lines)),
    "customer_value": lambda s: customers.compute_rfm_scores(
        s.lines, s.headers, s.customers
    ),
    "cohort_retention": lambda s: customers.cohort_retention(s.headers),
    "segments": lambda s: customers.segments(s.lines, s.headers),
    "identity_clusters": lambda s: customers.identity_clusters(s.customers),
    "active_customers": lambda s: estimates.active_customers(s.headers),
    "discount_quantiles": lambda s: estimates.discount_quantiles(s.priced(s.sold)),
    "best_sellers": lambda s: estimates.best_sellers(s.lines),
    "weekly_demand": lambda s: predictions.weekly_demand(s.sold, s.week_start),
    "repeat_purchase": lambda s: predictions.repeat_purchase(s.headers, s.now),
    "recommendations": lambda s: recommend(s.sold, s.products, s.now),
}


def publish_report(lake: Lakehouse, name: str, run_ts: datetime) -> DataFrame:
    """Compute the named report from ``REPORTS``, overwrite its table and return the result."""
    inputs = ReportInputs(
        **{d.name: lake.silver(d).read() for d in DATASETS}, now=run_ts
    )
    table = lake.table("reports", name)
    table.replace(REPORTS[name](inputs))
    return table.read()
