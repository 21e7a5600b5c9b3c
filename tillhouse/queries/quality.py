"""Table-level and record-level data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMERS,
    DATASETS,
    FACT_SOURCES,
    LINES,
    PRODUCTS,
    METADATA_COLUMNS,
)
from tillhouse.operators import checks, models, validation
from tillhouse.operators.rows import union_labelled
from tillhouse.operators.sales import deduplicate_deliveries
from tillhouse.plans.screening import validate_raw_lines, write_valid_and_invalid
from tillhouse.sources.snapshot import Snapshot

REQUIRED_FACT_COLUMNS = (
    "sales_datetime",
    "item_amount",
    "item_quantity",
    "product_sku",
    "product_description",
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact row and column for each null in a required column."""
    lines, headers, products = map(Snapshot(spark, folder).silver, FACT_SOURCES)
    fact = models.sales_item(
        checks.incomplete_lines(lines, headers, products), headers, products
    )
    return checks.null_cells(fact, "sales_item_id", REQUIRED_FACT_COLUMNS)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find the duplicate keys gold would have if bronze batches were appended instead of merged."""
    keys = _read_unmerged_keys(Snapshot(spark, folder))
    return union_labelled(
        "model", {m: checks.repeated_values(keys[m], "key") for m in keys}
    )


def check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the six key checks as if bronze batches were appended instead of merged."""
    keys = _read_unmerged_keys(Snapshot(spark, folder))
    summary = union_labelled(
        "model", {m: checks.key_checks(keys[m], "key") for m in keys}
    )
    return summary.drop("rows_checked")


def _read_unmerged_keys(snapshot: Snapshot) -> dict[str, DataFrame]:
    return checks.unmerged_keys(*map(snapshot.bronze, (PRODUCTS, CUSTOMERS, LINES)))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan lines, headers without lines, and references to unknown products or customers."""
    return checks.broken_links(
        *map(Snapshot(spark, folder).silver, (*FACT_SOURCES, CUSTOMERS))
    )


def profile_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values and skew for every silver column."""
    snapshot = Snapshot(spark, folder)
    profiles = {
        f"silver_{d.name}": checks.profile(snapshot.silver(d)) for d in DATASETS
    }
    return union_labelled("table_name", profiles)


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid bronze products, quarantine the rest and return all with validation results."""
    snapshot = Snapshot(spark, folder)
    validated = validation.validate_products(snapshot.bronze(PRODUCTS))
    return write_valid_and_invalid(snapshot.restore(), "products", validated).drop(
        *METADATA_COLUMNS
    )


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid bronze customers, quarantine the rest and return all with validation results."""
    snapshot = Snapshot(spark, folder)
    validated = validation.validate_customers(snapshot.bronze(CUSTOMERS))
    return write_valid_and_invalid(snapshot.restore(), "customers", validated).drop(
        *METADATA_COLUMNS
    )


def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid deliveries, quarantine the rest and return the validation result for each."""
    snapshot = Snapshot(spark, folder)
    validated = validation.validate_sales(deduplicate_deliveries(snapshot.feed()))
    results = write_valid_and_invalid(snapshot.restore(), "sales", validated)
    return results.select("delivery_no", "id", "violations", "bad_lines", "is_valid")


def validate_landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or quarantine each raw product, customer and whole sale, and return the results."""
    snapshot = Snapshot(spark, folder)
    return validate_raw_lines(snapshot.restore(), snapshot.raw_lines())
