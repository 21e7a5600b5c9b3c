"""Change history of products, prices and contacts across bronze snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.datasets import CUSTOMERS, FACT_SOURCES, HEADERS, LINES, PRODUCTS
from tillhouse.operators import history
from tillhouse.operators.models import join_sale_headers
from tillhouse.sources.snapshot import Snapshot


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of products, using file names as validity bounds."""
    return history.build_scd2_history(
        Snapshot(spark, folder).bronze(PRODUCTS), PRODUCTS
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of customer contacts, using file names as validity bounds."""
    return history.build_scd2_history(
        Snapshot(spark, folder).bronze(CUSTOMERS), CUSTOMERS
    )


def customer_contact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails and phone numbers added or removed per customer and snapshot."""
    snapshot = Snapshot(spark, folder)
    return history.detect_contact_changes(
        snapshot.bronze(CUSTOMERS), snapshot.silver(CUSTOMERS)
    )


def discount_at_sale_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bronze sale line's discount against the list price as of the sale time."""
    snapshot = Snapshot(spark, folder)
    bronze_dfs = map(snapshot.bronze, FACT_SOURCES)
    return history.compute_discounts_at_sale_time(
        *bronze_dfs, snapshot.silver(PRODUCTS)
    )


def price_change_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how loading the latest catalog batch would restate each product's past discounts."""
    snapshot = Snapshot(spark, folder)
    bronze_df = snapshot.bronze(PRODUCTS)
    latest_batch = bronze_df.filter(
        col("file_name") == bronze_df.select(F.max("file_name")).scalar()
    )
    sale_lines = join_sale_headers(snapshot.silver(LINES), snapshot.silver(HEADERS))
    return history.compute_restated_discounts(
        latest_batch, snapshot.silver(PRODUCTS), sale_lines
    )
