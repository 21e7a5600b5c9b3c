"""Rebuild the change history of upserted tables from landed snapshots.

Every window runs after rows are reduced to one per key and file, so its partition size is bounded
by the number of snapshots, regardless of duplicate keys within them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from tillhouse.datasets import INGESTION_TS, Dataset
from tillhouse.functions.money import discount
from tillhouse.functions.times import iso_instant
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.rows import enable_skew_join, union_all, union_labelled


def build_scd2_history(landed: DataFrame, dataset: Dataset) -> DataFrame:
    """Build SCD Type 2 history, with each version valid until the next file that changes it.

    A file with conflicting rows for a key is ignored for that key. Reverting to an earlier state
    starts a new version. A key missing from a file is treated as unchanged.
    """
    keys = list(dataset.keys)
    state = struct(*dataset.attributes)
    consistent_states = (
        landed.dropna(subset=keys)
        .groupBy(*keys, "file_name")
        .agg(F.min(state).alias("state"), F.max(state).alias("other_state"))
        .filter(col("state") == col("other_state"))
    )
    file_window = Window.partitionBy(*keys).orderBy("file_name")
    is_new_version = ~col("state").eqNullSafe(lag("state").over(file_window))
    versions = (
        consistent_states.withColumn("starts", is_new_version)
        .withColumn("version_no", count_if("starts").over(file_window).cast("int"))
        .groupBy(*keys, "version_no", "state")
        .agg(F.min("file_name").alias("valid_from"), count("*").alias("times_seen"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(*keys).orderBy("version_no"))
    return versions.select(
        *keys,
        "version_no",
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "times_seen"
    )


def detect_contact_changes(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the emails and phone numbers added or removed per customer and file.

    A contact counts +1 in the snapshot that lists it and -1 in the customer's next snapshot, so
    unchanged contacts cancel out. The stored customers are the baseline before the first file.
    """
    landed_customers = landed.filter(col("customer_id").isNotNull())
    columns = ["customer_id", "emails", "phone_numbers"]
    snapshots = union_all(
        [landed_customers.select("file_name", *columns), customers.select(columns)]
    )
    file_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("file_name")
    )
    next_snapshots = (
        snapshots.select("customer_id", "file_name")
        .distinct()
        .select(
            struct("customer_id", "file_name").alias("snapshot"),
            lead("file_name").over(file_window).alias("next_file"),
        )
    )

    def explode_contacts(column: str) -> DataFrame:
        return snapshots.select(
            "customer_id", "file_name", explode(column).alias("contact")
        )

    contacts_by_kind = {
        "email": explode_contacts("emails"),
        "phone": explode_contacts("phone_numbers"),
    }
    contacts = (
        union_labelled("kind", contacts_by_kind)
        .filter(col("contact").isNotNull())
        .distinct()
    )
    deltas = stack(lit(2), "file_name", lit(1), "next_file", lit(-1))
    return (
        contacts.join(
            next_snapshots, struct("customer_id", "file_name") == col("snapshot")
        )
        .select("customer_id", "kind", "contact", deltas.alias("file_name", "sign"))
        .filter(col("file_name").isNotNull())
        .groupBy("customer_id", "file_name", "kind", "contact")
        .agg(F.sum("sign").alias("change"))
        .filter(col("change") != 0)
        .withColumn("change", when(col("change") > 0, "added").otherwise("removed"))
    )


def price_changes(landed: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Return one change event per SKU and file where the price differs from the previous one.

    ``known_prices`` holds the baseline ``product_sku`` and ``known_price`` before these files. If
    a file has multiple prices for a SKU, the maximum is used.
    """
    file_window = Window.partitionBy("product_sku").orderBy("file_name")
    return (
        landed.dropna(subset=["product_sku", "unit_amount"])
        .groupBy("product_sku", "file_name")
        .agg(F.max("unit_amount").alias("new_price"))
        .join(known_prices, "product_sku", "left")
        .withColumn(
            "old_price", coalesce(lag("new_price").over(file_window), "known_price")
        )
        .filter(~col("new_price").eqNullSafe(col("old_price")))
        .select("product_sku", "file_name", "old_price", "new_price")
    )


def compute_discounts_at_sale_time(
    landed_lines: DataFrame,
    landed_headers: DataFrame,
    landed_products: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Compute each landed line's discount against the list price known as of the sale time."""

    def select_prices(catalog: DataFrame, observed_at: Column) -> DataFrame:
        price = col("unit_amount").alias("list_price")
        return catalog.select("product_sku", observed_at.alias("sold_at"), price)

    ingested_at = col(INGESTION_TS)
    prices = select_prices(products, ingested_at).union(
        select_prices(landed_products, iso_instant(ingested_at))
    )
    sale_times = (
        landed_headers.groupBy(col("id").alias("sale_id"))
        .agg(F.min(iso_instant(col("datetime"))).alias("sold_at"))
        .filter(col("sold_at").isNotNull())
    )
    sale_lines = landed_lines.join(enable_skew_join(sale_times), "sale_id")
    discount_perc = discount(col("amount"), col("list_price"), col("quantity")).alias(
        "discount_perc"
    )
    return as_of_join(
        sale_lines, prices, "product_sku", "sold_at", "list_price"
    ).select(
        "file_name",
        "sale_id",
        "line_no",
        "product_sku",
        "sold_at",
        "list_price",
        discount_perc,
    )


def compute_restated_discounts(
    catalog_batch: DataFrame, products: DataFrame, sale_lines: DataFrame
) -> DataFrame:
    """Compute the mean discount at the old and new price for each SKU a catalog batch reprices."""
    repriced = (
        catalog_batch.filter(col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(F.max("unit_amount").alias("new_price"), count("*").alias("listings"))
        .filter(col("listings") == 1)
        .join(products, "product_sku", "left")
        .select("product_sku", col("unit_amount").alias("old_price"), "new_price")
        .filter(~col("new_price").eqNullSafe(col("old_price")))
    )

    def mean_discount(price_col: str) -> Column:
        return avg(discount(col("amount"), col(price_col), col("quantity")))

    discount_stats = (
        sale_lines.join(enable_skew_join(repriced), "product_sku")
        .groupBy("product_sku")
        .agg(
            count("*").alias("fact_lines"),
            mean_discount("old_price").alias("old_avg_discount"),
            mean_discount("new_price").alias("new_avg_discount"),
        )
    )
    return repriced.join(discount_stats, "product_sku", "left").fillna(0, "fact_lines")
