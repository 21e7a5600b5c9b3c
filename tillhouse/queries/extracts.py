"""Queries that extract data from the source API into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.datasets import (
    BATCH_ID,
    CUSTOMERS,
    HEADERS,
    LINES,
    PRODUCTS,
    METADATA_COLUMNS,
    Dataset,
)
from tillhouse.operators import envelopes, sales
from tillhouse.operators.cursor_chain import follow_cursor, build_page_links
from tillhouse.plans import cursor, extract
from tillhouse.queries import RUN_TIME
from tillhouse.sources.scratch import materialize
from tillhouse.sources.snapshot import Snapshot


def extract_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each recorded product snapshot as a bronze batch and return its rows with metadata."""
    return _extract_catalog(Snapshot(spark, folder), PRODUCTS)


def extract_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each recorded customer snapshot and return its bronze rows with nested contacts."""
    return _extract_catalog(Snapshot(spark, folder), CUSTOMERS)


def _extract_catalog(snapshot: Snapshot, catalog: Dataset) -> DataFrame:
    lake = snapshot.restore()
    batch_names = extract.extract_catalog(snapshot.api(), lake, catalog)
    bronze_df = extract.read_landed(lake, catalog, batch_names)
    return bronze_df.select(*catalog.payload.names, "extra_fields", *METADATA_COLUMNS)


def ingest_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest sales incrementally and return headers left-joined to lines, with the new cursor."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.restore(state=True)
    extract.ingest_sales(snapshot.api(), lake, RUN_TIME)
    headers = extract.read_landed(lake, HEADERS, lake.bronze(HEADERS).batches())
    lines = extract.read_landed(lake, LINES, lake.bronze(LINES).batches())
    line_columns = ["line_no", *LINES.attributes]
    next_start = lit(cursor.get_stored_cursor(lake.state().read())).cast("bigint")
    return (
        headers.join(
            lines.select(col("sale_id").alias("id"), *line_columns), "id", "left"
        )
        .withColumn("next_start", next_start)
        .select(*HEADERS.payload.names, *line_columns, "next_start", BATCH_ID)
    )


def fetch_sales_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch nested sales from every page starting at the cursor, without deduplicating."""
    snapshot = Snapshot(spark, folder)
    start_id = cursor.start_id(snapshot.state())
    return extract.fetch_sales(snapshot.api(), snapshot.restore(), start_id)


def flatten_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write each feed delivery to bronze as a header and numbered lines, and return the lines."""
    snapshot = Snapshot(spark, folder)
    deliveries = materialize(sales.deduplicate_deliveries(snapshot.feed()))
    metadata_columns = extract.land_sales(
        snapshot.restore(), deliveries, RUN_TIME
    ).stamps
    return sales.explode_sale_lines(deliveries, "delivery_no").select(
        "*", *metadata_columns
    )


def sale_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header of each feed delivery, including deliveries with no lines."""
    deliveries = sales.deduplicate_deliveries(Snapshot(spark, folder).feed())
    return sales.extract_sale_headers(deliveries, "delivery_no")


def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the outcome of each recorded API call, distinguishing empty pages from errors."""
    pages = envelopes.parse_envelopes(Snapshot(spark, folder).responses())
    return pages.select(
        "response_id", "endpoint", "outcome", "record_count", "total_items"
    )


def api_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize API call outcomes and record counts by endpoint and day."""
    return envelopes.summarize_daily_health(
        envelopes.parse_envelopes(Snapshot(spark, folder).responses())
    )


def catalog_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Count the source records missing from each catalog snapshot."""
    pages = envelopes.parse_envelopes(Snapshot(spark, folder).responses())
    return envelopes.compute_catalog_shortfall(pages)


def replay_cursor_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Replay pagination over the recorded pages, from the cursor until the chain first breaks."""
    snapshot = Snapshot(spark, folder)
    links = build_page_links(envelopes.parse_envelopes(snapshot.responses()))
    return follow_cursor(links, cursor.start_id(snapshot.state()))
