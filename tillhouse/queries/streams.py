"""Queries that run each streaming job until it has processed all of the snapshot's data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import CUSTOMERS, HEADERS, LINES, PRODUCTS, Dataset
from tillhouse.operators.sales import full_join_lines_and_headers
from tillhouse.plans import cursor, extract
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.sales_archive import SalesArchive
from tillhouse.sources.snapshot import Snapshot
from tillhouse.streaming import fact, loads, prices, quarantine, sales_source, totals
from tillhouse.streaming.micro_batches import run_until_drained, running

MICRO_BATCHES = 3


def stream_sales_source(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream recorded sales into a table, starting at the cursor, one id range per micro-batch."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore()
    start_id = cursor.start_id(snapshot.state())
    archive, paging_options = _prepare_recorded_source(snapshot, lake)
    sales_df = sales_source.read_sales(spark, archive, start_id, **paging_options)
    run_until_drained(sales_source.store_sales(sales_df, lake))
    return sales_source.polled_sales(lake).read()


def stream_sales_to_silver(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream recorded sales through bronze into silver. Return the joined tables and the cursor."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore(silver=[HEADERS, LINES], state=True)
    archive, paging_options = _prepare_recorded_source(snapshot, lake)
    run_until_drained(sales_source.poll_into_silver(lake, archive, **paging_options))
    joined_df = full_join_lines_and_headers(
        lake.silver(LINES).read(), lake.silver(HEADERS).read()
    )
    next_start = lit(cursor.get_stored_cursor(lake.state().read())).cast("bigint")
    return joined_df.withColumn("next_start", next_start)


def stream_bronze_to_silver(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge each bronze header batch into silver as it arrives and return the silver table."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore(silver=[HEADERS], state=True)
    _land_while_running(loads.bronze_to_silver(lake, HEADERS), snapshot, lake, HEADERS)
    return lake.silver(HEADERS).read()


def stream_customer_dimension(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Apply each customer snapshot as it arrives and return the customer dimension."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore(silver=[CUSTOMERS])
    _land_while_running(loads.customer_dimension(lake), snapshot, lake, CUSTOMERS)
    return loads.get_live_customers_table(lake).read().drop("file_name")


def stream_price_changes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the price change events emitted as catalog snapshots arrive."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore(silver=[PRODUCTS])
    _land_while_running(prices.watch_prices(lake), snapshot, lake, PRODUCTS)
    return prices.get_price_events_table(lake).read()


def stream_sales_item(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the fact rows emitted when header batches arrive before their line batches."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore(silver=[PRODUCTS], bronze=[HEADERS])
    with running(fact.sales_items(lake)):
        snapshot.restore_batches(lake, LINES)
    return fact.get_live_fact_table(lake).read()


def stream_calendar_kpis(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate daily units and revenue, handling late, duplicate and corrected deliveries."""
    return _stream_feed_totals(Snapshot(spark, snapshot_dir), totals.CALENDAR_KPIS)


def stream_new_sales_hourly(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally aggregate new, redelivered and null-key sales by arrival hour."""
    return _stream_feed_totals(Snapshot(spark, snapshot_dir), totals.HOURLY_ARRIVALS)


def stream_quarantine_lines(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream raw lines into typed tables and return the quarantined lines."""
    snapshot = Snapshot(spark, snapshot_dir)
    lake = snapshot.restore()
    run_until_drained(quarantine.route_lines(snapshot.stream_raw_lines(), lake))
    return quarantine.read_all_quarantined_lines(lake)


def _prepare_recorded_source(
    snapshot: Snapshot, lake: Lakehouse
) -> tuple[SalesArchive, dict[str, int]]:
    """Archive recorded sales for replay in a few micro-batches, and quarantine failed calls."""
    start_id = cursor.start_id(snapshot.state())
    responses_df = snapshot.api().sales_pages(start_id)
    extract.quarantine_failed_sales_calls(responses_df, lake)
    archive = sales_source.archive_sales(responses_df, (lake.root / "archive").path)
    max_ids = math.ceil(archive.id_span(start_id) / MICRO_BATCHES)
    return archive, {
        "max_ids": max_ids,
        "tasks": snapshot.spark.sparkContext.defaultParallelism,
    }


def _stream_feed_totals(
    snapshot: Snapshot, aggregate: totals.IncrementalAggregate
) -> DataFrame:
    lake = snapshot.restore()
    run_until_drained(aggregate.keep_current(snapshot.stream_feed(MICRO_BATCHES), lake))
    return aggregate.read(lake)


def _land_while_running(
    writer: DataStreamWriter, snapshot: Snapshot, lake: Lakehouse, dataset: Dataset
) -> None:
    """Start a stream on a backlog of batches, then write the latest batch while it runs."""
    batch_names = snapshot.batch_names(dataset)
    snapshot.restore_batches(lake, dataset, batch_names[:-1])
    with running(writer):
        snapshot.restore_batches(lake, dataset, batch_names[-1:])
