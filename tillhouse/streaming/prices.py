"""Emit an event for each list price change in landed catalog snapshots."""

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import MONEY, PRODUCTS, STRING, build_schema
from tillhouse.operators.conform import conform_lines
from tillhouse.operators.history import price_changes
from tillhouse.operators.rows import get_latest_per_key, union_all
from tillhouse.runtime import cached
from tillhouse.sources.key_ranges import build_key_range_filter
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch

_PRICE_EVENT_SCHEMA = build_schema(
    product_sku=STRING, file_name=STRING, old_price=MONEY, new_price=MONEY
)


def get_price_events_table(lake: Lakehouse) -> Table:
    return lake.table("gold", "price_changes", _PRICE_EVENT_SCHEMA)


def watch_prices(lake: Lakehouse) -> DataStreamWriter:
    """Append to the price events table as snapshots land, in file name order.

    The events also serve as state: a SKU's current price comes from its latest event, falling back
    to its silver price when the stream first ran. One commit per micro-batch therefore updates both
    output and state.
    """
    events = get_price_events_table(lake)
    initial_prices = lake.table("meta", "opening_prices")
    if not initial_prices.version():
        initial_prices.replace(
            lake.silver(PRODUCTS).read().select("product_sku", "unit_amount")
        )

    def process_batch(batch: MicroBatch) -> None:
        price_sources = [
            initial_prices.read().withColumnRenamed("unit_amount", "known_price"),
            events.read()
            .drop("old_price")
            .withColumnRenamed("new_price", "known_price"),
        ]
        products = conform_lines(batch.rows, PRODUCTS)
        with cached(
            products.select("file_name", "product_sku", "unit_amount")
        ) as incoming_prices:
            candidates_df = union_all(price_sources).filter(
                build_key_range_filter(incoming_prices, "product_sku")
            )
            price_history = candidates_df.join(
                incoming_prices, "product_sku", "left_semi"
            )
            current_prices = get_latest_per_key(
                price_history, ["product_sku"], ["file_name"]
            ).drop("file_name")
            batch.append_once(events, price_changes(incoming_prices, current_prices))

    return for_each_batch(
        lake.bronze(PRODUCTS).stream(), lake, "price_changes", process_batch
    )
