"""Read the sales endpoint as a restartable stream of nested sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, now, to_json
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import BIGINT, HEADERS, LINES, RESPONSE_SCHEMA, SALE_SCHEMA
from tillhouse.functions import strict_json
from tillhouse.operators import envelopes
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.plans import cursor, extract, load
from tillhouse.runtime import run_in_parallel, utc_now
from tillhouse.sources.api import RecordedApi, pages_to_responses
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.paged_sales import SalesPager, register_sales_source
from tillhouse.sources.sales_archive import SalesArchive
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch


def poll_into_silver(
    lake: Lakehouse, pager: SalesPager, **paging_options: int
) -> DataStreamWriter:
    """Poll from the cursor: land headers and lines, advance the cursor, and load into silver.

    Only sales at or beyond the cursor are landed, so replaying a micro-batch after a restart is
    idempotent. The stream offset never moves back: after rewinding the cursor, run a batch extract.
    """

    def process_batch(batch: MicroBatch) -> None:
        run_ts = utc_now()
        recorded_api = RecordedApi(
            materialize(batch.rows.select(RESPONSE_SCHEMA.names))
        )
        extract.ingest_sales(recorded_api, lake, run_ts, loadable_only=True)
        load_tasks = [
            partial(load.load_pending, lake, dataset, run_ts)
            for dataset in (LINES, HEADERS)
        ]
        run_in_parallel(lake.spark, load_tasks)

    responses = _read_responses(
        lake.spark, pager, cursor.start_id(lake.state().read()), **paging_options
    )
    return for_each_batch(responses, lake, "poll_into_silver", process_batch)


def read_sales(
    spark: SparkSession, pager: SalesPager, start_id: int, **paging_options: int
) -> DataFrame:
    """Stream each sale once, starting at ``start_id``.

    ``pager`` is an ``ApiClient`` or a ``SalesArchive``.
    """
    pages = envelopes.parse_envelopes(
        _read_responses(spark, pager, start_id, **paging_options)
    )
    sales = envelopes.parse_nested_sales(pages, "start_sales_id", "end_sales_id")
    in_page_range = (col("id") >= col("start_sales_id")) & (
        col("id") < col("end_sales_id")
    )
    return sales.filter(in_page_range).select(SALE_SCHEMA.names)


def polled_sales(lake: Lakehouse) -> Table:
    return lake.table("checked", "polled_sales", SALE_SCHEMA)


def store_sales(sales: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Append a stream of sales to ``polled_sales``."""
    sink = polled_sales(lake)
    return for_each_batch(
        sales, lake, "poll", lambda batch: batch.append_once(sink, batch.rows)
    )


def archive_sales(sales_responses: DataFrame, path: str) -> SalesArchive:
    """Archive the latest version of each sale found in the recorded responses."""
    sales = envelopes.records(envelopes.parse_envelopes(sales_responses)).withColumns(
        {
            "id": strict_json.try_cast_variant(col("record")["id"], BIGINT),
            "record": to_json("record"),
        }
    )
    latest_sales = get_latest_per_key(
        sales.filter(col("id").isNotNull()), ["id"], envelopes.FETCH_ORDER
    )
    return SalesArchive.write(latest_sales, path)


def _read_responses(
    spark: SparkSession, pager: SalesPager, start_id: int, **paging_options: int
) -> DataFrame:
    reader = spark.readStream.format(register_sales_source(spark, pager))
    return pages_to_responses(
        reader.options(start_id=start_id, **paging_options).load(), now()
    )
