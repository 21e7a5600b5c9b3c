"""Streaming upserts of landed batches into keyed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import (
    CUSTOMERS,
    INGESTION_TS,
    TIMESTAMP,
    STRING,
    Dataset,
    concat_schemas,
    build_schema,
)
from tillhouse.plans.load import checked_batches, merge_batches
from tillhouse.runtime import utc_now
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch

_DIMENSION_SCHEMA = concat_schemas(
    CUSTOMERS.payload, build_schema(_last_ingestion_ts=TIMESTAMP, file_name=STRING)
)


def bronze_to_silver(lake: Lakehouse, dataset: Dataset) -> DataStreamWriter:
    """Validate and upsert landed batches. Quarantine rejected ones without stopping the stream."""
    bronze = lake.bronze(dataset)
    load_log = lake.load_log(dataset)

    def process_batch(batch: MicroBatch) -> None:
        load_results = merge_batches(lake, dataset, batch.rows, utc_now())
        names = {result.file_name for result in load_results}
        # Replay newer batches whose rows a late-arriving batch may have just overwritten.
        replay_names = {
            name for name in load_log.handled() - names if names and name > min(names)
        }
        if replay_names:
            merge_batches(
                lake, dataset, bronze.read(sorted(names | replay_names)), utc_now()
            )
        load_log.record(load_results)

    return for_each_batch(bronze.stream(), lake, f"load_{dataset.name}", process_batch)


def get_live_customers_table(lake: Lakehouse) -> Table:
    """Return the streaming customer dimension. ``file_name`` is a row's source batch, if any."""
    return lake.table("gold", "live_dim_customer", _DIMENSION_SCHEMA, CUSTOMERS.keys)


def customer_dimension(lake: Lakehouse) -> DataStreamWriter:
    """Seed the live customer dimension from silver, then upsert snapshots in any arrival order.

    A row is only updated by a batch whose name sorts later, so late data cannot overwrite it.
    """
    dimension = get_live_customers_table(lake)
    if not dimension.version():
        seed_df = (
            lake.silver(CUSTOMERS)
            .read()
            .withColumn("file_name", lit(None).cast(STRING))
        )
        dimension.replace(_to_dimension(seed_df))

    def process_batch(batch: MicroBatch) -> None:
        with checked_batches(lake, CUSTOMERS, batch.rows) as validated:
            if validated.rows is not None:
                current_df = dimension.read().select(
                    "customer_id", col("file_name").alias("held")
                )
                is_newer = col("held").isNull() | (col("file_name") > col("held"))
                updates_df = validated.rows.join(
                    current_df, "customer_id", "left"
                ).filter(is_newer)
                dimension.upsert(_to_dimension(updates_df))

    return for_each_batch(
        lake.bronze(CUSTOMERS).stream(), lake, "customer_dimension", process_batch
    )


def _to_dimension(customers: DataFrame) -> DataFrame:
    return customers.withColumnRenamed(INGESTION_TS, "_last_ingestion_ts").select(
        _DIMENSION_SCHEMA.names
    )
