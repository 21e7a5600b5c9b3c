"""Backfill silver with corrections that incremental ingestion missed."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.datasets import BATCH_ID, HEADERS, INGESTION_TS, LINES
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.times import timestamp_literal, iso_instant
from tillhouse.operators.reconcile import find_missed_corrections
from tillhouse.operators.sales import (
    deduplicate_deliveries,
    extract_sale_headers,
    explode_sale_lines,
)
from tillhouse.plans import cursor
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize


def resync(lake: Lakehouse, feed: DataFrame, run_ts: datetime) -> DataFrame:
    """Replace sales below the cursor that differ from their latest delivery and return their ids.

    Unlike a regular load, this also deletes lines that were removed from a sale. Invalid deliveries
    are quarantined instead. Differences are recomputed on every run, so the job is idempotent.
    """
    lines = lake.silver(LINES)
    headers = lake.silver(HEADERS)
    cursor_id = cursor.start_id(lake.state().read())
    missed_corrections = find_missed_corrections(
        feed, cursor_id, lines.read(), headers.read()
    )
    sold_at = iso_instant(col("datetime"))
    rejection_rules = {
        "id_invalid": col("id") < 1,
        "items_missing": col("items").isNull(),
        "bad_time": col("datetime").isNotNull() & sold_at.isNull(),
    }
    deliveries = deduplicate_deliveries(
        feed.join(missed_corrections, "delivery_no", "left_semi")
    )
    deliveries = materialize(
        deliveries.withColumn("reason", first_matching_label(rejection_rules))
    )
    lake.set_aside(
        "resync_sales", deliveries.filter(col("reason").isNotNull()), ["delivery_no"]
    )

    valid_sales = deliveries.filter(col("reason").isNull()).withColumn(
        "datetime", sold_at
    )
    sale_ids = valid_sales.select(col("id").alias("sale_id"))
    if not valid_sales.isEmpty():
        metadata_columns = {
            INGESTION_TS: timestamp_literal(run_ts),
            BATCH_ID: lit(str(uuid.uuid4())),
        }
        lines.upsert(
            explode_sale_lines(valid_sales).withColumns(metadata_columns),
            displacing=sale_ids,
        )
        headers.upsert(extract_sale_headers(valid_sales).withColumns(metadata_columns))
    return sale_ids
