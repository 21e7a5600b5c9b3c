"""Ingestion metadata for landed batches: file name, ingestion timestamp and batch ID."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, regexp_replace, translate

from tillhouse.datasets import BATCH_ID, INGESTION_TS
from tillhouse.functions.times import utc_text

BATCH_SUFFIX = ".ndjson"


def batch_name(run_ts: Column) -> Column:
    """Return ``yyyyMMdd_HHmmss.ndjson`` in UTC, so that file names sort chronologically."""
    return concat(translate(utc_text(run_ts), "T-:", "_"), lit(BATCH_SUFFIX))


def format_batch_name(run_ts: datetime) -> str:
    """Return the same file name as ``batch_name`` for a Python datetime."""
    return f"{run_ts.astimezone(timezone.utc):%Y%m%d_%H%M%S}{BATCH_SUFFIX}"


def build_metadata_columns(run_ts: Column) -> list[Column]:
    """Build the ingestion timestamp (UTC, whole seconds) and a new batch UUID per timestamp.

    Spark's ``uuid()`` differs on every row. The batch ID instead hashes the timestamp with a salt
    generated once per call, so it is consistent across tasks and task retries.
    """
    ts_text = utc_text(run_ts)
    digest = md5(concat(lit(uuid.uuid4().hex), ts_text))
    batch_id = regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
    return [
        concat(ts_text, lit("+00:00")).alias(INGESTION_TS),
        batch_id.alias(BATCH_ID),
    ]
