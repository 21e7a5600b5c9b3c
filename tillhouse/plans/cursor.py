"""Manage the sales cursor. Despite its name, ``last_sales_id`` is the next id to fetch, inclusive.

Data and cursor are in different tables and cannot be committed atomically, so jobs write the
cursor last. A failure in between refetches some sales, which the upsert deduplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tillhouse.datasets import BIGINT, HEADERS
from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.lakehouse import Lakehouse

SALES_SOURCE = "sales"
FIRST_SALE_ID = 1


def get_stored_cursor(state: DataFrame, source: str = SALES_SOURCE) -> int | None:
    row = state.filter(col("source_name") == source).select("last_sales_id").first()
    return row.last_sales_id if row else None


def start_id(state: DataFrame, source: str = SALES_SOURCE) -> int:
    """Return the next id to fetch: the stored cursor, or ``FIRST_SALE_ID`` if there is none."""
    cursor = get_stored_cursor(state, source)
    return FIRST_SALE_ID if cursor is None else cursor


def set_cursor(
    lake: Lakehouse,
    next_id: int,
    run_ts: datetime,
    note: str | None = None,
    source: str = SALES_SOURCE,
) -> None:
    """Set the cursor to ``next_id``, even if lower. Keep the existing note if none is given."""
    _upsert_cursor(lake, source, lit(next_id), run_ts, note)


def advance_cursor(
    lake: Lakehouse, max_id: int, run_ts: datetime, source: str = SALES_SOURCE
) -> None:
    """Advance the cursor to the batch's max id after a header load, never moving it back."""
    _upsert_cursor(
        lake, source, greatest(F.max("last_sales_id"), lit(max_id)), run_ts, "upsert"
    )


def rewind_to_silver(
    lake: Lakehouse, run_ts: datetime, note: str | None = None
) -> None:
    """Reset the cursor to just after the max sale id in silver, so unloaded sales are refetched."""
    max_id = lake.silver(HEADERS).read().agg(F.max("id")).first()[0]
    if max_id is not None:
        set_cursor(lake, max_id + 1, run_ts, note)


def _upsert_cursor(
    lake: Lakehouse, source: str, cursor: Column, run_ts: datetime, note: str | None
) -> None:
    table = lake.state()
    state = table.read().coalesce(1)
    is_source = col("source_name") == source
    # A global aggregate returns exactly one row, even if the source has no state row yet.
    updated = state.filter(is_source).agg(
        lit(source).alias("source_name"),
        cursor.cast(BIGINT).alias("last_sales_id"),
        timestamp_literal(run_ts).alias("last_run_ts"),
        coalesce(lit(note), F.max("note")).alias("note"),
    )
    table.replace(state.filter(~is_source).unionByName(updated))
