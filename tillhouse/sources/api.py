"""Read the shop's API responses as DataFrames, from live or recorded calls."""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.datasets import (
    BIGINT,
    MAX_PAGE_SIZE,
    RESPONSE_SCHEMA,
    SALES_ENDPOINT,
    STRING,
    Dataset,
    build_schema,
)
from tillhouse.errors import SourceError
from tillhouse.functions.times import timestamp_literal
from tillhouse.runtime import register_package_by_value, create_local_dataframe
from tillhouse.sources.api_client import ApiClient
from tillhouse.sources.paged_sales import (
    MAX_ATTEMPTS,
    RangePager,
    register_sales_source,
)
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

_CATALOG_PAGE_SCHEMA = build_schema(response_id=BIGINT, body=STRING)
_MAX_CATALOG_SIZE = 2**40


class PagedSource(Protocol):
    """Paginated source for extract jobs. Both methods return deterministic DataFrames."""

    accept_partial: bool
    """Whether a truncated catalog is only reported instead of failing the run."""

    def catalog_pages(self, catalog: Dataset) -> DataFrame:
        """Return the responses for the product or customer catalog."""

    def sales_pages(self, start_id: int) -> DataFrame:
        """Return a bounded set of responses with sales from ``start_id`` on, and possibly others."""


@dataclass(frozen=True)
class RecordedApi:
    """Source backed by recorded calls, including failures. Unrecorded data cannot be fetched."""

    responses: DataFrame
    accept_partial: bool = True

    def catalog_pages(self, catalog: Dataset) -> DataFrame:
        return self.responses.where(col("endpoint") == catalog.endpoint)

    def sales_pages(self, start_id: int) -> DataFrame:
        """Return all sales pages, since a page starting below ``start_id`` can extend past it."""
        return self.responses.where(col("endpoint") == SALES_ENDPOINT)


@dataclass(frozen=True)
class LiveApi:
    """Source for a single HTTP poll. A request that still fails after retrying fails the job.

    ``paging`` holds sales source options, such as ``max_ids`` and ``tasks``. If the catalog
    endpoints support offset pagination, ``offset_parameter`` names the query parameter to use.
    Without it, a multi-page catalog fails the run unless ``accept_partial`` is set.
    """

    spark: SparkSession
    client: ApiClient
    run_ts: datetime
    paging: dict[str, int] = field(default_factory=dict)
    offset_parameter: str | None = None
    accept_partial: bool = False

    def catalog_pages(self, catalog: Dataset) -> DataFrame:
        """Fetch the first page, then the rest on the executors if offsets are supported."""
        body = self.client.page(catalog.endpoint, limit=MAX_PAGE_SIZE)
        pages_df = create_local_dataframe(self.spark, [(0, body)], _CATALOG_PAGE_SCHEMA)
        if self.offset_parameter:
            pages_df = pages_df.union(
                self._later_pages(catalog.endpoint, json.loads(body))
            )
        responses_df = pages_df.withColumns(
            {
                "endpoint": lit(catalog.endpoint),
                "run_ts": timestamp_literal(self.run_ts),
                "start_sales_id": lit(None).cast(BIGINT),
                "page_limit": lit(MAX_PAGE_SIZE),
                "http_status": lit(200),
            }
        )
        return responses_df.select(RESPONSE_SCHEMA.names)

    def sales_pages(self, start_id: int) -> DataFrame:
        """Fetch sales pages on the executors and materialize them, since a refetch could differ."""
        pager = RangePager(self.client, self.paging)
        end_id = pager.end_of_poll(start_id)
        if (first_pending_id := pager.first_id_from(end_id)) is not None:
            bound = (
                f"max_ids = {pager.max_ids}"
                if pager.max_ids
                else "the newest sale it saw"
            )
            log.warning(
                "the poll stops at %s; sales from id %d on are left",
                bound,
                first_pending_id,
            )
        reader = self.spark.read.format(register_sales_source(self.spark, self.client))
        pages_df = reader.options(
            start_id=start_id, end_id=end_id, **self.paging
        ).load()
        return materialize(
            pages_to_responses(pages_df, timestamp_literal(self.run_ts)).select(
                RESPONSE_SCHEMA.names
            )
        )

    def _later_pages(self, endpoint: str, first_page: dict) -> DataFrame:
        client = self.client
        offset_parameter = self.offset_parameter

        def fetch_page(offset: int, limit: int) -> tuple[str, int]:
            body = client.page(endpoint, limit=limit, **{offset_parameter: offset})
            return body, len(json.loads(body).get("items", []))

        # Infer the source's effective page size from the first page.
        page_size = len(first_page.get("items", []))
        total = (
            _probe_catalog_size(lambda offset: fetch_page(offset, 1)[1] > 0, page_size)
            if page_size
            else 0
        )

        def fetch_complete_page(offset: int) -> str:
            for _ in range(MAX_ATTEMPTS):
                body, count = fetch_page(offset, page_size)
                if count >= min(page_size, total - offset):
                    return body
            raise SourceError(
                f"{endpoint} keeps sending a short page at offset {offset}"
            )

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for offset in (offset for batch in batches for offset in batch.id):
                yield pd.DataFrame(
                    {"response_id": [offset], "body": [fetch_complete_page(offset)]}
                )

        register_package_by_value()
        num_tasks = RangePager(client, self.paging).tasks
        # Include a final partial or empty page, which marks the end of the catalog.
        offsets_df = self.spark.range(
            max(page_size, 1), total + 1, max(page_size, 1), num_tasks
        )
        return materialize(
            offsets_df.mapInPandas(fetch_partition, _CATALOG_PAGE_SCHEMA)
        )


def _probe_catalog_size(has_record_at: Callable[[int], bool], lower_bound: int) -> int:
    """Find the catalog size by probing offsets, since ``total_items`` may be missing or wrong."""
    upper_bound, step = _MAX_CATALOG_SIZE, 0
    while lower_bound < upper_bound:
        offset = min(lower_bound + step, (lower_bound + upper_bound) // 2)
        # Retry once so that a transient empty page is not mistaken for the end of the catalog.
        if has_record_at(offset) or has_record_at(offset):
            lower_bound, step = offset + 1, 16 * step + 1
        else:
            upper_bound = offset
    if lower_bound == _MAX_CATALOG_SIZE:
        raise SourceError(
            "the catalog never ends; does the source know the offset parameter?"
        )
    return lower_bound


def pages_to_responses(pages_df: DataFrame, run_ts: Column) -> DataFrame:
    """Add the columns that sales source rows need to match the recorded response schema."""
    return pages_df.withColumns(
        {
            "response_id": col("start_sales_id"),
            "endpoint": lit(SALES_ENDPOINT),
            "run_ts": run_ts,
            "http_status": lit(200),
        }
    )
