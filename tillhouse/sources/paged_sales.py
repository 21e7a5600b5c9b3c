"""Batch and streaming Spark data source for the keyset-paginated sales endpoint.

Keyset pagination is sequential: each page determines where the next begins. To fetch in parallel,
the planner probes for existing ids with a few small requests and partitions them into ranges,
and each task paginates through its own range. The stream offset is the next sale id.

No range extends past a sale that the planner has seen. A page with no sales inside a range is
therefore a source error, and fails the read so that the cursor cannot skip the missing records.
"""

import heapq
import itertools
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.datasets import BIGINT, INT, MAX_PAGE_SIZE, STRING, build_schema
from tillhouse.errors import SettingsError, SourceError
from tillhouse.runtime import register_package_by_value

PAGE_SCHEMA = build_schema(
    start_sales_id=BIGINT, end_sales_id=BIGINT, page_limit=INT, body=STRING
)
DEFAULT_OPTIONS = {"max_ids": None, "page_size": MAX_PAGE_SIZE, "tasks": 8}
MAX_ATTEMPTS = 3
_PROBE_SIZE = 10
_PROBES_PER_TASK = 64
_SEGMENTS_PER_TASK = 4
# If rows were yielded one at a time, Spark would buffer 10,000 pages (close to 1 GB) per batch.
_PAGES_IN_MEMORY = 32
_MAX_SALE_ID = 2**63 - 1


class SalesPager(Protocol):
    """A source of sales pages in id order. It is sent to the executors, so it must be picklable."""

    def sales_page(self, start_id: int, limit: int) -> str:
        """Return a JSON page of the first ``limit`` sales whose id is at least ``start_id``."""


@dataclass
class IdRange(InputPartition):
    """A partition of sale ids from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int


class _IdSegment(NamedTuple):
    """An id range that starts at an existing sale. Sorts by estimated size, largest first."""

    negated_size: int
    start: int
    end: int


class RangePager:
    """Plans id ranges and paginates through them. Shared by the batch and stream readers."""

    def __init__(self, pager: SalesPager, options: Mapping[str, str | int | None]):
        merged = {
            name: options.get(name, default)
            for name, default in DEFAULT_OPTIONS.items()
        }
        settings = {
            name: int(value) for name, value in merged.items() if value is not None
        }
        if min(settings.values()) < 1:
            raise SettingsError(f"paging options must be positive: {settings}")
        self.pager = pager
        self.start_id = int(options.get("start_id", 1))
        self.max_ids = settings.get("max_ids")
        self.page_size = settings["page_size"]
        self.tasks = settings["tasks"]

    def first_id_from(self, start: int) -> int | None:
        """Return the lowest sale id at or after ``start``, or None if the source returns none."""
        for limit in (_PROBE_SIZE, MAX_PAGE_SIZE):
            records = _records(self.pager.sales_page(start, limit))
            if (ids := _extract_sale_ids(records, start)) or len(records) < limit:
                return min(ids, default=None)
        raise SourceError(f"a full page of sales from id {start} on holds no id")

    def end_of_poll(self, start: int) -> int:
        """Return the id after the latest sale, capped at ``max_ids`` past the first sale found.

        The poll must not extend past the source's latest sale, or future sales would be skipped.
        """
        latest_id = self.first_id_from(start)
        if latest_id is None:
            return start
        end = min(latest_id + (self.max_ids or _MAX_SALE_ID), _MAX_SALE_ID)
        step = 1
        while latest_id + 1 < end:
            probe_id = min(latest_id + step, (latest_id + 1 + end) // 2)
            if (found_id := self.first_id_from(probe_id)) is None:
                end = probe_id
            else:
                latest_id, step = found_id, step * 16
        if end == _MAX_SALE_ID and not self.max_ids:
            raise SourceError(
                "the source has sales up to the greatest id; bound it with max_ids"
            )
        return end

    def ranges(self, start: int, end: int) -> list[IdRange]:
        """Split all sale ids into at most ``tasks`` contiguous ranges of similar estimated size."""
        segments = self._occupied_stretches(start, end) if start < end else []
        total_size = -sum(s.negated_size for s in segments)
        cumulative_size = 0
        starts = {}
        for segment in segments:
            starts.setdefault(cumulative_size * self.tasks // total_size, segment.start)
            cumulative_size -= segment.negated_size
        bounds = itertools.pairwise([*starts.values(), end])
        return [IdRange(*pair) for pair in bounds] or [IdRange(end, end)]

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        """Read one row per page. A page may extend past ``end_sales_id`` into the next range."""
        for pages in itertools.batched(self._pages(partition), _PAGES_IN_MEMORY):
            yield pa.record_batch(
                list(zip(*pages)), schema=to_arrow_schema(PAGE_SCHEMA)
            )

    def _occupied_stretches(self, start: int, end: int) -> list[_IdSegment]:
        """Find non-empty segments by repeatedly bisecting the largest. Probes skip id gaps."""
        segments: list[_IdSegment] = []

        def push_segment(ids: list[int], end_id: int) -> None:
            if in_range := [sale_id for sale_id in ids if sale_id < end_id]:
                size = (
                    len(in_range)
                    if len(in_range) < len(ids)
                    else end_id - min(in_range)
                )
                heapq.heappush(segments, _IdSegment(-size, min(in_range), end_id))
                ids_by_start[min(in_range)] = ids

        ids_by_start: dict[int, list[int]] = {}
        push_segment(self._page_with_sales(start, _PROBE_SIZE)[2], end)
        for _ in range(self.tasks * _PROBES_PER_TASK):
            target = -sum(s.negated_size for s in segments) // (
                self.tasks * _SEGMENTS_PER_TASK
            )
            if not segments or -segments[0].negated_size <= max(target, self.page_size):
                break
            _, low, high = heapq.heappop(segments)
            middle = (low + high + 1) // 2
            push_segment(ids_by_start[low], middle)
            if middle < high:
                push_segment(self._page_with_sales(middle, _PROBE_SIZE)[2], high)
        return sorted(segments, key=lambda segment: segment.start)

    def _pages(self, partition: IdRange) -> Iterator[tuple]:
        start = partition.start
        while start < partition.end:
            requested_limit = min(self.page_size, partition.end - start)
            limit, body, ids = self._page_with_sales(start, requested_limit)
            yield start, partition.end, limit, body
            start = max(ids) + 1

    def _page_with_sales(self, start: int, limit: int) -> tuple[int, str, list[int]]:
        """Return the limit, body and ids of a page that must have sales; retry if it has none."""
        for _ in range(MAX_ATTEMPTS):
            body = self.pager.sales_page(start, limit)
            if ids := _extract_sale_ids(_records(body), start):
                return limit, body, ids
            limit = MAX_PAGE_SIZE
        raise SourceError(
            f"the source has sales from id {start} on, but keeps sending none"
        )


class PollingBatchReader(RangePager, DataSourceReader):
    def __init__(self, pager: SalesPager, options: Mapping[str, str]):
        super().__init__(pager, options)
        self.end_id = options.get("end_id")

    def partitions(self) -> list[IdRange]:
        end = (
            self.end_of_poll(self.start_id) if self.end_id is None else int(self.end_id)
        )
        return self.ranges(self.start_id, end)


class PollingStreamReader(RangePager, DataSourceStreamReader):
    def __init__(self, pager: SalesPager, options: Mapping[str, str]):
        super().__init__(pager, options)
        self.next_id = self.start_id

    def initialOffset(self) -> dict:
        return {"next_id": self.start_id}

    def latestOffset(self) -> dict:
        self.next_id = self.end_of_poll(self.next_id)
        return {"next_id": self.next_id}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        # A restarted stream replans its last micro-batch first, which restores the offset here.
        self.next_id = end["next_id"]
        return self.ranges(start["next_id"], end["next_id"])


def register_sales_source(spark: SparkSession, pager: SalesPager) -> str:
    """Register ``pager`` for ``spark.read`` and ``spark.readStream``, and return the format name.

    Options: ``start_id`` (inclusive), ``page_size`` and ``tasks`` (concurrent requests). A read or
    micro-batch runs up to the latest sale unless ``max_ids`` limits its id range, which unbounded
    sources require. A batch read also accepts an ``end_id`` from ``end_of_poll``. The pager is
    bound here because passing it through options would expose its API key in query plans.
    """
    format_name = f"paged_sales_{uuid.uuid4().hex}"

    class PagedSales(DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return PollingBatchReader(pager, self.options)

        def streamReader(self, schema):
            return PollingStreamReader(pager, self.options)

    register_package_by_value()
    spark.dataSource.register(PagedSales)
    return format_name


def _records(body: str) -> list:
    return json.loads(body, parse_float=Decimal).get("items", [])


def _extract_sale_ids(records: list, min_id: int) -> list[int]:
    ids = [sale.get("id") for sale in records if isinstance(sale, dict)]
    numeric_ids = [
        i for i in ids if type(i) in (int, Decimal) and min_id <= i <= _MAX_SALE_ID
    ]
    return [int(sale_id) for sale_id in numeric_ids if sale_id == int(sale_id)]
