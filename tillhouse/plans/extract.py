"""Extract to bronze: fetch pages, quarantine failures, and land batches with ingestion metadata."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    json_object_keys,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.datasets import CATALOGS, HEADERS, LINES, SALE_SCHEMA, Dataset
from tillhouse.errors import IncompleteCatalogError
from tillhouse.functions import strict_json
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.stamps import (
    batch_name,
    format_batch_name,
    build_metadata_columns,
)
from tillhouse.functions.times import timestamp_literal, iso_instant
from tillhouse.operators import envelopes
from tillhouse.operators.conform import has_null_key
from tillhouse.operators.envelopes import FETCH_ORDER
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.operators.sales import extract_sale_headers, explode_sale_lines
from tillhouse.plans import cursor
from tillhouse.runtime import cached, run_in_parallel
from tillhouse.sources.api import PagedSource
from tillhouse.sources.files import TemporaryFolder
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import make_unique_name

log = logging.getLogger(__name__)

_RESPONSE_KEY = ("run_ts", "response_id")


@dataclass(frozen=True)
class BatchMetadata:
    """The name and the two metadata columns shared by batches that were landed together."""

    name: str
    stamps: list[Column]


def extract_catalog(
    source: PagedSource, lake: Lakehouse, catalog: Dataset
) -> list[str]:
    """Land each run's raw catalog snapshot and return the batch names.

    Bronze preserves the source data as received, including duplicates, null fields and fields
    that are not in the schema.
    """
    with _fetch_catalog_pages(source, lake, catalog, verbatim=True) as pages:
        run_ts = col("run_ts")
        metadata_json = strict_json.to_json_line(*build_metadata_columns(run_ts))
        lines = envelopes.records(pages, "run_ts").select(
            batch_name(run_ts).alias("file_name"),
            strict_json.concat_json_objects(
                strict_json.serialize_verbatim_record("record"), metadata_json
            ).alias("raw_line"),
        )
        batch_names = lake.bronze(catalog).land(lines)
    log.info("landed %s batches %s", catalog.name, batch_names)
    return batch_names


def extract_loadable_catalog(
    source: PagedSource, lake: Lakehouse, catalog: Dataset, run_ts: datetime
) -> None:
    """Land one loadable catalog batch, restricted to schema fields and deduplicated by key."""
    rejection_rules = {"null_key": has_null_key(catalog)}
    with (
        _fetch_catalog_pages(source, lake, catalog) as pages,
        _validate_records(
            pages, catalog.payload, rejection_rules, lake, catalog.name
        ) as records,
    ):
        _land_batches(
            lake, {catalog: _get_latest_valid_records(records, catalog.keys)}, run_ts
        )


def ingest_sales(
    source: PagedSource,
    lake: Lakehouse,
    run_ts: datetime,
    *,
    loadable_only: bool = False,
) -> str | None:
    """Land sales from the cursor onward as a header and a line batch, then advance the cursor.

    Returns the shared batch name, or None if there are no new sales. Sales are deduplicated by id,
    keeping the last one fetched. Sales with a null id are quarantined; with ``loadable_only``, so
    are those with an unparseable timestamp, which would cause the whole batch to be rejected.
    """
    start_id = cursor.start_id(lake.state().read())
    sale_id, sold_at = col("id"), col("datetime")
    rejection_rules = {"null_key": sale_id.isNull()}
    if loadable_only:
        rejection_rules["bad_time"] = (
            sold_at.isNotNull() & iso_instant(sold_at).isNull()
        )

    cursor_filter = sale_id.isNull() | (sale_id >= start_id)
    with ExitStack() as cache_stack:
        with _parse_responses(
            source.sales_pages(start_id), lake, cursor.SALES_SOURCE
        ) as pages:
            validation_context = _validate_records(
                pages,
                SALE_SCHEMA,
                rejection_rules,
                lake,
                cursor.SALES_SOURCE,
                cursor_filter,
            )
            sales = cache_stack.enter_context(validation_context)
        max_id = sales.agg(F.max("id")).first()[0]
        if max_id is None:
            log.info("no sales from id %d on", start_id)
            return None
        with cached(_get_latest_valid_records(sales, ["id"])) as latest_sales:
            name = land_sales(lake, latest_sales, run_ts).name
    cursor.set_cursor(lake, max_id + 1, run_ts)
    log.info("landed sales %d to %d as %s", start_id, max_id, name)
    return name


def land_sales(lake: Lakehouse, sales: DataFrame, run_ts: datetime) -> BatchMetadata:
    """Land nested sales as line and header batches with shared metadata. Reads ``sales`` twice."""
    # Publish lines first: loading headers advances the cursor, so their lines must already exist.
    return _land_batches(
        lake,
        {LINES: explode_sale_lines(sales), HEADERS: extract_sale_headers(sales)},
        run_ts,
    )


def extract_all(source: PagedSource, lake: Lakehouse, run_ts: datetime) -> None:
    """Land loadable batches of all four datasets, reading the three endpoints in parallel."""
    catalog_tasks = [
        partial(extract_loadable_catalog, source, lake, c, run_ts) for c in CATALOGS
    ]
    sales_task = partial(ingest_sales, source, lake, run_ts, loadable_only=True)
    run_in_parallel(lake.spark, [sales_task, *catalog_tasks])


def fetch_sales(
    source: PagedSource, lake: Lakehouse, start_id: int, end_id: int | None = None
) -> DataFrame:
    """Return nested sales from pages starting in ``[start_id, end_id)``; ``end_id`` is optional.

    Nothing is landed or merged; the only write is to quarantine failed responses.
    """
    page_start_id = col("start_sales_id")
    responses = source.sales_pages(start_id).filter(page_start_id >= start_id)
    if end_id is not None:
        responses = responses.filter(page_start_id < end_id)
    quarantine_failed_sales_calls(responses, lake)
    return envelopes.parse_nested_sales(envelopes.parse_envelopes(responses))


def quarantine_failed_sales_calls(responses: DataFrame, lake: Lakehouse) -> None:
    """Quarantine sales endpoint responses that do not contain a valid page."""
    with cached(
        envelopes.filter_failed_responses(envelopes.parse_envelopes(responses))
    ) as failed:
        _quarantine_rows(failed, lake, f"{cursor.SALES_SOURCE}_responses")


def read_landed(
    lake: Lakehouse, dataset: Dataset, batch_names: Sequence[str]
) -> DataFrame:
    """Read extracted batches, with timestamps as strings and undeclared keys in ``extra_fields``."""
    # Drop the two trailing metadata keys by position, so same-named source fields count as extra.
    json_keys = json_object_keys("raw_line")
    source_keys = F.slice(json_keys, 1, size(json_keys) - 2)
    extra_fields = sort_array(array_except(source_keys, lit(dataset.payload.names)))
    lines = lake.bronze(dataset).read(batch_names)
    return strict_json.with_parsed_fields(
        lines, "raw_line", dataset.landed_schema
    ).select("file_name", *dataset.columns, extra_fields.alias("extra_fields"))


@contextmanager
def _parse_responses(
    responses: DataFrame, lake: Lakehouse, subject: str, verbatim: bool = False
) -> Iterator[DataFrame]:
    """Parse and cache responses, quarantining the failed ones before yielding."""
    with cached(envelopes.parse_envelopes(responses, verbatim=verbatim)) as pages:
        _quarantine_rows(
            envelopes.filter_failed_responses(pages), lake, f"{subject}_responses"
        )
        yield pages


@contextmanager
def _fetch_catalog_pages(
    source: PagedSource, lake: Lakehouse, catalog: Dataset, verbatim: bool = False
) -> Iterator[DataFrame]:
    """Yield catalog pages. On exit, quarantine truncated runs and raise unless ``accept_partial``."""
    with _parse_responses(
        source.catalog_pages(catalog), lake, catalog.name, verbatim
    ) as pages:
        yield pages
        truncated_runs = envelopes.find_truncated_runs(pages)
        name = f"{catalog.name}_shortfalls"
        if not truncated_runs.isEmpty():
            lake.set_aside(name, truncated_runs, ["run_ts"])
            message = (
                f"received fewer records than the source holds; see quarantine_{name}"
            )
            if not source.accept_partial:
                raise IncompleteCatalogError(message)
            log.warning(message)


def _quarantine_rows(df: DataFrame, lake: Lakehouse, name: str) -> None:
    count = df.count()
    if count:
        log.warning("%d unusable rows are in quarantine_%s", count, name)
        lake.set_aside(name, df, _RESPONSE_KEY)


@contextmanager
def _validate_records(
    pages: DataFrame,
    schema: StructType,
    objections: Mapping[str, Column],
    lake: Lakehouse,
    subject: str,
    wanted: Column | bool = True,
) -> Iterator[DataFrame]:
    """Yield the typed records that match the ``wanted`` filter.

    Records matching a rejection rule in ``objections`` are quarantined, but are still yielded
    with a non-null ``reason``.
    """
    record = col("record")
    is_rejected = col("reason").isNotNull()
    validated = (
        envelopes.records(pages, "run_ts")
        .withColumn("fields", evaluate_once(struct(strict_json.fields(record, schema))))
        .select("run_ts", *FETCH_ORDER, "record", "fields.*")
        .filter(lit(wanted))
        .withColumn("reason", first_matching_label(objections))
        .withColumn("record", when(is_rejected, to_json(record)))
    )
    with cached(validated):
        rejected = validated.filter(is_rejected).select(
            *_RESPONSE_KEY, "position", "reason", "record"
        )
        _quarantine_rows(rejected, lake, f"{subject}_records")
        yield validated


def _get_latest_valid_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_records = records.filter(col("reason").isNull()).drop(
        "reason", "record", "run_ts"
    )
    return get_latest_per_key(valid_records, keys, FETCH_ORDER)


def _land_batches(
    lake: Lakehouse, batches: Mapping[Dataset, DataFrame], run_ts: datetime
) -> BatchMetadata:
    """Land one batch per dataset with a shared name and metadata, publishing in mapping order."""
    folders = {dataset: lake.bronze(dataset) for dataset in batches}
    existing_names = {name for folder in folders.values() for name in folder.batches()}
    name = make_unique_name(format_batch_name(run_ts), existing_names)
    metadata_columns = build_metadata_columns(timestamp_literal(run_ts))

    def stage_batch(dataset: Dataset) -> TemporaryFolder:
        json_line = strict_json.to_json_line(*dataset.payload.names, *metadata_columns)
        lines = batches[dataset].select(
            lit(name).alias("file_name"), json_line.alias("raw_line")
        )
        return folders[dataset].stage(lines)

    staging_folders = run_in_parallel(
        lake.spark, [partial(stage_batch, dataset) for dataset in batches]
    )
    for folder, staging_folder in zip(folders.values(), staging_folders):
        folder.publish(staging_folder)
    return BatchMetadata(name, metadata_columns)
