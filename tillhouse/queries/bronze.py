"""Queries that profile bronze files and preview the effect of loading them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    DATASETS,
    HEADERS,
    LINES,
    STRING,
    Dataset,
    concat_schemas,
    build_schema,
)
from tillhouse.errors import BatchError
from tillhouse.operators import batches, conform
from tillhouse.operators.rows import union_labelled
from tillhouse.plans.cursor import get_stored_cursor
from tillhouse.plans.load import landed_lines, read_newest
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def read_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed file against its declared schema and count the parse errors."""
    lake = Snapshot(spark, folder).restore(raw=DATASETS)
    return conform.summarize_parse_errors(landed_lines(lake))


def read_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest sale lines file as typed rows.

    Logs an error and returns an empty DataFrame if the file is missing or unreadable.
    """
    lake = Snapshot(spark, folder).restore(raw=[LINES])
    try:
        return read_newest(lake, LINES)
    except BatchError as error:
        log.error("cannot read the newest sale lines: %s", error)
        return create_local_dataframe(
            spark, [], concat_schemas(build_schema(file_name=STRING), LINES.schema)
        )


def conform_sale_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw header lines into typed columns, with a ``fault`` code for those that fail."""
    lines = conform.filter_completed_files(
        Snapshot(spark, folder).raw_lines(), [HEADERS]
    )
    conformed = conform.nullify_invalid_records(
        conform.conform_lines(lines, HEADERS), HEADERS
    )
    return conformed.select("file_name", "line_pos", "fault", *HEADERS.columns)


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in landed files to detect schema drift early."""
    return conform.profile_json_fields(Snapshot(spark, folder).raw_lines())


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion metadata, row count and sale id range of each landed batch."""
    snapshot = Snapshot(spark, folder)
    audits = {d.name: batches.audit_batches(snapshot.bronze(d), d) for d in DATASETS}
    return union_labelled("dataset", audits)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate primary keys that would cause a landed batch to be rejected."""
    snapshot = Snapshot(spark, folder)
    violations = {
        d.name: batches.find_key_violations(snapshot.bronze(d), d) for d in DATASETS
    }
    return union_labelled("dataset", violations)


def cursor_after_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each header batch's max id and the cursors the extractor and loader would store."""
    snapshot = Snapshot(spark, folder)
    return batches.compute_cursor_history(
        _validate_batches(snapshot, HEADERS), get_stored_cursor(snapshot.state())
    )


def sales_batch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each sales batch would load fully, or only its headers or only its lines."""
    snapshot = Snapshot(spark, folder)
    return batches.check_sales_batch_pairs(
        _validate_batches(snapshot, HEADERS), _validate_batches(snapshot, LINES)
    )


def _validate_batches(snapshot: Snapshot, dataset: Dataset) -> DataFrame:
    conformed = conform.conform_decoded(snapshot.bronze(dataset), dataset)
    return batches.validate_batches(conformed, dataset)


def merge_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sales each pending header batch would insert, update or leave unchanged."""
    snapshot = Snapshot(spark, folder)
    headers = conform.conform_decoded(snapshot.bronze(HEADERS), HEADERS)
    return batches.count_upsert_changes(headers, snapshot.silver(HEADERS), HEADERS)


def skipped_batch_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return landed sales that would never reach silver if only the latest batch were loaded."""
    snapshot = Snapshot(spark, folder)
    return batches.find_skipped_sales(
        snapshot.bronze(HEADERS), snapshot.silver(HEADERS)
    )
