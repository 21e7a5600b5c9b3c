"""Validate and audit landed batches, and preview the effect of loading them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tillhouse.datasets import BATCH_ID, BIGINT, CATALOGS, INGESTION_TS, Dataset
from tillhouse.functions.labels import (
    all_matching_labels,
    first_matching_label,
    concat_key_columns,
)
from tillhouse.operators.conform import PARSE_ERROR_TYPES, has_null_key, flag_null_keys
from tillhouse.operators.rows import enable_skew_join, union_all


def validate_batches(conformed: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``batch_rows``, ``top_key``, rejection ``reasons`` and ``accepted`` per ``file_name``.

    Loads are all-or-nothing, so one invalid line, null key or duplicate key rejects the batch.
    """
    error_types = [*PARSE_ERROR_TYPES, "null_key"]
    per_key = (
        flag_null_keys(conformed, dataset)
        .groupBy("file_name", *dataset.keys)
        .agg(
            count("*").alias("rows"),
            *[bool_or(col("fault") == error).alias(error) for error in error_types],
        )
    )
    reasons = {error: bool_or(error) for error in error_types}
    reasons["repeated_key"] = bool_or((col("rows") > 1) & ~has_null_key(dataset))
    return (
        per_key.groupBy("file_name")
        .agg(
            F.sum("rows").alias("batch_rows"),
            F.max(dataset.keys[0]).alias("top_key"),
            all_matching_labels(reasons).alias("reasons"),
        )
        .withColumn("accepted", size("reasons") == 0)
    )


def find_key_violations(landed: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the null and duplicate keys in each file, with their row counts."""
    key = col("key_value")
    return (
        landed.groupBy(
            "file_name", concat_key_columns(*dataset.keys).alias("key_value")
        )
        .agg(count("*").alias("row_count"))
        .filter(key.isNull() | (col("row_count") > 1))
        .withColumn("problem", when(key.isNull(), "null_key").otherwise("repeated_key"))
        .select("file_name", "key_value", "problem", "row_count")
    )


def audit_batches(landed: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the row count and sale id range per file, batch id and ingestion timestamp."""
    sale_id = lit(None).cast(BIGINT) if dataset in CATALOGS else col(dataset.keys[0])
    return landed.groupBy("file_name", BATCH_ID, INGESTION_TS).agg(
        count("*").alias("row_count"),
        F.min(sale_id).alias("min_sale_id"),
        F.max(sale_id).alias("max_sale_id"),
    )


def compute_cursor_history(
    header_results: DataFrame, stored_cursor: int | None
) -> DataFrame:
    """Compute the cursors that the extractor and the loader store after each header batch.

    The extractor stores the maximum id plus 1. The loader uses the maximum id of accepted batches
    only, and never moves its cursor backwards.
    """
    # There is only one row per file, so this unpartitioned window stays small.
    running_window = Window.orderBy("file_name")
    max_loaded_id = F.max(when(col("accepted"), col("top_key"))).over(running_window)
    return header_results.select(
        "file_name",
        col("top_key").alias("top_id"),
        (col("top_key") + 1).alias("next_start"),
        "accepted",
        greatest(max_loaded_id, lit(stored_cursor).cast(BIGINT)).alias("loader_cursor"),
    )


def check_sales_batch_pairs(
    header_results: DataFrame, line_results: DataFrame
) -> DataFrame:
    """Report which of each sales batch's two files would load, with any rejection reasons.

    Header and line files are validated independently, so one can load without the other. That
    leaves headers without lines, or orphaned lines that never reach the fact table.
    """

    def prefix_columns(results: DataFrame, prefix: str) -> DataFrame:
        selected = results.select("file_name", "batch_rows", "reasons")
        return selected.toDF("file_name", f"{prefix}_rows", f"{prefix}_reasons")

    pairs = prefix_columns(header_results, "header").join(
        prefix_columns(line_results, "line"), "file_name", "full"
    )
    reasons = {
        n: coalesce(n, lit(["missing"])) for n in ("header_reasons", "line_reasons")
    }
    headers_valid, lines_valid = (size(name) == 0 for name in reasons)
    outcomes = {
        "both": headers_valid & lines_valid,
        "headers": headers_valid,
        "lines": lines_valid,
    }
    filled_pairs = pairs.fillna(0).withColumns(reasons)
    return filled_pairs.withColumn(
        "loads", first_matching_label(outcomes, otherwise="neither")
    )


def count_upsert_changes(
    conformed: DataFrame, target: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count inserted, updated and unchanged keys per file, simulating upserts in name order."""
    results = validate_batches(conformed, dataset).select(
        "file_name", "batch_rows", "accepted"
    )
    keys = list(dataset.keys)
    state = struct(*dataset.attributes).alias("state")
    accepted = conformed.join(
        enable_skew_join(results.filter("accepted")), "file_name", "left_semi"
    )
    existing = target.join(conformed.select(keys).distinct(), keys, "left_semi")
    # Keys are unique within an accepted file, so each window partition has at most one row per file.
    versions = union_all(
        [accepted.select(*keys, "file_name", state), existing.select(*keys, state)]
    )
    prev_state = lag("state").over(
        Window.partitionBy(*keys).orderBy(asc_nulls_first("file_name"))
    )
    counts = (
        versions.withColumn("earlier", prev_state)
        .groupBy("file_name")
        .agg(
            count_if(col("earlier").isNull()).alias("inserted"),
            count_if(col("earlier") != col("state")).alias("updated"),
            count_if(col("earlier") == col("state")).alias("unchanged"),
        )
    )
    return results.join(counts, "file_name", "left").fillna(0, counts.columns[1:])


def find_skipped_sales(
    landed_headers: DataFrame, stored_headers: DataFrame
) -> DataFrame:
    """Return landed sales that are neither stored nor in the latest file, with their last total."""
    latest_file = landed_headers.select(F.max("file_name")).scalar()
    return (
        landed_headers.filter(col("id").isNotNull())
        .groupBy("id", "file_name")
        .agg(F.max("total_amount").alias("total_amount"))
        .groupBy("id")
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
            count("*").alias("file_count"),
            max_by("total_amount", "file_name").alias("total_amount"),
        )
        .filter(col("last_file") != latest_file)
        .join(stored_headers, "id", "left_anti")
    )
