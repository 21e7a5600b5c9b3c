"""Conform landed records to their dataset's schema and report validation errors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    map_keys,
    trim,
    when,
)

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.functions import strict_json
from tillhouse.functions.labels import any_of, first_matching_label
from tillhouse.functions.stamps import BATCH_SUFFIX
from tillhouse.operators.rows import union_all

PARSE_ERROR_TYPES = ("malformed", "unknown_field", "bad_value")


def is_blank() -> Column:
    return trim("raw_line") == ""


def has_null_key(dataset: Dataset) -> Column:
    return any_of(col(key).isNull() for key in dataset.keys)


def filter_completed_files(
    lines: DataFrame, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Filter lines from multiple landing directories to the given datasets' completed files."""
    in_datasets = col("dataset").isin([dataset.table for dataset in datasets])
    return lines.filter(in_datasets & col("file_name").endswith(BATCH_SUFFIX))


def conform_lines(
    lines: DataFrame, dataset: Dataset, *, allow_unknown: bool = False
) -> DataFrame:
    """Parse each non-blank ``raw_line``, adding ``fault`` and the dataset's typed columns.

    ``fault`` is the first error that applies: ``malformed`` (not a single JSON object),
    ``unknown_field`` (not in the schema) or ``bad_value`` (invalid for its type). Fields are
    matched by exact name, and missing fields are null. An invalid line keeps its valid values.
    """
    return _parse_json_lines(lines.filter(~is_blank()), dataset, allow_unknown)


def conform_decoded(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Like ``conform_lines``, for records already in columns with timestamps and ids as strings."""
    casts = _build_silver_casts(dataset)
    has_bad_value = any_of(
        col(name).isNotNull() & value.isNull() for name, value in casts.items()
    )
    return df.withColumns({**casts, "fault": when(has_bad_value, "bad_value")})


def flag_null_keys(conformed: DataFrame, dataset: Dataset) -> DataFrame:
    """Set ``fault`` to ``null_key`` on otherwise valid lines with a null in any key column."""
    null_key_error = when(has_null_key(dataset), "null_key")
    return conformed.withColumn("fault", coalesce("fault", null_key_error))


def nullify_invalid_records(conformed: DataFrame, dataset: Dataset) -> DataFrame:
    """Null all typed columns of invalid lines, so partial records are never treated as complete."""
    is_valid = col("fault").isNull()
    return conformed.withColumns(
        {name: when(is_valid, col(name)) for name in dataset.columns}
    )


def summarize_parse_errors(lines: DataFrame) -> DataFrame:
    """Count records and parse errors per completed file. Any error marks the file unreadable."""
    parsed = union_all(
        _parse_json_lines(
            filter_completed_files(lines, [dataset]), dataset, allow_unknown=False
        ).select("dataset", "file_name", "fault", (~is_blank()).alias("is_record"))
        for dataset in DATASETS
    )
    error_type = when(col("is_record"), col("fault"))
    return parsed.groupBy("dataset", "file_name").agg(
        count_if("is_record").alias("records"),
        *[count_if(error_type == name).alias(name) for name in PARSE_ERROR_TYPES],
        (count(error_type) == 0).alias("readable"),
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level fields and JSON types in completed files, marking those in the schema."""
    field_counts = (
        strict_json.with_parsed_record(filter_completed_files(lines), "raw_line")
        .select(
            "dataset", "file_name", explode_outer("record").alias("field_name", "value")
        )
        .filter(col("field_name").isNotNull())
        .groupBy(
            "dataset",
            "field_name",
            strict_json.json_type(col("value")).alias("json_type"),
            "file_name",
        )
        .count()
    )
    is_declared = any_of(
        (col("dataset") == dataset.table) & col("field_name").isin(dataset.columns)
        for dataset in DATASETS
    )
    return (
        field_counts.groupBy("dataset", "field_name", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn("declared", is_declared)
    )


def _build_silver_casts(dataset: Dataset) -> dict[str, Column]:
    return {
        f.name: strict_json.parse_string_value(col(f.name), f) for f in dataset.schema
    }


def _parse_json_lines(
    lines: DataFrame, dataset: Dataset, allow_unknown: bool
) -> DataFrame:
    record = col("record")
    decoded = strict_json.with_parsed_fields(lines, "raw_line", dataset.landed_schema)
    unknown_fields = array_except(map_keys(record), lit(dataset.columns))
    cast_failures = [
        col(name).isNull() & strict_json.is_present(record[name])
        for name in dataset.columns
    ]
    error_type = first_matching_label(
        {
            "malformed": record.isNull(),
            "unknown_field": lit(not allow_unknown) & (array_size(unknown_fields) > 0),
            "bad_value": any_of(cast_failures),
        }
    )
    typed = decoded.withColumns(_build_silver_casts(dataset))
    return typed.select(*lines.columns, error_type.alias("fault"), *dataset.columns)
