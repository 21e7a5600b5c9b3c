"""Strict JSON parsing without implicit type coercion.

``from_json`` coerces numbers to strings, accepts single quotes and trailing text, and cannot
distinguish missing, null and unknown fields. This module parses a JSON object once into a *record*
(a ``map<string, variant>``) and casts each value only if its JSON type matches the schema.

Spark parses a number with an exponent, or with more than 38 digits, as a double. To avoid losing
precision, these *unsafe* numbers are rewritten with decimal arithmetic before parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    is_variant_null,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    schema_of_variant,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from tillhouse.datasets import BATCH_ID, BIGINT, TIMESTAMP, INT, STRING, STRING_ARRAY
from tillhouse.errors import SettingsError
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.times import iso_instant

_RECORD_TYPE = "map<string,variant>"
_UUID_PATTERN = (
    r"^\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_UNSAFE_NUMBER_HINT_PATTERN = r"\d(?:[eE][-+]?\d++\s*+[,\]}]|[\d.]{38})"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_SAFE_NUMBER_PATTERN = r"(?!-?(?:[\d.]{39}|[\d.]++[eE]))[-\d.]++"
_SAFE_PREFIX_PATTERN = rf'(?:"(?:[^"\\]++|\\.)*+"|{_SAFE_NUMBER_PATTERN}|[^"\d.-]++)*+'
_NUMBER_WRAPPER_KEY = "tillhouse:number"
_OVERFLOW_SENTINEL = "9" * 30


def with_parsed_record(
    df: DataFrame, text: Column | str, name: str = "record", *, verbatim: bool = False
) -> DataFrame:
    """Add a record column parsed from ``text``; null unless it is exactly one JSON object.

    Duplicate keys keep the last value. Use ``verbatim`` for records that will be written back with
    ``serialize_verbatim_record``: unsafe numbers keep their original text and cannot be cast.
    """
    _allow_duplicate_keys(df.sparkSession)
    text = col(text) if isinstance(text, str) else text
    rewritten = (
        _wrap_unsafe_numbers(text) if verbatim else _normalize_unsafe_numbers(text)
    )
    safe_text = when(text.rlike(_UNSAFE_NUMBER_HINT_PATTERN), rewritten).otherwise(text)
    # The parser ignores anything after the first value. To detect trailing content, wrap the text
    # in an array with a sentinel it cannot contain: the sentinel is second only after one value.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), safe_text, lit(","), sentinel.cast("string"), lit("]"))
    parsed = df.withColumn(name, evaluate_once(try_parse_json(wrapped)))
    is_valid = try_variant_get(name, "$[1]", "bigint") == sentinel
    return parsed.withColumn(
        name, when(is_valid, try_variant_get(name, "$[0]", _RECORD_TYPE))
    )


def with_parsed_fields(df: DataFrame, text_col: str, schema: StructType) -> DataFrame:
    """Add the parsed ``record`` and one column for each field in ``schema``."""
    return with_parsed_record(df, text_col).select("*", *fields(col("record"), schema))


def parse_record_array(value: Column) -> Column:
    """Parse a JSON array into records. Non-object elements and non-array inputs become null."""
    return try_variant_get(value, "$", f"array<{_RECORD_TYPE}>")


def is_present(value: Column) -> Column:
    """Return whether a field is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def fields(record: Column, schema: StructType) -> list[Column]:
    """Extract the schema's fields from a record, with null for missing or mistyped values."""
    return [
        try_cast_variant(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def parse_string_value(value: Column, field: StructField) -> Column:
    """Parse a value that JSON encodes as a string: an ISO timestamp or a UUID (lowercased)."""
    if field.dataType == TIMESTAMP:
        return iso_instant(value)
    if field.name == BATCH_ID:
        return when(value.rlike(_UUID_PATTERN), lower(value))
    return value


def try_cast_variant(value: Column, dtype: DataType) -> Column:
    """Cast a JSON value to ``dtype``, returning null if it is incompatible.

    ``2.0`` is a valid integer but ``"2"`` is not. Decimals round ties away from zero. In an array
    of structs, a non-object element becomes a struct of nulls.
    """
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return transform(
            parse_record_array(value),
            lambda item: struct(fields(item, dtype.elementType)),
        )
    return when(
        _matches_type(value, dtype), try_variant_get(value, "$", dtype.simpleString())
    )


def _matches_type(value: Column, dtype: DataType) -> Column:
    variant_type = schema_of_variant(value)
    if dtype == STRING:
        return variant_type == "STRING"
    if dtype == STRING_ARRAY:
        return variant_type.isin("ARRAY<STRING>", "ARRAY<VOID>")
    if isinstance(dtype, DecimalType):
        return variant_type.startswith("DECIMAL") | (variant_type == "BIGINT")
    if dtype in (INT, BIGINT):
        return (variant_type == "BIGINT") | variant_type.like("DECIMAL(%,0)")
    raise TypeError(f"no JSON rule for {dtype.simpleString()}")


def serialize_verbatim_record(record: Column | str) -> Column:
    """Serialize a ``verbatim`` record to JSON, restoring the original text of unsafe numbers."""
    return regexp_replace(
        to_json(record), rf'\{{"{_NUMBER_WRAPPER_KEY}":"([^"]*)"\}}', "$1"
    )


def to_json_line(*columns: Column | str) -> Column:
    """Serialize columns to a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def concat_json_objects(left: Column, right: Column) -> Column:
    """Concatenate the fields of two serialized JSON objects. ``right`` must be non-empty."""
    prefix = regexp_replace(regexp_replace(left, r"\}\z", ","), r"^\{,\z", "{")
    return concat(prefix, substr(right, lit(2)))


def _allow_duplicate_keys(spark: SparkSession) -> None:
    """Enable the session config required to parse duplicate keys; raise if explicitly disabled."""
    conf_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None)
    if conf_value is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    elif conf_value.lower() != "true":
        raise SettingsError(
            f"decoding JSON needs {_ALLOW_DUPLICATE_KEYS_CONF}, which is switched off"
        )


def _wrap_unsafe_numbers(text: Column) -> Column:
    return regexp_replace(
        text,
        rf"\G({_SAFE_PREFIX_PATTERN})({_NUMBER_PATTERN})",
        f'$1{{"{_NUMBER_WRAPPER_KEY}":"$2"}}',
    )


def _normalize_unsafe_numbers(text: Column) -> Column:
    pattern = lit(
        rf"(?s)\G({_SAFE_PREFIX_PATTERN}(?={_NUMBER_PATTERN})|.+)({_NUMBER_PATTERN})?"
    )
    rewritten = zip_with(
        regexp_extract_all(text, pattern, 1),
        regexp_extract_all(text, pattern, 2),
        lambda prefix, number: concat_ws(
            "", prefix, when(number != "", _normalize_number(number))
        ),
    )
    return array_join(rewritten, "")


def _normalize_number(number: Column) -> Column:
    """Shorten ``number`` to a decimal that rounds the same at scale 4; non-integers remain so."""
    int_part, fraction, exponent_text = (
        regexp_extract(number, r"(\d+)\.?(\d*)[eE]?(.*)", group) for group in (1, 2, 3)
    )
    exponent = zeroifnull(exponent_text.try_cast("double"))
    num_digits = length(rtrim(concat(int_part, fraction), lit("0")))
    point_pos = length(int_part) + exponent
    # Short-circuit tiny values: a cast would expand every zero of a large negative exponent.
    rounded = (
        when(point_pos < -5, "0")
        .otherwise(number)
        .try_cast("decimal(30,4)")
        .cast("string")
    )
    normalized = concat(rounded, when(num_digits > point_pos, "1").otherwise(""))
    return when(num_digits == 0, "0").otherwise(
        coalesce(normalized, lit(_OVERFLOW_SENTINEL))
    )
