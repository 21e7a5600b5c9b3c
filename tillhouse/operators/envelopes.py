"""Parse API responses into records. A page is ``{"items": [records], "total_items": n}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    least,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from tillhouse.datasets import BIGINT, CATALOGS, SALE_SCHEMA, STRING
from tillhouse.functions import strict_json
from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.times import utc_date

FETCH_ORDER = ("response_id", "position")
OUTCOMES = (
    "ok",
    "empty",
    "bad_items",
    "malformed",
    "http_error",
    "unauthorized",
    "no_answer",
)


def is_valid_page() -> Column:
    """Return whether a parsed response is a valid page. Empty pages are valid."""
    return col("outcome").isin("ok", "empty")


def parse_envelopes(responses: DataFrame, *, verbatim: bool = False) -> DataFrame:
    """Add ``outcome``, plus ``items``, ``record_count`` and ``total_items`` for valid pages.

    A missing ``items`` field is classified as ``empty`` (no new data), whereas a null or non-list
    ``items`` is ``bad_items`` (a source error). The body is retained only for failed responses.
    For ``verbatim``, see ``strict_json.with_parsed_record``.
    """
    status = col("http_status")
    envelope = col("envelope")
    body = when(status == 200, col("body"))
    parsed = strict_json.with_parsed_record(
        responses, body, "envelope", verbatim=verbatim
    )
    parsed = parsed.withColumn(
        "items", strict_json.parse_record_array(envelope["items"])
    )
    record_count = coalesce(array_size("items"), lit(0))
    outcome = first_matching_label(
        {
            "no_answer": status.isNull(),
            "unauthorized": status == 401,
            "http_error": status != 200,
            "malformed": envelope.isNull(),
            "bad_items": envelope["items"].isNotNull() & col("items").isNull(),
            "empty": record_count == 0,
        },
        otherwise="ok",
    )
    detail_cols = {
        "record_count": when(is_valid_page(), record_count),
        "total_items": when(
            is_valid_page(),
            strict_json.try_cast_variant(envelope["total_items"], BIGINT),
        ),
        "body": when(~is_valid_page(), col("body")),
    }
    return (
        parsed.withColumn("outcome", outcome).withColumns(detail_cols).drop("envelope")
    )


def filter_failed_responses(pages: DataFrame) -> DataFrame:
    """Return the parsed responses that are not valid pages, with their outcome and body."""
    return pages.filter(~is_valid_page()).drop("items", "record_count", "total_items")


def records(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode pages into one ``record`` per object, with ``response_id`` and 1-based ``position``."""
    # Use posexplode_outer: with posexplode, Spark infers a filter that parses the page twice.
    return (
        pages.select(
            "response_id",
            *extra_cols,
            posexplode_outer("items").alias("position", "record"),
        )
        .filter(col("record").isNotNull())
        .withColumn("position", col("position") + 1)
    )


def parse_nested_sales(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse sales from pages into typed columns, without merging or validating them."""
    sale_cols = strict_json.fields(col("record"), SALE_SCHEMA)
    return records(pages, *extra_cols).select(*FETCH_ORDER, *extra_cols, *sale_cols)


def find_truncated_runs(pages: DataFrame) -> DataFrame:
    """The runs that got fewer records than the source claims, or only full pages and no claim."""
    all_pages_full = F.min(col("record_count") - col("page_limit")) >= 0
    is_truncated = coalesce(
        F.max("total_items") > F.sum("record_count"), all_pages_full
    )
    counts = [
        F.sum("record_count").alias("records"),
        F.max("total_items").alias("total_items"),
    ]
    return (
        pages.groupBy("run_ts")
        .agg(*counts, is_truncated.alias("short"))
        .filter("short")
        .drop("short")
    )


def summarize_daily_health(pages: DataFrame) -> DataFrame:
    """Count calls by outcome and records received, per endpoint and UTC date."""
    return pages.groupBy("endpoint", utc_date("run_ts").alias("run_date")).agg(
        count("*").alias("calls"),
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES],
        zeroifnull(F.sum("record_count")).alias("records"),
    )


def compute_catalog_shortfall(pages: DataFrame) -> DataFrame:
    """Compare each catalog run's distinct key count with the total reported by the source.

    This detects when the source silently truncates a catalog at the page size.
    """
    key_name = coalesce(
        *[when(col("endpoint") == c.endpoint, c.keys[0]) for c in CATALOGS]
    )
    run_keys = ["endpoint", "run_ts"]
    key_stats = (
        pages.filter(col("endpoint").isin([catalog.endpoint for catalog in CATALOGS]))
        .select(
            *run_keys, "outcome", "total_items", explode_outer("items").alias("record")
        )
        .groupBy(
            *run_keys,
            strict_json.try_cast_variant(col("record")[key_name], STRING).alias("key"),
        )
        .agg(
            count_if(~is_valid_page()).alias("failed_calls"),
            count("record").alias("records"),
            F.max("total_items").alias("total_items"),
        )
    )
    shortfall = col("total_items") - least("total_items", "distinct_keys")
    return (
        key_stats.groupBy(*run_keys)
        .agg(
            F.sum("failed_calls").alias("failed_calls"),
            F.sum("records").alias("records"),
            count("key").alias("distinct_keys"),
            F.max("total_items").alias("total_items"),
        )
        .withColumn("shortfall", shortfall)
    )
