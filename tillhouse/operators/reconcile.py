"""Reconcile the sales tables to find data quality issues that key checks cannot detect."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    conv,
    count,
    count_if,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    translate,
    when,
)

from tillhouse.datasets import MONEY_TOTAL, SALE_ITEM_SCHEMA
from tillhouse.functions.labels import all_matching_labels, first_matching_label
from tillhouse.functions.money import coalesce_money_total
from tillhouse.functions.strict_json import to_json_line
from tillhouse.functions.times import iso_instant, utc_date, utc_month
from tillhouse.operators.models import join_sale_headers
from tillhouse.operators.ordered import running_sum
from tillhouse.operators.rows import enable_skew_join, union_all
from tillhouse.operators.sales import get_latest_deliveries, explode_sale_lines
from tillhouse.sources.scratch import materialize


def total_mismatches(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find sales whose header total is null or differs from the sum of their lines."""
    sale_totals = lines.groupBy(col("sale_id").alias("id")).agg(
        count("*").alias("line_count"),
        count_if(col("amount").isNull()).alias("null_amounts"),
        F.sum("amount").alias("line_total"),
    )
    difference = (col("total_amount") - col("line_total")).cast(MONEY_TOTAL)
    return (
        headers.select("id", "total_amount")
        .join(sale_totals, "id", "left")
        .fillna(0, ["line_count", "null_amounts"])
        .withColumn("line_total", coalesce_money_total("line_total"))
        .withColumn("difference", difference)
        .filter(~col("difference").eqNullSafe(0))
    )


def discount_coverage(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize lines by month and outcome: no header, null-discount reason, or price vs. list."""
    sales = headers.select("id", utc_month("datetime").alias("month"))
    catalog = products.select(col("product_sku").alias("listed_sku"), "unit_amount")
    amount = col("amount")
    price = col("unit_amount")
    quantity = col("quantity")
    outcome = first_matching_label(
        {
            "no_header": col("id").isNull(),
            "unknown_product": col("listed_sku").isNull(),
            "no_price": price.isNull(),
            "bad_quantity": quantity.isNull() | (quantity <= 0),
            "no_amount": amount.isNull(),
            "zero_price": price == 0,
            "below_list": amount < price * quantity,
            "at_list": amount == price * quantity,
        },
        otherwise="above_list",
    )
    return (
        lines.join(sales, col("sale_id") == col("id"), "left")
        .join(catalog, col("product_sku") == col("listed_sku"), "left")
        .groupBy("month", outcome.alias("outcome"))
        .agg(
            count("*").alias("line_count"),
            coalesce_money_total(F.sum(amount)).alias("amount"),
        )
    )


def stale_trailing_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find stale lines left by an earlier version of a sale that had more lines.

    A line is current if it arrived in the same batch as its header. Stale lines are numbered after
    the last current line and are still counted as revenue.
    """
    batched_lines = lines.filter(col("_batch_id").isNotNull())
    header_batches = headers.select(
        col("id").alias("sale_id"), col("_batch_id").alias("sent")
    )
    is_current = col("_batch_id") == col("sent")
    affected_sales = (
        batched_lines.groupBy("sale_id", "_batch_id")
        .agg(F.max("line_no").alias("last_line"))
        .join(header_batches, "sale_id")
        .groupBy("sale_id")
        .agg(
            F.max(when(is_current, col("last_line"))).alias("current_lines"),
            F.max("last_line").alias("last_line"),
        )
        .filter(col("last_line") > col("current_lines"))
    )
    return (
        batched_lines.join(enable_skew_join(affected_sales), "sale_id")
        .filter(col("line_no") > col("current_lines"))
        .select(
            "sale_id", "line_no", "current_lines", "product_sku", "amount", "_batch_id"
        )
    )


def find_missed_corrections(
    feed: DataFrame, cursor: int, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Find sales below the cursor that differ from the stored data and will never be fetched."""
    source_sales = materialize(get_latest_deliveries(feed.filter(col("id") < cursor)))
    line_cols = ["sale_id", "line_no", *SALE_ITEM_SCHEMA.names]
    stored_lines = lines.join(source_sales, col("sale_id") == col("id"), "left_semi")
    # Line keys are unique on each side, so a matching line occurs exactly twice in the union.
    line_mismatches = (
        stored_lines.select(line_cols)
        .union(explode_sale_lines(source_sales).select(line_cols))
        .groupBy(line_cols)
        .count()
        .filter(col("count") == 1)
        .select(col("sale_id").alias("id"), lit(True).alias("lines_differ"))
        .distinct()
    )
    stored = col("stored")
    differences = when(stored.isNull(), lit(["missing"])).otherwise(
        all_matching_labels(
            {
                "datetime": ~iso_instant(col("datetime")).eqNullSafe(stored.datetime),
                "total_amount": ~col("total_amount").eqNullSafe(stored.total_amount),
                "customer_id": ~col("customer_id").eqNullSafe(stored.customer_id),
                "lines": col("lines_differ"),
            }
        )
    )
    header = struct("datetime", "total_amount", "customer_id").alias("stored")
    return (
        source_sales.join(
            headers.join(source_sales, "id", "left_semi").select("id", header),
            "id",
            "left",
        )
        .join(line_mismatches, "id", "left")
        .select("id", "delivery_no", differences.alias("differences"))
        .filter(size("differences") > 0)
    )


def double_bookings(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Find sales that duplicate an earlier sale's customer, time and ordered lines under a new id.

    Only sales that share a customer and time with another are candidates. They are grouped by a
    digest of their lines, which avoids both collecting a sale's lines and pairwise comparison.
    """
    match_keys = ["customer_id", "datetime"]
    valid_headers = headers.select("id", *match_keys).dropna()
    duplicate_keys = valid_headers.groupBy(match_keys).count().filter(col("count") > 1)
    candidates = valid_headers.join(
        enable_skew_join(duplicate_keys), match_keys, "left_semi"
    )
    candidate_lines = lines.join(candidates, col("sale_id") == col("id")).select(
        "id", *match_keys, "line_no", *SALE_ITEM_SCHEMA.names
    )
    sale_digests = _compute_line_digest(
        materialize(candidate_lines), ["id", *match_keys]
    )
    duplicate_groups = (
        sale_digests.groupBy(*match_keys, "digest")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        sale_digests.join(enable_skew_join(duplicate_groups), [*match_keys, "digest"])
        .filter(col("id") > col("first_id"))
        .select("id", "first_id", "copies", "line_total")
    )


def overstated_revenue(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute reported, double-booked, stale and corrected revenue per UTC date.

    Stale lines of a double-booked sale are excluded to avoid subtracting them twice.
    """
    duplicates = materialize(
        double_bookings(lines, headers).withColumnRenamed("id", "sale_id")
    )
    stale_lines = stale_trailing_lines(lines, headers).join(
        duplicates, "sale_id", "left_anti"
    )
    amounts = union_all(
        [
            lines.groupBy("sale_id").agg(F.sum("amount").alias("reported")),
            duplicates.select("sale_id", col("line_total").alias("double_booked")),
            stale_lines.select("sale_id", col("amount").alias("stale")),
        ]
    )
    corrected = col("reported") - col("double_booked") - col("stale")
    return (
        join_sale_headers(amounts, headers)
        .groupBy(utc_date("datetime").alias("sale_date"))
        .agg(
            *[
                coalesce_money_total(F.sum(name)).alias(name)
                for name in amounts.columns[1:]
            ]
        )
        .withColumn("corrected", corrected.cast(MONEY_TOTAL))
    )


def misspelled_skus(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each unknown SKU in the lines with its likely match in the catalog.

    A match is suggested only if exactly one catalog SKU is equal after normalizing ASCII case and
    removing spaces, dashes and leading zeros.
    """
    cleaned_sku = translate(
        "product_sku", string.ascii_lowercase + " -", string.ascii_uppercase
    )
    normalized_sku = regexp_replace(cleaned_sku, "^0+", "").alias("core")
    sku_lookup = products.groupBy(normalized_sku).agg(
        when(count("*") == 1, F.min("product_sku")).alias("likely_sku")
    )
    return (
        lines.filter(col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(
            count("*").alias("line_count"),
            coalesce_money_total(F.sum("amount")).alias("amount"),
        )
        .join(products, "product_sku", "left_anti")
        .select("*", normalized_sku)
        .join(sku_lookup, "core", "left")
        .select("product_sku", "likely_sku", "line_count", "amount")
    )


def _compute_line_digest(lines: DataFrame, sale_keys: list[str]) -> DataFrame:
    """Compute each sale's line total and a 240-bit XOR of its numbered lines' SHA-256 hashes."""
    # Renumber the lines: line numbers may have gaps, and only their order matters.
    numbered = running_sum(lines, ["line_no"], {"position": lit(1)}, ["id"])
    hashed = numbered.withColumn(
        "hash", sha2(to_json_line("position", *SALE_ITEM_SCHEMA.names), 256)
    )
    chunks = [
        conv(substring("hash", pos, 15), 16, 10).cast("bigint")
        for pos in (1, 16, 31, 46)
    ]
    return hashed.groupBy(sale_keys).agg(
        array(*[bit_xor(chunk) for chunk in chunks]).alias("digest"),
        coalesce_money_total(F.sum("amount")).alias("line_total"),
    )
