"""Validation rules defined by the source system, applied by validation jobs but not by loads.

Each operator adds ``violations`` (the names of the failed rules) and ``is_valid``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    forall,
    isnull,
    size,
    struct,
    transform,
    when,
)

from tillhouse.functions.contacts import is_email
from tillhouse.functions.labels import all_matching_labels


def add_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``violations`` and ``is_valid``. ``rules`` maps each name to its failure condition."""
    validated = df.withColumn("violations", all_matching_labels(rules))
    return validated.withColumn("is_valid", size("violations") == 0)


def validate_products(products: DataFrame) -> DataFrame:
    """Check that all four product fields are present and the price is non-negative."""
    return add_violations(
        products,
        {
            "sku_missing": col("product_sku").isNull(),
            "description_missing": col("description").isNull(),
            "price_missing": col("unit_amount").isNull(),
            "price_negative": col("unit_amount") < 0,
            "supplier_missing": col("supplier").isNull(),
        },
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    """Check for null ids, malformed emails and null phones. Null contact arrays become empty."""
    contact_arrays = {
        name: coalesce(name, array()) for name in ("emails", "phone_numbers")
    }
    return add_violations(
        customers.withColumns(contact_arrays),
        {
            "id_missing": col("customer_id").isNull(),
            "email_invalid": ~forall("emails", is_email),
            "phone_missing": exists("phone_numbers", isnull),
        },
    )


def validate_sales(sales: DataFrame) -> DataFrame:
    """Check that all fields are present, ids and quantities are >= 1, and amounts are >= 0.

    ``bad_lines`` lists the 1-based positions of invalid lines. A sale may have no lines, and its
    total need not match their sum.
    """

    def position_if_invalid(item: Column, index: Column) -> Column:
        return when(_is_invalid_line(item), index + 1)

    invalid_positions = coalesce(
        array_compact(transform("items", position_if_invalid)), array()
    )
    return add_violations(
        sales.withColumn("bad_lines", invalid_positions),
        {
            **_header_rules(),
            "items_missing": col("items").isNull(),
            "line_invalid": size("bad_lines") > 0,
        },
    )


def validate_headers(headers: DataFrame) -> DataFrame:
    """Apply the header-level rules of ``validate_sales``."""
    return add_violations(headers, _header_rules())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply the line-level rule of ``validate_sales``."""
    line = struct("product_sku", "quantity", "amount")
    return add_violations(lines, {"line_invalid": _is_invalid_line(line)})


def _header_rules() -> dict[str, Column]:
    return {
        "id_invalid": _is_null_or_below(col("id"), 1),
        "datetime_missing": col("datetime").isNull(),
        "total_invalid": _is_null_or_below(col("total_amount"), 0),
        "customer_missing": col("customer_id").isNull(),
    }


def _is_invalid_line(line: Column) -> Column:
    return (
        line.product_sku.isNull()
        | _is_null_or_below(line.quantity, 1)
        | _is_null_or_below(line.amount, 0)
    )


def _is_null_or_below(value: Column, minimum: int) -> Column:
    return value.isNull() | (value < minimum)
