"""Expected results of the data quality queries, in DuckDB SQL."""

from tillhouse.queries import shared_sql as sql
from tillhouse.queries.gold_sql import SALES_ITEM

CHECK_NOT_NULL = sql.union_all(
    f"SELECT sales_item_id, '{name}' AS column_name FROM ({SALES_ITEM}) WHERE {name} IS NULL"
    for name in "sales_datetime item_amount item_quantity product_sku product_description".split()
)

_UNMERGED_KEY_COUNTS = {
    "dim_product": f"""(SELECT product_sku AS key, count(*) AS n
        FROM (SELECT DISTINCT {", ".join(sql.PRODUCT)} FROM bronze_products) GROUP BY 1)""",
    "dim_customer": f"""(SELECT customer_id AS key, count(*) AS n
        FROM (SELECT DISTINCT {", ".join(sql.CUSTOMER)} FROM bronze_customers) GROUP BY 1)""",
    "sales_item": f"""(SELECT {sql.key_text("lines")} AS key, count(*) AS n
        FROM bronze_lines GROUP BY 1)""",
}

CHECK_UNIQUE = sql.union_all(
    f"""
    SELECT '{model}' AS model, key AS unique_field, n AS n_records
    FROM {key_counts} WHERE key IS NOT NULL AND n > 1"""
    for model, key_counts in _UNMERGED_KEY_COUNTS.items()
)

CHECK_SUMMARY = sql.union_all(
    f"""
    SELECT '{model}' AS model, '{check}' AS check_name, coalesce({failures}, 0)::BIGINT AS failures,
        failures <> 0 AS should_warn, failures <> 0 AS should_error FROM {key_counts}"""
    for model, key_counts in _UNMERGED_KEY_COUNTS.items()
    for check, failures in sql.KEY_CHECKS.items()
)

CHECK_RELATIONSHIPS = sql.union_all(
    f"""
    SELECT '{check}' AS check_name, {key}::VARCHAR AS key_value, count(*) AS row_count
    FROM silver_{table}
    WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {target_key} FROM silver_{target})
    GROUP BY {key}"""
    for check, table, key, target, target_key in [
        ("line_without_header", "lines", "sale_id", "headers", "id"),
        ("header_without_lines", "headers", "id", "lines", "sale_id"),
        ("unknown_product", "lines", "product_sku", "products", "product_sku"),
        ("unknown_customer", "headers", "customer_id", "customers", "customer_id"),
    ]
)

PROFILE_SILVER = sql.union_all(
    f"""
    SELECT 'silver_{dataset}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        (SELECT coalesce(max(n), 0)
         FROM (SELECT count({name}) AS n FROM silver_{dataset} GROUP BY {name})) AS top_count
    FROM silver_{dataset}"""
    for dataset, fields in sql.FIELDS.items()
    for name in fields
)


def _validation_sql(
    columns: str, rules: dict[str, str], source: str, more: str = ""
) -> str:
    violations = f"{sql.labels(rules)} AS violations"
    return f"SELECT {columns}, {violations}, {more} len(violations) = 0 AS is_valid FROM {source}"


VALIDATE_PRODUCTS = _validation_sql(
    f"file_name, {', '.join(sql.PRODUCT)}",
    {
        "sku_missing": "product_sku IS NULL",
        "description_missing": "description IS NULL",
        "price_missing": "unit_amount IS NULL",
        "price_negative": "unit_amount < 0",
        "supplier_missing": "supplier IS NULL",
    },
    "bronze_products",
)

_IS_INVALID_EMAIL = r"""e IS NULL OR regexp_matches(e, '[ \t\n\v\f\r]') OR len(split(e, '@')) <> 2
    OR e LIKE '@%' OR split(e, '@')[2] NOT LIKE '%.%' OR '' IN split(split(e, '@')[2], '.')"""

VALIDATE_CUSTOMERS = _validation_sql(
    """file_name, customer_id, coalesce(emails, []) AS emails,
    coalesce(phone_numbers, []) AS phone_numbers""",
    {
        "id_missing": "customer_id IS NULL",
        "email_invalid": f"""len(list_filter(
            list_transform(emails, lambda e: trim(e, ' ')), lambda e: {_IS_INVALID_EMAIL})) > 0""",
        "phone_missing": "list_count(phone_numbers) < len(phone_numbers)",
    },
    "bronze_customers",
)

VALIDATE_SALES = _validation_sql(
    "delivery_no, id",
    {
        "id_invalid": "id IS NULL OR id < 1",
        "datetime_missing": "datetime IS NULL",
        "total_invalid": "total_amount IS NULL OR total_amount < 0",
        "customer_missing": "customer_id IS NULL",
        "items_missing": "items IS NULL",
        "line_invalid": "positions IS NOT NULL",
    },
    f"""{sql.DELIVERIES} LEFT JOIN (
        SELECT delivery_no, list(line_no ORDER BY line_no) AS positions
        FROM {sql.sale_lines(sql.DELIVERIES)}
        WHERE (product_sku IS NOT NULL AND quantity >= 1 AND amount >= 0) IS NOT TRUE
        GROUP BY 1) USING (delivery_no)""",
    more="coalesce(positions, []) AS bad_lines,",
)

_IS_VALID = {
    "products": "description IS NOT NULL AND supplier IS NOT NULL AND unit_amount >= 0",
    "customers": f"""list_count(phone_numbers) IS NOT DISTINCT FROM len(phone_numbers) AND 0 = len(
        list_filter(list_transform(coalesce(emails, []), lambda e: trim(e, ' ')),
            lambda e: {_IS_INVALID_EMAIL}))""",
    "headers": "id >= 1 AND datetime IS NOT NULL AND customer_id IS NOT NULL AND total_amount >= 0",
    "lines": "product_sku IS NOT NULL AND quantity >= 1 AND amount >= 0",
}
_SALE_ID = {"headers": "id", "lines": "sale_id"}
_RECORD_VALIDATION_RESULTS = sql.union_all(
    f"""
    SELECT dataset, file_name, line_pos, {_SALE_ID.get(dataset, "NULL")} AS sale,
        coalesce(fault, CASE WHEN {sql.key_text(dataset)} IS NULL THEN 'null_key'
            WHEN ({is_valid}) IS NOT TRUE THEN 'rule_broken' END) AS own
    FROM {sql.conformed_text(dataset)} WHERE NOT blank"""
    for dataset, is_valid in _IS_VALID.items()
)

VALIDATE_LANDED_BATCHES = f"""
SELECT dataset, file_name, line_pos, coalesce(own, CASE WHEN sale IS NULL THEN 'valid'
    WHEN NOT bool_or(dataset = 'sales_customer') OVER members THEN 'no_header'
    WHEN count(own) OVER members > 0 THEN 'sale_invalid' ELSE 'valid' END) AS verdict
FROM ({_RECORD_VALIDATION_RESULTS}) WINDOW members AS (PARTITION BY file_name, sale)
"""
