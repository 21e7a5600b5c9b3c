"""Shared DuckDB SQL fragments for building expected query results.

The SQL favors simplicity over performance at scale and shares no logic with the Spark
implementation.
"""

from collections.abc import Iterable

MONEY = "DECIMAL(18,4)"
TOTAL = "DECIMAL(28,4)"

_AUDIT_FIELDS = {"_ingestion_ts": "time", "_batch_id": "uuid"}
# Landing folder, key columns and field types for each dataset.
FOLDERS = {
    "products": "products",
    "customers": "customers",
    "headers": "sales_customer",
    "lines": "sales_product",
}
KEYS = {
    "products": ["product_sku"],
    "customers": ["customer_id"],
    "headers": ["id"],
    "lines": ["sale_id", "line_no"],
}
PRODUCT = {
    "product_sku": "text",
    "description": "text",
    "unit_amount": "money",
    "supplier": "text",
}
CUSTOMER = {"customer_id": "text", "emails": "texts", "phone_numbers": "texts"}
HEADER = {
    "id": "bigint",
    "datetime": "time",
    "total_amount": "money",
    "customer_id": "text",
}
ITEM = {"product_sku": "text", "quantity": "int", "amount": "money"}
SALE = {**HEADER, "datetime": "text", "items": "items"}
FIELDS = {
    "products": {**PRODUCT, **_AUDIT_FIELDS},
    "customers": {**CUSTOMER, **_AUDIT_FIELDS},
    "headers": {**HEADER, **_AUDIT_FIELDS},
    "lines": {"sale_id": "bigint", "line_no": "int", **ITEM, **_AUDIT_FIELDS},
}

STORED_CURSOR = (
    "(SELECT last_sales_id FROM ingestion_state WHERE source_name = 'sales')"
)
START_ID = f"coalesce({STORED_CURSOR}, 1)"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def key_text(dataset: str) -> str:
    return " || '-' || ".join(f"{key}::VARCHAR" for key in KEYS[dataset])


def iso_time(text: str) -> str:
    local_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"(Z|[+-]\d\d:[0-5]\d)"
    return f"""try_cast(CASE WHEN {text} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text}, '{local_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{local_pattern}{offset_pattern}') THEN {text} END AS TIMESTAMPTZ)"""


def uuid(text: str) -> str:
    pattern = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    return f"CASE WHEN regexp_full_match(lower({text}), '{pattern}') THEN lower({text}) END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_month(timestamp: str) -> str:
    return f"date_trunc('month', {utc(timestamp)})::DATE"


def _to_scaled_integer(amount: str) -> str:
    return f"(({amount})::DECIMAL(32,4) * 10000)::HUGEINT"


def _divide_rounded(dividend: str, divisor: str) -> str:
    """Divide and round using integer arithmetic, because DuckDB divides decimals as doubles."""
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))::DECIMAL(28,0)"


def discount(price: str) -> str:
    gross = f"({_to_scaled_integer(price)} * quantity)"
    basis_points = _divide_rounded(
        f"10000 * ({gross} - {_to_scaled_integer('amount')})", gross
    )
    fraction = f"try_cast({basis_points} * 0.0001 AS {MONEY})"
    return f"CASE WHEN quantity > 0 AND {price} <> 0 THEN {fraction} END"


def prorated(total: str, weight: str, total_weight: str) -> str:
    return f"({_divide_rounded(f'{_to_scaled_integer(total)} * {weight}', total_weight)} * 0.0001)"


def mean(value: str) -> str:
    scaled_mean = _divide_rounded(
        f"10000 * {_to_scaled_integer(f'sum({value})')}", f"nullif(count({value}), 0)"
    )
    return f"({scaled_mean} * 0.00000001)::DECIMAL(22,8)"


KPIS = f"""sum(quantity)::DECIMAL(20,0) AS total_units, sum(amount)::{TOTAL} AS total_revenue,
    {mean("discount_perc")} AS avg_discount"""


def fact(
    lines: str = "silver_lines",
    headers: str = "silver_headers",
    products: str = "silver_products",
) -> str:
    return f"""(
        SELECT sale_id, line_no, sale_id || '-' || line_no AS sales_item_id, datetime, customer_id,
            l.product_sku, quantity, amount, description, supplier,
            {discount("unit_amount")} AS discount_perc
        FROM {lines} l JOIN {headers} h ON id = sale_id
        LEFT JOIN {products} p ON p.product_sku = l.product_sku)"""


def json_field(record: str, name: str, field_type: str) -> str:
    """Extract a field from a JSON object, yielding null if it does not match ``field_type``."""
    json_type = f"json_type({record}, '$.{name}')"
    text = f"json_extract_string({record}, '$.{name}')"
    elements = f"json_extract({record}, '$.{name}[*]')"
    is_number = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if field_type == "items":
        item_fields = ", ".join(
            f"{n} := {json_field('item', n, t)}" for n, t in ITEM.items()
        )
        items = f"list_transform({elements}, lambda item: struct_pack({item_fields}))"
        return f"CASE WHEN {json_type} = 'ARRAY' THEN {items} END"
    non_strings = (
        f"list_filter({elements}, lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))"
    )
    is_integer = f"{is_number} AND try_cast({text} AS DOUBLE) % 1 = 0"
    matches_type, value = {
        "text": (f"{json_type} = 'VARCHAR'", text),
        "time": (f"{json_type} = 'VARCHAR'", iso_time(text)),
        "uuid": (f"{json_type} = 'VARCHAR'", uuid(text)),
        "money": (is_number, f"try_cast({text} AS {MONEY})"),
        "int": (is_integer, f"try_cast({text} AS INTEGER)"),
        "bigint": (is_integer, f"try_cast({text} AS BIGINT)"),
        "texts": (
            f"{json_type} = 'ARRAY' AND len({non_strings}) = 0",
            f"json_extract_string({record}, '$.{name}[*]')",
        ),
    }[field_type]
    return f"CASE WHEN {matches_type} THEN {value} END"


def json_fields(fields: dict[str, str]) -> str:
    return ", ".join(
        f"{json_field('record', n, field_type)} AS {n}"
        for n, field_type in fields.items()
    )


def json_object(text: str) -> str:
    valid_json = f"CASE WHEN json_valid({text}) THEN {text} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {text} END"


PAGES = f"""(
    SELECT *, json_extract(envelope, '$.items[*]') AS elements,
        coalesce(json_type(envelope, '$.items'), 'ARRAY') = 'ARRAY' AND envelope IS NOT NULL AS good
    FROM (SELECT *, CASE WHEN http_status = 200 THEN {json_object("body")} END AS envelope
          FROM api_responses))"""


def records(endpoint: str, fields: dict[str, str]) -> str:
    return f"""(
        SELECT *, {json_fields(fields)}
        FROM (SELECT response_id, run_ts, start_sales_id, unnest(elements) AS record,
                  generate_subscripts(elements, 1)::INTEGER AS position
              FROM {PAGES} WHERE endpoint = '{endpoint}')
        WHERE json_type(record) = 'OBJECT')"""


def qualify_last_fetched(key: str) -> str:
    order_by = "ORDER BY response_id DESC, position DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {key} {order_by}) = 1"


NEW_SALES = f"""(
    SELECT {", ".join(SALE)} FROM {records("/sales", SALE)}
    WHERE id >= {START_ID} {qualify_last_fetched("id")})"""


def sale_lines(sales: str) -> str:
    return f"""(
        SELECT * EXCLUDE (item), id AS sale_id, item.product_sku, item.quantity, item.amount
        FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
                  generate_subscripts(items, 1)::INTEGER AS line_no FROM {sales}))"""


DELIVERIES = "(SELECT DISTINCT * FROM sale_feed)"
LATEST_DELIVERIES = """(
    SELECT * FROM sale_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_no DESC) = 1)"""
FEED_HEADERS = f"""(
    SELECT id, customer_id, {iso_time("datetime")} AS datetime FROM {LATEST_DELIVERIES})"""
FEED_LINES = f"""(
    SELECT sale_id, line_no, product_sku, quantity, amount FROM {sale_lines("sale_feed")}
    QUALIFY row_number() OVER (PARTITION BY sale_id, line_no ORDER BY delivery_no DESC) = 1)"""


def conformed_text(dataset: str) -> str:
    """Parse the lines of a dataset's completed files into typed fields, ``blank`` and ``fault``."""
    fields = FIELDS[dataset]
    has_bad_value = " OR ".join(
        f"({n} IS NULL AND json_type(record, '$.{n}') <> 'NULL')" for n in fields
    )
    return f"""(
        SELECT *, CASE WHEN blank THEN NULL WHEN record IS NULL THEN 'malformed'
            WHEN NOT list_has_all({list(fields)}, json_keys(record)) THEN 'unknown_field'
            WHEN {has_bad_value} THEN 'bad_value' END AS fault
        FROM (SELECT *, {json_fields(fields)}
              FROM (SELECT *, trim(raw_line, ' ') = '' AS blank, {json_object("raw_line")} AS record
                    FROM bronze_text
                    WHERE dataset = '{FOLDERS[dataset]}' AND file_name LIKE '%.ndjson')))"""


def is_readable(dataset: str) -> str:
    """Build a predicate checking that a bronze row's batch id and timestamps are well formed."""
    timestamp_columns = [
        name for name, field_type in FIELDS[dataset].items() if field_type == "time"
    ]
    checks = [
        f"({name} IS NULL OR {iso_time(name)} IS NOT NULL)"
        for name in timestamp_columns
    ]
    return f"({uuid('_batch_id')} IS NOT NULL AND {' AND '.join(checks)})"


def batch_validation_results(dataset: str) -> str:
    """Select the ``batch_rows`` count and ``accepted`` flag for each bronze file of a dataset."""
    return f"""(
        SELECT file_name, count(*) AS batch_rows, count(DISTINCT {key_text(dataset)}) = count(*)
            AND bool_and({is_readable(dataset)}) AS accepted
        FROM bronze_{dataset} GROUP BY file_name)"""


def newest_file(dataset: str) -> str:
    return f"(SELECT max(file_name) FROM bronze_{dataset})"


def accepted_rows(dataset: str) -> str:
    parsers = {"time": iso_time, "uuid": uuid}
    columns = [
        f"{parsers.get(field_type, str)(n)} AS {n}"
        for n, field_type in FIELDS[dataset].items()
    ]
    return f"""(
        SELECT file_name, {", ".join(columns)} FROM bronze_{dataset}
        WHERE file_name IN (SELECT file_name FROM {batch_validation_results(dataset)} WHERE accepted))"""


def upserted(dataset: str, batch: str) -> str:
    """Select the result of upserting a batch into a silver table. Batch keys must be unique."""
    unmatched = (
        f"silver_{dataset} ANTI JOIN {batch} b USING ({', '.join(KEYS[dataset])})"
    )
    merged = f"SELECT * FROM {unmatched} UNION ALL BY NAME SELECT * FROM {batch}"
    return f"(SELECT {', '.join(FIELDS[dataset])} FROM ({merged}))"


def after_newest_batch(dataset: str) -> str:
    batch = f"(SELECT * FROM {accepted_rows(dataset)} WHERE file_name = {newest_file(dataset)})"
    return upserted(dataset, batch)


def after_all_batches(dataset: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {', '.join(KEYS[dataset])} ORDER BY file_name DESC)"
    return upserted(
        dataset, f"(SELECT * FROM {accepted_rows(dataset)} QUALIFY {row_number} = 1)"
    )


def labels(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda label: label IS NOT NULL)"


# Failure counts for the key checks. The input has one row per ``key``, with its row count ``n``.
KEY_CHECKS = {
    "not_null": "sum(n) FILTER (key IS NULL)",
    "unique": "count(key) FILTER (n > 1)",
}


def full_join_lines_and_headers(lines: str, headers: str) -> str:
    return f"""(
        SELECT coalesce(sale_id, id) AS sale_id, line_no, datetime, total_amount, customer_id,
            product_sku, quantity, amount
        FROM {lines} l FULL JOIN {headers} h ON id = sale_id)"""
