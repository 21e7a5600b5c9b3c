"""DuckDB reference SQL for the load queries."""

from tillhouse.queries import audits_sql, gold_sql
from tillhouse.queries import shared_sql as sql

LOAD_PRODUCTS = f"SELECT * FROM {sql.after_newest_batch('products')}"

LOAD_CUSTOMERS = f"SELECT * FROM {sql.after_newest_batch('customers')}"

LOAD_SALE_HEADERS = f"""
SELECT *, greatest({sql.STORED_CURSOR}, (
    SELECT max(id) FROM {sql.accepted_rows("headers")}
    WHERE file_name = {sql.newest_file("headers")})) AS cursor_after
FROM {sql.after_newest_batch("headers")}
"""

LOAD_SALE_LINES = f"SELECT * FROM {sql.after_newest_batch('lines')}"

_LOAD_STEPS = sql.union_all(
    f"""
    SELECT {step} AS step, '{dataset}' AS dataset, max(file_name) AS file_name,
        coalesce(max(batch_rows), 0) AS batch_rows, coalesce(max(accepted), false) AS accepted,
        (SELECT count(*) FROM silver_{dataset}) AS rows_before,
        (SELECT count(*) FROM bronze_{dataset} JOIN silver_{dataset} USING ({", ".join(keys)})
         WHERE file_name = {sql.newest_file(dataset)}) AS known
    FROM {sql.batch_validation_results(dataset)} WHERE file_name = {sql.newest_file(dataset)}"""
    for step, (dataset, keys) in enumerate(sql.KEYS.items(), start=1)
)

LOAD_ALL_SILVER = f"""
WITH steps AS ({_LOAD_STEPS}), statuses AS (
    SELECT *, CASE WHEN step > (SELECT min(step) FROM steps WHERE NOT accepted) THEN 'not_run'
        WHEN accepted THEN 'loaded' ELSE 'rejected' END AS status
    FROM steps
)
SELECT step, dataset, status, file_name, batch_rows,
    if(status = 'loaded', batch_rows - known, 0) AS inserted,
    if(status = 'loaded', known, 0) AS replaced, rows_before + inserted AS table_rows
FROM statuses
"""

CATCH_UP_SALE_LINES = f"SELECT * FROM {sql.after_all_batches('lines')}"

LOAD_PRODUCTS_WITH_QUARANTINE = f"""
WITH sound AS (
    SELECT * FROM {sql.conformed_text("products")} WHERE fault IS NULL AND product_sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY file_name DESC, line_pos DESC) = 1
)
SELECT * FROM {sql.upserted("products", "sound")}
"""

REWIND_CURSOR = """
WITH rewound AS (
    SELECT 'sales' AS source_name, max(id) + 1 AS last_sales_id,
        TIMESTAMPTZ '2026-01-01 00:00:00+00' AS last_run_ts,
        (SELECT note FROM ingestion_state WHERE source_name = 'sales') AS note
    FROM silver_headers HAVING count(*) > 0
)
SELECT * FROM ingestion_state ANTI JOIN rewound USING (source_name) UNION ALL SELECT * FROM rewound
"""

_RESYNCED_LINES = f"""(
    SELECT * FROM silver_lines WHERE sale_id NOT IN (SELECT id FROM repairs)
    UNION ALL BY NAME
    SELECT sale_id, line_no, product_sku, quantity, amount FROM {sql.sale_lines("repairs")})"""

RESYNC_SALES = f"""
WITH repairs AS (
    SELECT * REPLACE ({sql.iso_time("datetime")} AS datetime) FROM {sql.DELIVERIES} sent
    WHERE delivery_no IN (SELECT delivery_no FROM ({audits_sql.CORRECTIONS_BELOW_CURSOR}))
        AND id >= 1 AND items IS NOT NULL
        AND (sent.datetime IS NULL OR {sql.iso_time("sent.datetime")} IS NOT NULL)
)
SELECT *, sale_id IN (SELECT id FROM repairs) AS repaired
FROM {sql.full_join_lines_and_headers(_RESYNCED_LINES, sql.upserted("headers", "repairs"))}
"""

SCAN_LAYER_TABLES = sql.union_all(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS table_name, 0::BIGINT AS rows_before,
        count(*) AS rows_after, max({timestamp_column}) AS last_loaded FROM {source}"""
    for layer, name, source, timestamp_column in [
        *[
            ("silver", name, f"silver_{d}", "_ingestion_ts")
            for d, name in sql.FOLDERS.items()
        ],
        ("meta", "ingestion_state", "ingestion_state", "last_run_ts"),
    ]
)

EXPORT_TO_DATABASE = "SELECT * FROM silver_headers"

_LENGTH = "len({})"
_NUMBER = "{}"
_SECONDS = "epoch_us({})::DECIMAL(20,0) * 0.000001"
_GOLD_COLUMNS = {
    "dim_product": {
        _LENGTH: ["product_id", "description", "supplier"],
        _NUMBER: ["unit_amount"],
        _SECONDS: ["_last_ingestion_ts"],
    },
    "dim_customer": {
        _LENGTH: ["customer_id", "emails", "phone_numbers"],
        _SECONDS: ["_last_ingestion_ts"],
    },
    "sales_item": {
        _LENGTH: ["sales_item_id", "product_sku", "product_description"],
        _NUMBER: ["item_amount", "item_quantity", "discount_perc"],
        _SECONDS: ["sales_datetime"],
    },
    "mart_daily_kpis": {
        _NUMBER: ["day", "total_units", "total_revenue", "avg_discount"]
    },
}

PUBLISH_GOLD_TO_DATABASE = sql.union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        coalesce(sum({expr_template.format(column)}), 0)::DECIMAL(38,8) AS total
    FROM ({getattr(gold_sql, table.upper())})"""
    for table, columns_by_template in _GOLD_COLUMNS.items()
    for expr_template, columns in columns_by_template.items()
    for column in columns
)
