"""Expected results of the streaming queries after all input is processed, in DuckDB SQL."""

from tillhouse.queries import shared_sql as sql
from tillhouse.queries.gold_sql import FACT_COLUMNS

STREAM_SALES_SOURCE = f"SELECT * FROM {sql.NEW_SALES}"

STREAM_SALES_TO_SILVER = f"""
WITH sales AS (
    SELECT * REPLACE ({sql.iso_time("datetime")} AS datetime) FROM {sql.NEW_SALES} polled
    WHERE polled.datetime IS NULL OR {sql.iso_time("polled.datetime")} IS NOT NULL
), lines AS {sql.upserted("lines", sql.sale_lines("sales"))},
headers AS {sql.upserted("headers", "sales")}
SELECT *, coalesce((SELECT max(id) + 1 FROM {sql.NEW_SALES}), {sql.STORED_CURSOR}) AS next_start
FROM {sql.full_join_lines_and_headers("lines", "headers")}
"""

STREAM_BRONZE_TO_SILVER = f"SELECT * FROM {sql.after_all_batches('headers')}"

STREAM_CUSTOMER_DIMENSION = f"""
SELECT customer_id, emails, phone_numbers, _ingestion_ts AS _last_ingestion_ts
FROM {sql.after_all_batches("customers")}
"""

STREAM_PRICE_CHANGES = """
SELECT product_sku, file_name,
    lag(new_price) OVER (PARTITION BY product_sku ORDER BY file_name NULLS FIRST) AS old_price,
    new_price
FROM (SELECT product_sku, file_name, max(unit_amount) AS new_price FROM bronze_products GROUP BY ALL
      UNION ALL SELECT product_sku, NULL, unit_amount FROM silver_products)
WHERE product_sku IS NOT NULL AND new_price IS NOT NULL
QUALIFY file_name IS NOT NULL AND old_price IS DISTINCT FROM new_price
"""

STREAM_SALES_ITEM = f"""
SELECT file_name, {FACT_COLUMNS}
FROM (SELECT l.*, {sql.key_text("lines")} AS sales_item_id, description,
          {sql.iso_time("h.datetime")} AS datetime, {sql.discount("unit_amount")} AS discount_perc
      FROM bronze_lines l JOIN bronze_headers h ON h.file_name = l.file_name AND id = sale_id
      LEFT JOIN silver_products p ON p.product_sku = l.product_sku)
"""

STREAM_CALENDAR_KPIS = f"""
SELECT {sql.utc("datetime")}::DATE AS sale_date, count(*) AS line_count,
    sum(quantity)::DECIMAL(20,0) AS total_units, sum(amount)::{sql.TOTAL} AS total_revenue
FROM {sql.FEED_LINES} JOIN {sql.FEED_HEADERS} ON id = sale_id GROUP BY 1
"""

STREAM_NEW_SALES_HOURLY = f"""
SELECT timezone('UTC', date_trunc('hour', {sql.utc("received_at")})) AS hour_start,
    count(id) FILTER (is_first) AS new_sales, count(id) FILTER (NOT is_first) AS resent_sales,
    count(*) - count(id) AS keyless_sales,
    coalesce(sum(total_amount) FILTER (is_first AND id IS NOT NULL), 0)::{sql.TOTAL} AS new_amount
FROM (SELECT *, delivery_no = min(delivery_no) OVER (PARTITION BY id) AS is_first
      FROM {sql.DELIVERIES})
GROUP BY 1
"""

STREAM_QUARANTINE_LINES = sql.union_all(
    f"""
    SELECT dataset, file_name, line_pos, coalesce(fault, 'null_key') AS fault, raw_line
    FROM {sql.conformed_text(dataset)} checked
    WHERE NOT blank AND (checked.fault IS NOT NULL OR {sql.key_text(dataset)} IS NULL)"""
    for dataset in sql.KEYS
)
