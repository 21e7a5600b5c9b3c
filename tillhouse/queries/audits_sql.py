"""DuckDB reference SQL for the audit queries."""

import string

from tillhouse.queries import shared_sql as sql

RECONCILE_SALE_TOTALS = f"""
SELECT id, total_amount, count(sale_id) AS line_count,
    count(sale_id) - count(amount) AS null_amounts,
    coalesce(sum(amount), 0)::{sql.TOTAL} AS line_total,
    (total_amount - line_total)::{sql.TOTAL} AS difference
FROM silver_headers LEFT JOIN silver_lines ON sale_id = id
GROUP BY id, total_amount HAVING difference IS DISTINCT FROM 0
"""

DISCOUNT_COVERAGE = f"""
SELECT {sql.utc_month("datetime")} AS month,
    CASE WHEN id IS NULL THEN 'no_header' WHEN p.product_sku IS NULL THEN 'unknown_product'
        WHEN unit_amount IS NULL THEN 'no_price' WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN amount IS NULL THEN 'no_amount' WHEN unit_amount = 0 THEN 'zero_price'
        WHEN amount < unit_amount::{sql.TOTAL} * quantity THEN 'below_list'
        WHEN amount = unit_amount::{sql.TOTAL} * quantity THEN 'at_list'
        ELSE 'above_list' END AS outcome,
    count(*) AS line_count, coalesce(sum(amount), 0)::{sql.TOTAL} AS amount
FROM silver_lines l LEFT JOIN silver_headers ON id = sale_id
LEFT JOIN silver_products p ON p.product_sku = l.product_sku
GROUP BY 1, 2
"""

SALE_ID_GAPS = """
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
    (SELECT count(*) FROM silver_lines WHERE sale_id BETWEEN gap_start AND gap_end) AS orphan_lines
FROM (SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end FROM silver_headers)
WHERE gap_start <= gap_end
"""

STALE_TRAILING_LINES = """
SELECT sale_id, line_no,
    max(line_no) FILTER (l._batch_id = h._batch_id) OVER (PARTITION BY sale_id) AS current_lines,
    product_sku, amount, l._batch_id
FROM silver_lines l JOIN silver_headers h ON id = sale_id
WHERE l._batch_id IS NOT NULL QUALIFY line_no > current_lines
"""

_LINE_LIST = "list((line_no, product_sku, quantity, amount) ORDER BY line_no)"
_DIFFERENCES = {
    "datetime": f"{sql.iso_time('f.datetime')} IS DISTINCT FROM h.datetime",
    "total_amount": "f.total_amount IS DISTINCT FROM h.total_amount",
    "customer_id": "f.customer_id IS DISTINCT FROM h.customer_id",
    "lines": "sent.lines IS DISTINCT FROM kept.lines",
}

CORRECTIONS_BELOW_CURSOR = f"""
WITH sent AS (
    SELECT sale_id, {_LINE_LIST} AS lines FROM {sql.sale_lines(sql.LATEST_DELIVERIES)} GROUP BY 1
), kept AS (SELECT sale_id, {_LINE_LIST} AS lines FROM silver_lines GROUP BY 1)
SELECT f.id, delivery_no, if(h.id IS NULL, ['missing'], {sql.labels(_DIFFERENCES)}) AS differences
FROM {sql.LATEST_DELIVERIES} f LEFT JOIN silver_headers h ON h.id = f.id
LEFT JOIN sent ON sent.sale_id = f.id LEFT JOIN kept ON kept.sale_id = f.id
WHERE f.id < {sql.START_ID} AND len(differences) > 0
"""

DOUBLE_BOOKED_SALES = f"""
SELECT id, min(id) OVER same AS first_id, count(*) OVER same AS copies, line_total
FROM (SELECT id, customer_id, datetime, coalesce(sum(amount), 0)::{sql.TOTAL} AS line_total,
          list((product_sku, quantity, amount) ORDER BY line_no) AS lines
      FROM silver_headers JOIN silver_lines ON sale_id = id
      WHERE customer_id IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL)
WINDOW same AS (PARTITION BY customer_id, datetime, lines)
QUALIFY id > first_id
"""

REVENUE_OVERSTATEMENT = f"""
WITH copies AS ({DOUBLE_BOOKED_SALES}), stale AS ({STALE_TRAILING_LINES}), marked AS (
    SELECT {sql.utc("datetime")}::DATE AS sale_date, amount,
        CASE WHEN sale_id IN (SELECT id FROM copies) THEN 'copy'
            WHEN sales_item_id IN (SELECT {sql.key_text("lines")} FROM stale) THEN 'stale'
            ELSE 'sound' END AS kind
    FROM {sql.fact()}
)
SELECT sale_date, coalesce(sum(amount), 0)::{sql.TOTAL} AS reported,
    coalesce(sum(amount) FILTER (kind = 'copy'), 0)::{sql.TOTAL} AS double_booked,
    coalesce(sum(amount) FILTER (kind = 'stale'), 0)::{sql.TOTAL} AS stale,
    coalesce(sum(amount) FILTER (kind = 'sound'), 0)::{sql.TOTAL} AS corrected
FROM marked GROUP BY 1
"""

_SKU_CORE = f"""ltrim(translate(replace(replace(product_sku, ' ', ''), '-', ''),
    '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '0')"""

MISSPELLED_SKUS = f"""
SELECT product_sku,
    (SELECT min(product_sku) FROM silver_products WHERE {_SKU_CORE} = core HAVING count(*) = 1)
        AS likely_sku,
    line_count, amount
FROM (SELECT product_sku, {_SKU_CORE} AS core, count(*) AS line_count,
          coalesce(sum(amount), 0)::{sql.TOTAL} AS amount
      FROM silver_lines ANTI JOIN silver_products USING (product_sku)
      WHERE product_sku IS NOT NULL GROUP BY 1)
"""

LATE_ARRIVALS = f"""
SELECT load_date, count(*) AS sale_count, count(*) FILTER (lag > 86400) AS late_sales,
    count(DISTINCT sale_date) FILTER (lag > 86400) AS days_restated,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag, max(lag) AS max_lag
FROM (SELECT {sql.utc("_ingestion_ts")}::DATE AS load_date,
          {sql.utc("datetime")}::DATE AS sale_date,
          (floor(epoch(_ingestion_ts)) - floor(epoch(datetime)))::BIGINT AS lag
      FROM silver_headers)
WHERE lag IS NOT NULL GROUP BY load_date
"""
