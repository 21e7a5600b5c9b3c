"""DuckDB reference SQL for the gold layer queries."""

from tillhouse.queries import shared_sql as sql

_DAY_OF_MONTH = f"day({sql.utc('datetime')})::INTEGER AS day"
_CALENDAR_DAY = f"{sql.utc('datetime')}::DATE::TIMESTAMP AS day"

HOURLY_REFRESH = f"""
WITH new_products AS (
    SELECT * FROM {sql.records("/products", sql.PRODUCT)}
    WHERE product_sku IS NOT NULL {sql.qualify_last_fetched("product_sku")}
), sales AS (
    SELECT * FROM {sql.records("/sales", sql.SALE)}
    WHERE id >= {sql.START_ID} AND (datetime IS NULL OR {sql.iso_time("datetime")} IS NOT NULL)
    {sql.qualify_last_fetched("id")}
), new_headers AS (
    SELECT id, {sql.iso_time("datetime")} AS datetime FROM sales
), lines AS {sql.upserted("lines", sql.sale_lines("sales"))},
headers AS {sql.upserted("headers", "new_headers")},
products AS {sql.upserted("products", "new_products")}
SELECT {_DAY_OF_MONTH}, {sql.KPIS} FROM {sql.fact("lines", "headers", "products")} GROUP BY 1
"""

_LOADS_PER_RUN = sql.union_all(
    f"""
    SELECT run_hour, {step} AS step, '{dataset}' AS dataset, max(file_name) AS file_name,
        coalesce(arg_max(accepted, file_name), false) AS succeeded
    FROM runs LEFT JOIN {sql.batch_validation_results(dataset)} ON file_name[:11] <= run_hour GROUP BY run_hour"""
    for step, dataset in enumerate(sql.KEYS)
)


def _silver_at_last_gold_build(dataset: str) -> str:
    """Return SQL for the silver table as of the latest gold build, for each run."""
    key_columns = ", ".join(sql.KEYS[dataset])
    return f"""(
        SELECT * FROM outcomes, (
            SELECT * FROM silver_{dataset}
            UNION ALL BY NAME SELECT * FROM {sql.accepted_rows(dataset)}
            WHERE file_name IN (SELECT file_name FROM loads WHERE dataset = '{dataset}'))
        WHERE file_name IS NULL OR file_name[:11] <= built
        QUALIFY row_number() OVER (PARTITION BY run_hour, {key_columns} ORDER BY file_name DESC) = 1)"""


GATED_GOLD_REFRESH = f"""
WITH runs AS (
    SELECT DISTINCT file_name[:11] AS run_hour
    FROM ({sql.union_all(f"SELECT file_name FROM bronze_{dataset}" for dataset in sql.KEYS)})
), loads AS ({_LOADS_PER_RUN}),
outcomes AS (
    SELECT *, max(run_hour) FILTER (published) OVER (ORDER BY run_hour) AS built
    FROM (SELECT run_hour, bool_and(succeeded) AS published,
              coalesce(list(dataset ORDER BY step) FILTER (NOT succeeded), []) AS failed_loads
          FROM loads GROUP BY run_hour)
), {", ".join(f"{dataset} AS {_silver_at_last_gold_build(dataset)}" for dataset in sql.KEYS)},
facts AS (
    SELECT run_hour, count(*) AS fact_rows, {sql.KPIS}
    FROM (SELECT l.run_hour, quantity, amount, {sql.discount("unit_amount")} AS discount_perc
          FROM lines l JOIN headers h ON h.run_hour = l.run_hour AND id = sale_id
          LEFT JOIN products p ON p.run_hour = l.run_hour AND p.product_sku = l.product_sku)
    GROUP BY run_hour
)
SELECT run_hour, failed_loads, published,
    (SELECT count(*) FROM products WHERE run_hour = o.run_hour) AS product_rows,
    (SELECT count(*) FROM customers WHERE run_hour = o.run_hour) AS customer_rows,
    coalesce(fact_rows, 0) AS fact_rows, total_revenue, avg_discount
FROM outcomes o LEFT JOIN facts USING (run_hour)
"""

DIM_PRODUCT = """
SELECT product_sku AS product_id, description, supplier, unit_amount,
    _ingestion_ts AS _last_ingestion_ts
FROM silver_products
"""

DIM_CUSTOMER = """
SELECT customer_id, emails, phone_numbers, _ingestion_ts AS _last_ingestion_ts FROM silver_customers
"""

JOIN_LINES_HEADERS = """
SELECT sale_id, line_no, product_sku, quantity, amount, datetime, customer_id
FROM silver_lines JOIN silver_headers ON id = sale_id
"""

JOIN_LINES_PRODUCTS = f"""
SELECT sale_id, line_no, product_sku, quantity, amount, description, unit_amount, supplier,
    {sql.discount("unit_amount")} AS discount_perc
FROM silver_lines LEFT JOIN silver_products USING (product_sku)
"""

FACT_COLUMNS = f"""
    sales_item_id, {sql.utc("datetime")} AS sales_datetime, amount AS item_amount, product_sku,
    quantity::DECIMAL(10,0) AS item_quantity, description AS product_description, discount_perc"""

SALES_ITEM = f"SELECT {FACT_COLUMNS} FROM {sql.fact()}"

MART_DAILY_KPIS = f"""
SELECT *, row_number() OVER (ORDER BY day NULLS LAST)::INTEGER AS position
FROM (SELECT {_DAY_OF_MONTH}, {sql.KPIS} FROM {sql.fact()} GROUP BY 1)
"""

MART_CALENDAR_KPIS = f"SELECT {_CALENDAR_DAY}, {sql.KPIS} FROM {sql.fact()} GROUP BY 1"

MART_SALES_BY_CUSTOMER = f"""
SELECT customer_id, {_CALENDAR_DAY}, {sql.KPIS} FROM {sql.fact()} GROUP BY 1, 2
"""

BUILD_AND_CHECK_GOLD = sql.union_all(
    f"""
    SELECT '{model}' AS model, '{key}' AS column_name, '{check}' AS check_name,
        coalesce(sum(n), 0)::BIGINT AS rows_checked, coalesce({failures_expr}, 0)::BIGINT AS failures,
        failures <> 0 AS should_warn, failures <> 0 AS should_error
    FROM (SELECT {key} AS key, count(*) AS n FROM ({model_sql}) GROUP BY 1)"""
    for model, key, model_sql in [
        ("dim_product", "product_id", DIM_PRODUCT),
        ("dim_customer", "customer_id", DIM_CUSTOMER),
        ("sales_item", "sales_item_id", SALES_ITEM),
    ]
    for check, failures_expr in sql.KEY_CHECKS.items()
)

_LOADED = [
    sql.after_newest_batch(dataset) for dataset in ("lines", "headers", "products")
]

INCREMENTAL_MART_REFRESH = f"""
WITH earlier AS (SELECT *, true AS present FROM ({MART_CALENDAR_KPIS})),
later AS (SELECT {_CALENDAR_DAY}, {sql.KPIS}, true AS present FROM {sql.fact(*_LOADED)} GROUP BY 1)
SELECT coalesce(later.day, earlier.day) AS day,
    later.total_units, later.total_revenue, later.avg_discount,
    CASE WHEN earlier.present IS NULL THEN 'inserted' WHEN later.present IS NULL THEN 'deleted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated' ELSE 'unchanged' END AS change
FROM earlier FULL JOIN later ON earlier.day IS NOT DISTINCT FROM later.day
"""

FEED_TO_DAILY_KPIS = f"""
SELECT {_DAY_OF_MONTH}, {sql.KPIS} FROM {sql.fact(sql.FEED_LINES, sql.FEED_HEADERS)} GROUP BY 1
"""

MART_LOCAL_DAY_KPIS = f"""
SELECT timezone('Europe/Paris', datetime)::DATE AS local_date, {sql.KPIS}
FROM {sql.fact()} GROUP BY 1
"""

MART_SUPPLIER_ROLLUP = f"""
SELECT CASE grouping(supplier, month) WHEN 0 THEN 'month' WHEN 1 THEN 'supplier' ELSE 'total' END
        AS level,
    supplier, month, {sql.KPIS}
FROM (SELECT *, {sql.utc_month("datetime")} AS month FROM {sql.fact()})
GROUP BY ROLLUP (supplier, month)
"""
