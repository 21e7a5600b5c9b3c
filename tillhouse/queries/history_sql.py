"""DuckDB reference SQL for the history queries."""

from tillhouse.queries import shared_sql as sql


def _scd2_history_sql(dataset: str, key: str, *attributes: str) -> str:
    columns = ", ".join(attributes)
    return f"""
    WITH seen AS (
        SELECT *, ({columns}) AS state
        FROM (SELECT DISTINCT file_name, {key}, {columns} FROM bronze_{dataset})
        WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}, file_name) = 1
    ), starts AS (
        SELECT *, row_number() OVER by_file AS step, count(*) OVER (PARTITION BY {key}) AS steps
        FROM seen WINDOW by_file AS (PARTITION BY {key} ORDER BY file_name)
        QUALIFY step = 1 OR state IS DISTINCT FROM lag(state) OVER by_file
    )
    SELECT {key}, row_number() OVER in_order::INTEGER AS version_no, {columns},
        file_name AS valid_from, lead(file_name) OVER in_order AS valid_to,
        coalesce(lead(step) OVER in_order, steps + 1) - step AS times_seen
    FROM starts WINDOW in_order AS (PARTITION BY {key} ORDER BY file_name)"""


PRODUCT_HISTORY = _scd2_history_sql("products", *sql.PRODUCT)

CUSTOMER_HISTORY = _scd2_history_sql("customers", *sql.CUSTOMER)

CUSTOMER_CONTACT_CHANGES = sql.union_all(
    f"""
    SELECT customer_id, file_name, '{contact_type}' AS kind,
        unnest(list_filter({present_in}, lambda c: NOT list_contains({absent_from}, c))) AS contact,
        '{change_type}' AS change
    FROM (SELECT *, lag(held, 1, []) OVER (
                  PARTITION BY customer_id ORDER BY file_name NULLS FIRST) AS earlier
          FROM (SELECT customer_id, file_name, list_distinct(flatten(list({column}))) AS held
                FROM (SELECT customer_id, {column} FROM silver_customers UNION ALL BY NAME
                      SELECT customer_id, {column}, file_name FROM bronze_customers)
                GROUP BY ALL))
    WHERE customer_id IS NOT NULL AND file_name IS NOT NULL"""
    for contact_type, column in [("email", "emails"), ("phone", "phone_numbers")]
    for change_type, present_in, absent_from in [
        ("added", "held", "earlier"),
        ("removed", "earlier", "held"),
    ]
)

DISCOUNT_AT_SALE_TIME = f"""
WITH prices AS (
    SELECT product_sku, seen_at, max(unit_amount) AS list_price
    FROM (SELECT product_sku, unit_amount, _ingestion_ts AS seen_at FROM silver_products UNION ALL
          SELECT product_sku, unit_amount, {sql.iso_time("_ingestion_ts")} FROM bronze_products)
    WHERE unit_amount IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL
), sales AS (
    SELECT id, min({sql.iso_time("datetime")}) AS sold_at FROM bronze_headers GROUP BY id
)
SELECT file_name, sale_id, line_no, l.product_sku, sold_at, list_price,
    {sql.discount("list_price")} AS discount_perc
FROM bronze_lines l JOIN sales ON id = sale_id AND sold_at IS NOT NULL
ASOF LEFT JOIN prices p ON p.product_sku = l.product_sku AND sold_at >= seen_at
"""

PRICE_CHANGE_RESTATEMENT = f"""
WITH listed AS (
    SELECT product_sku, unit_amount AS new_price FROM bronze_products
    WHERE file_name = {sql.newest_file("products")} AND product_sku IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_sku) = 1
), restated AS (
    SELECT product_sku, unit_amount AS old_price, new_price, sale_id,
        discount_perc AS old_discount, {sql.discount("new_price")} AS new_discount
    FROM listed LEFT JOIN silver_products USING (product_sku)
    LEFT JOIN {sql.fact()} USING (product_sku)
    WHERE new_price IS DISTINCT FROM unit_amount
)
SELECT product_sku, old_price, new_price, count(sale_id) AS fact_lines,
    {sql.mean("old_discount")} AS old_avg_discount, {sql.mean("new_discount")} AS new_avg_discount
FROM restated GROUP BY 1, 2, 3
"""
