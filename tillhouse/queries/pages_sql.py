"""DuckDB reference SQL for the pagination queries."""

from tillhouse.queries import shared_sql as sql

KEYSET_PAGE = f"""
SELECT row_number() OVER (ORDER BY id)::INTEGER AS position, {", ".join(sql.SALE)},
    max(id) OVER () + 1 AS next_start
FROM (SELECT * FROM {sql.LATEST_DELIVERIES} WHERE id >= greatest({sql.START_ID}, 1)
      ORDER BY id LIMIT 250)
"""

CATALOG_PAGE = sql.union_all(
    f"""
    SELECT '{catalog}' AS catalog, row_number() OVER (ORDER BY {key})::INTEGER AS position,
        {key} AS record_key, count(*) OVER () AS total_items
    FROM silver_{catalog} QUALIFY position <= 250"""
    for catalog, key in [("products", "product_sku"), ("customers", "customer_id")]
)

PAGINATE_SALES = f"""
SELECT page_no, min(id) AS first_id, max(id) AS last_id, max(id) + 1 AS next_start,
    count(DISTINCT id)::INTEGER AS sale_count, count(sale_id) AS line_count,
    coalesce(sum(amount), 0)::{sql.TOTAL} AS line_amount
FROM (SELECT id, (row_number() OVER (ORDER BY id) + 249) // 250 AS page_no FROM silver_headers)
LEFT JOIN silver_lines ON sale_id = id GROUP BY page_no
"""
