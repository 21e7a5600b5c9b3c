"""DuckDB reference SQL for the extract queries. Randomly generated batch IDs are excluded."""

from tillhouse.queries import shared_sql as sql


def _landed_catalog_sql(endpoint: str, fields: dict[str, str]) -> str:
    return f"""
    SELECT {", ".join(fields)},
        list_sort(list_filter(list_distinct(json_keys(record)),
            lambda name: name NOT IN {tuple(fields)})) AS extra_fields,
        strftime({sql.utc("run_ts")}, '%Y-%m-%dT%H:%M:%S+00:00') AS _ingestion_ts
    FROM {sql.records(endpoint, fields)}"""


EXTRACT_PRODUCTS = _landed_catalog_sql("/products", sql.PRODUCT)

EXTRACT_CUSTOMERS = _landed_catalog_sql("/customers", sql.CUSTOMER)

INGEST_SALES_INCREMENTAL = f"""
WITH sales AS {sql.NEW_SALES}
SELECT s.id, s.datetime, s.total_amount, s.customer_id, line_no, product_sku, quantity, amount,
    max(s.id) OVER () + 1 AS next_start
FROM sales s LEFT JOIN {sql.sale_lines("sales")} l ON l.sale_id = s.id
"""

FETCH_SALES_PAGES = f"""
SELECT response_id, position, {", ".join(sql.SALE)} FROM {sql.records("/sales", sql.SALE)}
WHERE start_sales_id >= {sql.START_ID}
"""

FLATTEN_SALES = f"""
SELECT delivery_no, sale_id, line_no, product_sku, quantity, amount,
    '2026-01-01T00:00:00+00:00' AS _ingestion_ts
FROM {sql.sale_lines(sql.DELIVERIES)}
"""

SALE_HEADERS = """
SELECT DISTINCT delivery_no, id, datetime, total_amount, customer_id FROM sale_feed
"""

_TOTAL_ITEMS = (
    f"CASE WHEN good THEN {sql.json_field('envelope', 'total_items', 'bigint')} END"
)

UNWRAP_ENVELOPES = f"""
SELECT response_id, endpoint,
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 401 THEN 'unauthorized'
        WHEN http_status <> 200 THEN 'http_error' WHEN envelope IS NULL THEN 'malformed'
        WHEN NOT good THEN 'bad_items' WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    CASE WHEN good THEN len(elements)::INTEGER END AS record_count,
    {_TOTAL_ITEMS} AS total_items
FROM {sql.PAGES}
"""

_OUTCOMES = "ok empty bad_items malformed http_error unauthorized no_answer".split()

API_HEALTH = f"""
SELECT endpoint, {sql.utc("run_ts")}::DATE AS run_date, count(*) AS calls,
    {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in _OUTCOMES)},
    coalesce(sum(record_count), 0)::BIGINT AS records
FROM ({UNWRAP_ENVELOPES}) JOIN api_responses USING (response_id, endpoint) GROUP BY 1, 2
"""

CATALOG_SHORTFALL = sql.union_all(
    f"""
    SELECT *, CASE WHEN total_items IS NOT NULL THEN greatest(total_items - distinct_keys, 0) END
        AS shortfall
    FROM (SELECT endpoint, run_ts, failed_calls, coalesce(records, 0) AS records,
              coalesce(distinct_keys, 0) AS distinct_keys, total_items
          FROM (SELECT endpoint, run_ts, count(*) FILTER (NOT good) AS failed_calls,
                    max({_TOTAL_ITEMS}) AS total_items
                FROM {sql.PAGES} WHERE endpoint = '{endpoint}' GROUP BY ALL)
          LEFT JOIN (SELECT run_ts, count(*) AS records, count(DISTINCT {key}) AS distinct_keys
                     FROM {sql.records(endpoint, {key: "text"})} GROUP BY ALL) USING (run_ts))"""
    for endpoint, key in [("/products", "product_sku"), ("/customers", "customer_id")]
)

REPLAY_CURSOR_CHAIN = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM (
        SELECT response_id, start_sales_id, max(id) + 1 AS next_start,
            count(*)::INTEGER AS sale_count
        FROM {sql.records("/sales", {"id": "bigint"})} GROUP BY ALL)
    WHERE next_start > start_sales_id
    QUALIFY row_number() OVER (PARTITION BY start_sales_id ORDER BY response_id DESC) = 1
), polls AS (
    SELECT 1::BIGINT AS poll_no, * FROM links WHERE start_sales_id = {sql.START_ID}
    UNION ALL
    SELECT poll_no + 1, links.* FROM polls JOIN links ON links.start_sales_id = polls.next_start
)
SELECT * FROM polls
"""
