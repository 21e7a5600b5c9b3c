"""DuckDB reference SQL for the exact product and customer reports."""

import string

from tillhouse.queries import shared_sql as sql

TOP_PRODUCTS_BY_MONTH = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_sku)::INT AS rank
    FROM (SELECT {sql.utc_month("datetime")} AS month, product_sku, description,
              sum(amount)::{sql.TOTAL} AS revenue
          FROM {sql.fact()} GROUP BY 1, 2, 3)
    WHERE month IS NOT NULL AND product_sku IS NOT NULL AND revenue IS NOT NULL
)
SELECT r.month, r.rank, r.product_sku, r.description, r.revenue, earlier.rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier
    ON earlier.product_sku = r.product_sku AND earlier.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= 10
"""

_ROLLING_SUMS = [
    f"""(sum({measure}) OVER (PARTITION BY product_sku ORDER BY sale_date
        RANGE INTERVAL {days - 1} DAYS PRECEDING))::{sql_type} AS {measure}_{days}d"""
    for days in (7, 28)
    for measure, sql_type in [("units", "BIGINT"), ("revenue", sql.TOTAL)]
]

ROLLING_PRODUCT_SALES = f"""
SELECT *, {", ".join(_ROLLING_SUMS)}
FROM (SELECT product_sku, {sql.utc("datetime")}::DATE AS sale_date,
          coalesce(sum(quantity), 0)::BIGINT AS units,
          coalesce(sum(amount), 0)::{sql.TOTAL} AS revenue
      FROM {sql.fact()} WHERE product_sku IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2)
"""

PRODUCT_REVENUE_CLASSES = f"""
SELECT * EXCLUDE (total),
    CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
        WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS revenue_class
FROM (SELECT *, row_number() OVER best_first AS rank,
          (sum(revenue) OVER best_first)::{sql.TOTAL} AS cumulative_revenue,
          sum(revenue) OVER () AS total
      FROM (SELECT product_sku, sum(amount)::{sql.TOTAL} AS revenue FROM {sql.fact()} GROUP BY 1)
      WHERE product_sku IS NOT NULL AND revenue > 0
      WINDOW best_first AS (ORDER BY revenue DESC, product_sku))
"""

DISCOUNT_RESPONSE = f"""
WITH points AS (
    SELECT product_sku, ({sql.discount("unit_amount")}::{sql.TOTAL} * 10000)::HUGEINT AS x,
        quantity::HUGEINT AS y
    FROM silver_lines JOIN silver_products USING (product_sku)
), sums AS (
    SELECT product_sku, count(*) AS n, sum(x)::DOUBLE AS sum_x, sum(y)::DOUBLE AS sum_y,
        (n * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
        (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
        (n * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy
    FROM points WHERE x >= -10000 AND x < 10000
    GROUP BY product_sku HAVING count(*) >= 30 AND count(DISTINCT x) > 1
)
SELECT product_sku, n AS observations, (sum_y - xy / xx * sum_x) / n AS intercept,
    xy / xx * 10000 AS slope, xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
"""

_BASKETS = """
items AS (SELECT DISTINCT sale_id, product_sku AS sku FROM silver_lines WHERE sku IS NOT NULL),
total AS (SELECT count(DISTINCT sale_id) AS n FROM items)"""

BASKET_PAIRS = f"""
WITH {_BASKETS}, counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM items)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
    (SELECT n FROM total) * count(*) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.sale_id = b.sale_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets HAVING count(*) >= 5
"""

_MEETS_MIN_SUPPORT = (
    "count(*) OVER (PARTITION BY skus) >= (SELECT greatest(5, n / 1000) FROM total)"
)
_ITEMSET_CTES = [f"""sets_{size} AS (
        SELECT * FROM (SELECT s.sale_id, list_append(s.skus, one.skus[1]) AS skus
                       FROM sets_{size - 1} s JOIN sets_1 one
                           ON one.sale_id = s.sale_id AND one.skus[1] > s.skus[-1])
        QUALIFY {_MEETS_MIN_SUPPORT})""" for size in (2, 3, 4)]

FREQUENT_BASKETS = f"""
WITH {_BASKETS},
sets_1 AS (SELECT * FROM (SELECT sale_id, [sku] AS skus FROM items) QUALIFY {_MEETS_MIN_SUPPORT}),
{", ".join(_ITEMSET_CTES)}
SELECT skus, len(skus)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY skus
"""

_SCORES = [
    f"(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INTEGER AS {name}_score"
    for name, column in [
        ("recency", "last_sale_date"),
        ("frequency", "sale_count"),
        ("monetary", "revenue"),
    ]
]

CUSTOMER_VALUE = f"""
WITH totals AS (
    SELECT c.customer_id, count(DISTINCT id) AS sale_count,
        {sql.utc("max(datetime)")}::DATE AS last_sale_date,
        coalesce(sum(amount), 0)::{sql.TOTAL} AS revenue
    FROM silver_customers c
    LEFT JOIN silver_headers h ON h.customer_id = c.customer_id AND datetime IS NOT NULL
    LEFT JOIN silver_lines ON sale_id = id GROUP BY 1
)
SELECT * FROM totals LEFT JOIN (
    SELECT customer_id, {", ".join(_SCORES)} FROM totals WHERE sale_count > 0) USING (customer_id)
"""

COHORT_RETENTION = f"""
WITH sales AS (
    SELECT customer_id, {sql.utc_month("datetime")} AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM silver_headers WHERE customer_id IS NOT NULL AND datetime IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_offset,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE spelled AS (
    SELECT customer_id, 'e' || translate(trim(unnest(emails), ' '),
        '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS contact
    FROM silver_customers
    UNION
    SELECT customer_id, 'p' || regexp_replace(unnest(phone_numbers), '[^0-9]', '', 'g')
    FROM silver_customers
), held AS (
    SELECT * FROM spelled WHERE length(contact) > 1
    QUALIFY count(*) OVER (PARTITION BY contact) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM held a JOIN held b USING (contact)
), reach AS (
    SELECT customer_id, customer_id AS other FROM silver_customers
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""

_BRIDGE_PARTS = {
    "revenue": "r",
    "previous_revenue": "r0",
    "volume_effect": "volume",
    "price_effect": "r - r0 - volume",
    "gained_effect": "if(sku IS NOT NULL AND r0 IS NULL, r, NULL)",
    "lost_effect": "if(sku IS NOT NULL AND r IS NULL, -r0, NULL)",
    "other_effect": "if(sku IS NULL, coalesce(r, 0) - coalesce(r0, 0), NULL)",
}
_BRIDGE_SUMS = [
    f"coalesce(sum({expr}), 0)::{sql.TOTAL} AS {name}"
    for name, expr in _BRIDGE_PARTS.items()
]

REVENUE_BRIDGE = f"""
WITH sold AS (
    SELECT {sql.utc_month("datetime")} AS sold_in, quantity, amount,
        if(amount IS NOT NULL AND quantity > 0, product_sku, NULL) AS sku
    FROM silver_lines JOIN silver_headers ON id = sale_id WHERE datetime IS NOT NULL
), compared AS (
    SELECT month, sku,
        sum(quantity) FILTER (sold_in = month) AS q, sum(amount) FILTER (sold_in = month) AS r,
        sum(quantity) FILTER (sold_in < month) AS q0, sum(amount) FILTER (sold_in < month) AS r0
    FROM (SELECT DISTINCT sold_in AS month FROM sold)
    JOIN sold ON sold_in BETWEEN month - INTERVAL 1 MONTH AND month
    GROUP BY month, sku
)
SELECT month, {", ".join(_BRIDGE_SUMS)}
FROM (SELECT *, if(sku IS NULL, NULL, {sql.prorated("r0", "(q - q0)", "q0")}) AS volume
      FROM compared)
GROUP BY month
"""
