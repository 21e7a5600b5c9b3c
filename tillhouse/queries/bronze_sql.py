"""DuckDB reference SQL for the bronze layer queries."""

from tillhouse.queries import shared_sql as sql

READ_BRONZE_FILES = sql.union_all(f"""
    SELECT dataset, file_name, count(*) FILTER (NOT blank) AS records,
        count(*) FILTER (fault = 'malformed') AS malformed,
        count(*) FILTER (fault = 'unknown_field') AS unknown_field,
        count(*) FILTER (fault = 'bad_value') AS bad_value,
        count(fault) = 0 AS readable
    FROM {sql.conformed_text(dataset)} GROUP BY ALL""" for dataset in sql.FIELDS)

_UNFIT_LINE = " OR ".join(
    f"({name} IS NULL AND json_type(record, '$.{name}') <> 'NULL')"
    for name in sql.FIELDS["lines"]
)

READ_LATEST_BATCH = f"""
WITH every_file AS {sql.conformed_text("lines")}, newest AS (
    SELECT * FROM every_file WHERE file_name = (SELECT max(file_name) FROM every_file) AND NOT blank
)
SELECT file_name, {", ".join(sql.FIELDS["lines"])} FROM newest
WHERE NOT EXISTS (SELECT 1 FROM newest WHERE record IS NULL OR {_UNFIT_LINE})
"""

CONFORM_SALE_HEADERS = f"""
SELECT file_name, line_pos, fault,
    {", ".join(f"CASE WHEN fault IS NULL THEN {n} END AS {n}" for n in sql.FIELDS["headers"])}
FROM {sql.conformed_text("headers")} WHERE NOT blank
"""

SCHEMA_DRIFT = sql.union_all(
    f"""
    SELECT dataset, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
        count(*) AS line_count, min(file_name) AS first_file, max(file_name) AS last_file,
        field.key IN {tuple(fields)} AS declared
    FROM bronze_text, json_each({sql.json_object("raw_line")}) field
    WHERE dataset = '{sql.FOLDERS[dataset]}' AND file_name LIKE '%.ndjson' GROUP BY ALL"""
    for dataset, fields in sql.FIELDS.items()
)

_SALE_IDS = {
    "products": "NULL",
    "customers": "NULL",
    "headers": "id",
    "lines": "sale_id",
}

BATCH_AUDIT = sql.union_all(f"""
    SELECT '{dataset}' AS dataset, file_name, _batch_id, _ingestion_ts, count(*) AS row_count,
        min({sale_id}::BIGINT) AS min_sale_id, max({sale_id}::BIGINT) AS max_sale_id
    FROM bronze_{dataset} GROUP BY ALL""" for dataset, sale_id in _SALE_IDS.items())

CHECK_PRIMARY_KEY = sql.union_all(f"""
    SELECT '{dataset}' AS dataset, file_name, key_value,
        CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
        count(*) AS row_count
    FROM (SELECT file_name, {sql.key_text(dataset)} AS key_value FROM bronze_{dataset})
    GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1""" for dataset in sql.KEYS)

CURSOR_AFTER_BATCHES = f"""
SELECT file_name, top_id, top_id + 1 AS next_start, accepted,
    greatest({sql.STORED_CURSOR}, max(top_id) FILTER (accepted) OVER (ORDER BY file_name))
        AS loader_cursor
FROM {sql.batch_validation_results("headers")}
JOIN (SELECT file_name, max(id) AS top_id FROM bronze_headers GROUP BY ALL) USING (file_name)
"""


def _reasons(dataset: str) -> str:
    key = sql.key_text(dataset)
    readable = sql.is_readable(dataset)
    reasons = {
        "bad_value": f"bool_or(NOT {readable})",
        "null_key": f"bool_or({readable} AND {key} IS NULL)",
        "repeated_key": f"count({key}) > count(DISTINCT {key})",
    }
    return f"""(SELECT file_name, count(*) AS n, {sql.labels(reasons)} AS reasons
        FROM bronze_{dataset} GROUP BY 1)"""


SALES_BATCH_PAIRS = f"""
SELECT file_name,
    coalesce(h.n, 0) AS header_rows, coalesce(h.reasons, ['missing']) AS header_reasons,
    coalesce(l.n, 0) AS line_rows, coalesce(l.reasons, ['missing']) AS line_reasons,
    CASE WHEN h.reasons = [] AND l.reasons = [] THEN 'both' WHEN h.reasons = [] THEN 'headers'
        WHEN l.reasons = [] THEN 'lines' ELSE 'neither' END AS loads
FROM {_reasons("headers")} h FULL JOIN {_reasons("lines")} l USING (file_name)
"""

MERGE_CHANGE_COUNTS = f"""
WITH versions AS (
    SELECT file_name, id, (datetime, total_amount, customer_id) AS state
    FROM (SELECT * FROM silver_headers UNION ALL BY NAME {sql.accepted_rows("headers")})
), steps AS (
    SELECT *, lag(state) OVER by_file AS earlier, row_number() OVER by_file AS step FROM versions
    WINDOW by_file AS (PARTITION BY id ORDER BY file_name NULLS FIRST)
)
SELECT file_name, batch_rows, accepted, count(*) FILTER (step = 1) AS inserted,
    count(*) FILTER (step > 1 AND state IS DISTINCT FROM earlier) AS updated,
    count(*) FILTER (step > 1 AND state IS NOT DISTINCT FROM earlier) AS unchanged
FROM {sql.batch_validation_results("headers")} LEFT JOIN steps USING (file_name) GROUP BY ALL
"""

SKIPPED_BATCH_LOSS = f"""
SELECT id, min(file_name) AS first_file, last_file, count(DISTINCT file_name) AS file_count,
    max(total_amount) FILTER (file_name = last_file) AS total_amount
FROM (SELECT *, max(file_name) OVER (PARTITION BY id) AS last_file FROM bronze_headers)
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM silver_headers)
    AND last_file <> {sql.newest_file("headers")}
GROUP BY ALL
"""
