"""Helpers for building small test inputs and comparing results."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.snapshot import SCHEMAS

RUN_TS = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
TEST_BATCH_ID = "0a1b2c3d-0000-4000-8000-00000000000a"
INGESTION_METADATA = {
    "_ingestion_ts": "2025-03-01T12:00:00+00:00",
    "_batch_id": TEST_BATCH_ID,
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(spark, rows, struct_type)


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_landing_file(lake, dataset, name, *records):
    """Write a batch to the bronze layer as one plain file, as an external producer would.

    Dicts are serialized as JSON with ingestion metadata; strings are written unchanged.
    """
    folder = Path(lake.bronze(dataset).home.path)
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        r if isinstance(r, str) else json.dumps({**INGESTION_METADATA, **r})
        for r in records
    ]
    temp_file = folder / f"{name}.tmp"
    temp_file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return temp_file.rename(folder / name)


def write_snapshot(folder, **tables):
    """Write the given rows as a Parquet snapshot. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_history(folder, schema, partitions):
    """Write one Parquet file per list of rows and return a function that corrupts the middle files.

    Their footers stay intact, so a job can read their statistics but fails if it scans their data.
    """
    folder.mkdir()
    for index, rows in enumerate(partitions):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), folder / f"{index}"
        )

    def corrupt_middle_files():
        for path in (folder / f"{index}" for index in range(1, len(partitions) - 1)):
            content = path.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            path.write_bytes(
                content[:4].ljust(len(content) - len(footer), b"\xff") + footer
            )

    return corrupt_middle_files


def run_sql(folder, statement, tables=tuple(SCHEMAS)):
    """Run DuckDB SQL against a snapshot and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual_df, expected):
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a small tolerance; all other values must match exactly.
    """
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _sorted_rows(actual_df.toArrow())
    expected_rows = _sorted_rows(expected)
    actual_counts = Counter(map(_non_float_sort_key, actual_rows))
    expected_counts = Counter(map(_non_float_sort_key, expected_rows))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        unexpected or missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"
    assert _extract_doubles(actual_rows) == pytest.approx(
        _extract_doubles(expected_rows), rel=1e-9, abs=1e-9
    )


def _sorted_rows(table):
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    return (value is None, repr(value) if isinstance(value, (list, dict)) else value)


def _non_float_sort_key(row):
    return repr(
        [
            str(v) if isinstance(v, datetime) else v
            for v in row
            if not isinstance(v, float)
        ]
    )


def _extract_doubles(rows):
    return [value for row in rows for value in row if isinstance(value, float)]
