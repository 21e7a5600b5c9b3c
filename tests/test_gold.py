from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import create_df, collect_rows, utc, write_history
from tillhouse.datasets import HEADERS, LINES, PRODUCTS
from tillhouse.operators import models
from tillhouse.plans.incremental_mart import refresh_calendar_mart


def upsert(lake, dataset, *rows):
    lake.silver(dataset).upsert(create_df(lake.spark, dataset.schema, rows))


@pytest.fixture
def shop(lake):
    upsert(
        lake,
        PRODUCTS,
        ("A", "a", Decimal(10)),
        ("B", "b", Decimal(200)),
        ("C", "c", None),
    )
    upsert(
        lake,
        HEADERS,
        (1, utc("2024-01-15T10:00"), None, "one"),
        (2, utc("2024-02-15T10:00"), None, "two"),
        (3, utc("2024-01-16T01:30"), None, "one"),
        (4, None, None, "two"),
        (5, utc("2024-01-15T12:00"), None, "two"),
        (6, utc("2024-01-20T12:00"), None, "has no lines"),
    )
    upsert(
        lake,
        LINES,
        (1, 1, "A", 2, Decimal(18)),
        (1, 2, "unknown", 1, Decimal(5)),
        (2, 1, "B", 1, Decimal("199.99")),
        (2, 2, "C", 1, Decimal(7)),
        (3, 1, "B", 1, Decimal("200.01")),
        (3, 2, "A", 0, Decimal(0)),
        (4, 1, "A", 1, Decimal(0)),
        (5, 1, "A", 3, Decimal(30)),
        (9, 1, "A", 1, Decimal(10)),
    )
    return lake


def test_dim_product_deduplicates_identical_versions(spark):
    older_ts = utc("2024-01-01")
    newer_ts = utc("2024-02-01")
    products_df = create_df(
        spark,
        PRODUCTS.schema,
        [("A", None, None, None, ts) for ts in (newer_ts, older_ts)],
    )
    assert collect_rows(models.dim_product(products_df)) == [
        ("A", None, None, None, newer_ts)
    ]


def test_incremental_mart_refresh_skips_unaffected_history(lake, tmp_path):
    id_ranges = [range(start, start + 2048) for start in range(0, 10_240, 2048)]
    row_templates = {HEADERS: (utc("2024-01-15"),), LINES: (1, "A", 1, Decimal(1))}
    corruption_callbacks = []
    for dataset, values in row_templates.items():
        parts = [[(sale_id, *values) for sale_id in id_range] for id_range in id_ranges]
        corruption_callbacks.append(
            write_history(tmp_path / dataset.name, dataset.schema, parts)
        )
        lake.silver(dataset).adopt(str(tmp_path / dataset.name))
    refresh_calendar_mart(lake)
    for corrupt_middle_files in corruption_callbacks:
        corrupt_middle_files()

    upsert(lake, HEADERS, (5, utc("2024-03-01")), (20_000, utc("2024-03-01")))
    upsert(lake, LINES, (20_000, 1, "A", 7, Decimal(1)))

    changes = collect_rows(refresh_calendar_mart(lake), "change", "total_units")
    assert changes == [("inserted", 8), ("updated", 10_239)]
