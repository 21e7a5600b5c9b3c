import json
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.fake_shop import recording, sale
from tests.support import RUN_TS, Stopped, create_df, collect_rows
from tillhouse.datasets import (
    HEADERS,
    INGESTION_STATE_SCHEMA,
    LINES,
    PRODUCTS,
    SALE_SCHEMA,
    METADATA_COLUMNS,
)
from tillhouse.plans import cursor, extract

LATER_RUN_TS = RUN_TS + timedelta(hours=1)


def landed(lake, dataset, *columns):
    return collect_rows(
        extract.read_landed(lake, dataset, lake.bronze(dataset).batches()), *columns
    )


def read_quarantined_rows(lake, table_name, *columns):
    return collect_rows(lake.table("quarantine", table_name).read(), *columns)


def test_catalog_lands_unmodified_with_one_batch_per_run(spark, lake):
    record = {
        "product_sku": "001",
        "description": "crème",
        "supplier": None,
        "size": {"cm": 1.5},
    }
    api = recording(
        spark,
        ("/products", [record]),
        ("/products", [record], 200, RUN_TS + timedelta(milliseconds=999)),
        ("/products", [], 200, RUN_TS + timedelta(minutes=1)),
        ("/products", [{}], 200, LATER_RUN_TS),
    )
    batch_names = extract.extract_catalog(api, lake, PRODUCTS)

    assert batch_names == ["20250301_120000.ndjson", "20250301_130000.ndjson"]
    (first,), (second,) = collect_rows(
        lake.bronze(PRODUCTS).read(batch_names[:1]), "raw_line"
    )
    assert first == second and "crème" in first
    assert {
        k: v for k, v in json.loads(first).items() if k not in METADATA_COLUMNS
    } == record

    extract.extract_catalog(api, lake, PRODUCTS)
    assert len(set(landed(lake, PRODUCTS, "_batch_id"))) == 4


def test_failed_responses_are_quarantined_once_and_incomplete_catalogs_logged(
    spark, lake, caplog
):
    api = recording(
        spark,
        ("/products", '{"items": [{}], "total_items": 300}'),
        ("/products", [{"product_sku": "ignored"}], 503),
        ("/products", '{"items": null}'),
    )
    for _ in range(2):
        extract.extract_catalog(api, lake, PRODUCTS)
    failures = read_quarantined_rows(
        lake, "products_responses", "response_id", "outcome"
    )
    assert failures == [(2, "http_error"), (3, "bad_items")]
    assert "2 unusable rows are in quarantine_products_responses" in caplog.text
    assert "fewer records" in caplog.text


def test_sales_ingestion_starts_at_cursor_and_shares_batch_name_and_metadata(
    spark, lake
):
    cursor.set_cursor(lake, 5, RUN_TS, "set by hand")
    api = recording(
        spark,
        ("/sales", [sale(4), sale(5), sale(6, customer_id="first"), sale(None)]),
        ("/sales", [sale(6, customer_id="last", items=None)]),
    )
    batch_name = extract.ingest_sales(api, lake, LATER_RUN_TS)

    assert (
        lake.bronze(HEADERS).batches() == lake.bronze(LINES).batches() == [batch_name]
    )
    assert landed(lake, HEADERS, "id", "customer_id") == [(5, "C1"), (6, "last")]
    assert landed(lake, LINES, "sale_id", "line_no") == [(5, 1)]
    assert (
        len(
            {
                *landed(lake, HEADERS, *METADATA_COLUMNS),
                *landed(lake, LINES, *METADATA_COLUMNS),
            }
        )
        == 1
    )
    assert collect_rows(lake.state().read()) == [
        ("sales", 7, LATER_RUN_TS, "set by hand")
    ]

    assert extract.ingest_sales(api, lake, LATER_RUN_TS + timedelta(hours=1)) is None
    assert lake.bronze(HEADERS).batches() == [batch_name]
    assert collect_rows(lake.state().read()) == [
        ("sales", 7, LATER_RUN_TS, "set by hand")
    ]
    assert read_quarantined_rows(lake, "sales_records", "position", "reason") == [
        (4, "null_key")
    ]


@pytest.mark.parametrize("step", ["sales_customer", "sales_product", "ingestion_state"])
def test_interrupted_ingestion_recovers_without_data_loss(
    spark, lake, stop_before, step
):
    api = recording(spark, ("/sales", [sale(1), sale(2)]))
    stop_before(step)
    with pytest.raises(Stopped):
        extract.ingest_sales(api, lake, RUN_TS)
    assert cursor.start_id(lake.state().read()) == 1

    batch_name = extract.ingest_sales(api, lake, RUN_TS)
    assert lake.bronze(HEADERS).newest() == lake.bronze(LINES).newest() == batch_name
    assert collect_rows(extract.read_landed(lake, LINES, [batch_name]), "sale_id") == [
        (1,),
        (2,),
    ]


def test_fetch_sales_reads_the_requested_page_range(spark, lake):
    api = recording(
        spark, *[("/sales", [sale(n)]) for n in (1, 2, 3)], ("/sales", None, None)
    )
    assert collect_rows(extract.fetch_sales(api, lake, 2, end_id=3), "id") == [(2,)]
    assert collect_rows(extract.fetch_sales(api, lake, 2), "id") == [(2,), (3,)]
    assert read_quarantined_rows(lake, "sales_responses", "outcome") == [("no_answer",)]


def test_set_cursor_can_rewind_but_advance_cursor_cannot(spark, lake):
    lake.state().replace(
        create_df(spark, INGESTION_STATE_SCHEMA, [("other", 9), ("sales",)])
    )
    assert cursor.start_id(lake.state().read()) == 1
    cursor.advance_cursor(lake, 251, RUN_TS)
    cursor.advance_cursor(lake, 250, RUN_TS)
    assert cursor.start_id(lake.state().read()) == 251
    cursor.set_cursor(lake, 100, LATER_RUN_TS)
    other, sales = collect_rows(lake.state().read())
    assert (other, sales) == (
        ("other", 9, None, None),
        ("sales", 100, LATER_RUN_TS, "upsert"),
    )


def test_extreme_numbers_land_unmodified_and_decode_exactly(spark, lake):
    records = [
        '{"description":1e999,"product_sku":"1e5, \\"2e5\\"]"}',
        '{"product_sku":"A","unit_amount":1.234567890123456789e13}',
        '{"product_sku":"B","unit_amount":0.00004' + "9" * 40 + "}",
    ]
    sales_json = (
        '{"items":[{"id":9.007199254740993e15},{"id":7.0000000000000000001e0}]}'
    )
    api = recording(
        spark,
        ("/products", f'{{"items":[{",".join(records)}]}}'),
        ("/sales", sales_json),
    )

    lines = collect_rows(
        lake.bronze(PRODUCTS).read(extract.extract_catalog(api, lake, PRODUCTS))
    )
    assert [
        line.partition(',"_ingestion_ts"')[0] + "}" for _, line, _ in lines
    ] == records
    assert landed(lake, PRODUCTS, "description", "unit_amount") == [
        (None, 0),
        (None, Decimal("12345678901234.5679")),
        (None, None),
    ]
    assert collect_rows(extract.fetch_sales(api, lake, 1), "id") == [
        (9007199254740993,),
        (None,),
    ]


def test_flattened_sales_round_trip_through_header_and_line_batches(spark, lake):
    items = [{"product_sku": "A", "quantity": 1}, None]
    sales_df = create_df(
        spark,
        SALE_SCHEMA,
        [(7, "soon", None, None, items), (7,), (None, None, None, "C", [])],
    )
    batch_name = extract.land_sales(lake, sales_df, RUN_TS).name

    assert landed(lake, HEADERS, "id", "datetime") == [
        (7, "soon"),
        (7, None),
        (None, None),
    ]
    assert landed(lake, LINES, "sale_id", "line_no", "product_sku") == [
        (7, 1, "A"),
        (7, 2, None),
    ]
    assert (
        len(
            {
                *landed(lake, HEADERS, *METADATA_COLUMNS),
                *landed(lake, LINES, *METADATA_COLUMNS),
            }
        )
        == 1
    )
    for (line,) in collect_rows(lake.bronze(LINES).read([batch_name]), "raw_line"):
        assert list(json.loads(line)) == LINES.columns
