import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.fake_shop import FakeShop
from tests.support import (
    RUN_TS,
    Stopped,
    assert_same_table,
    write_landing_file,
    create_df,
    collect_rows,
    run_sql,
)
from tillhouse.datasets import (
    CUSTOMERS,
    DATASETS,
    DELIVERY_SCHEMA,
    HEADERS,
    LINES,
    PRODUCTS,
)
from tillhouse.errors import JobError
from tillhouse.operators.conform import filter_completed_files, is_blank
from tillhouse.operators.rows import union_labelled
from tillhouse.plans import cursor
from tillhouse.queries import streams_sql
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.tables import Table
from tillhouse.streaming import fact, loads, prices, quarantine, sales_source, totals
from tillhouse.streaming.micro_batches import MicroBatch, run_until_drained


@pytest.fixture
def drain_with_stop(monkeypatch):
    """Fail a stream after it commits to the named table, before Spark checkpoints; then restart."""
    original_commit = Table._commit

    def run(build_stream, table_name):
        def commit_then_fail(table, *args, **kwargs):
            original_commit(table, *args, **kwargs)
            if table.home.name == table_name:
                raise Stopped(table_name)

        writer = build_stream()
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_fail)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_until_drained(writer)
        run_until_drained(build_stream())

    return run


def test_polling_resumes_at_next_id_without_loss_or_duplicates(
    spark, lake, drain_with_stop
):
    def poll(ids):
        client = FakeShop(ids).client()
        sales_df = sales_source.read_sales(
            spark, client, 10, max_ids=60, page_size=7, tasks=3
        )
        return sales_source.store_sales(sales_df, lake)

    ids = [*range(1, 100, 3), *range(10**12, 10**12 + 20)]
    drain_with_stop(lambda: poll(ids), "polled_sales")
    ids += range(10**12 + 20, 10**12 + 30)
    run_until_drained(poll(ids))

    sink = sales_source.polled_sales(lake)
    assert collect_rows(sink.read(), "id") == [(i,) for i in ids if i >= 10]
    assert sink.version() == 4


@pytest.mark.parametrize("stop_at", ["ingestion_state", "sales_product"])
def test_polling_loads_headers_and_lines_to_bronze_and_silver_across_restart(
    lake, drain_with_stop, stop_at
):
    def poll(ids):
        return sales_source.poll_into_silver(
            lake, FakeShop(ids).client(), page_size=7, tasks=3
        )

    cursor.set_cursor(lake, 10, RUN_TS)
    ids = [*range(1, 100, 3), 10**12]
    drain_with_stop(lambda: poll(ids), stop_at)
    ids.append(10**12 + 5)
    run_until_drained(poll(ids))

    expected = [(i,) for i in ids if i >= 10]
    assert collect_rows(lake.silver(HEADERS).read(), "id") == expected
    assert collect_rows(lake.silver(LINES).read(), "sale_id") == expected
    assert len(lake.bronze(HEADERS).batches()) == len(lake.bronze(LINES).batches()) == 2
    assert cursor.get_stored_cursor(lake.state().read()) == 10**12 + 6


def test_polling_fails_on_empty_page_and_restarts_without_data_loss(lake):
    faulty_shop = FakeShop(range(1, 601), faulty=range(250, 251))
    with pytest.raises(StreamingQueryException, match="keeps sending none"):
        run_until_drained(
            sales_source.poll_into_silver(lake, faulty_shop.client(), tasks=1)
        )
    assert cursor.get_stored_cursor(lake.state().read()) is None
    run_until_drained(
        sales_source.poll_into_silver(lake, FakeShop(range(1, 601)).client())
    )
    assert lake.silver(HEADERS).read().count() == 600


def test_loader_handles_rejected_batch_restart_and_late_batch(lake, drain_with_stop):
    write_landing_file(
        lake, HEADERS, "1.ndjson", {"id": 1, "customer_id": "old"}, '{"id": 0, "id": 8}'
    )
    write_landing_file(lake, HEADERS, "2.ndjson", {"id": 99}, {"id": None})
    drain_with_stop(lambda: loads.bronze_to_silver(lake, HEADERS), "ingestion_state")
    write_landing_file(lake, HEADERS, "3.ndjson", {"id": 1, "customer_id": "new"})
    run_until_drained(loads.bronze_to_silver(lake, HEADERS))
    write_landing_file(
        lake, HEADERS, "0.ndjson", {"id": 1, "customer_id": "landed late"}
    )
    run_until_drained(loads.bronze_to_silver(lake, HEADERS))

    assert collect_rows(lake.silver(HEADERS).read(), "id", "customer_id") == [
        (1, "new"),
        (8, None),
    ]
    assert cursor.get_stored_cursor(lake.state().read()) == 8
    assert lake.table("quarantine", "sales_customer_batches").read().count() == 2


def test_late_snapshot_does_not_overwrite_newer_records(spark, lake, drain_with_stop):
    lake.silver(CUSTOMERS).replace(
        create_df(spark, CUSTOMERS.schema, [("a", ["0"]), ("c", ["0"])])
    )
    write_landing_file(
        lake, CUSTOMERS, "2.ndjson", {"customer_id": "a", "emails": None}
    )
    drain_with_stop(lambda: loads.customer_dimension(lake), "live_dim_customer")
    write_landing_file(
        lake,
        CUSTOMERS,
        "1.ndjson",
        *[{"customer_id": c, "emails": ["1"]} for c in "ab"],
    )
    run_until_drained(loads.customer_dimension(lake))

    dimension = collect_rows(
        loads.get_live_customers_table(lake).read(), "customer_id", "emails"
    )
    assert dimension == [("a", None), ("b", ["1"]), ("c", ["0"])]


def test_price_state_persists_across_restarts(spark, lake, drain_with_stop):
    def write_price(file_name, price):
        write_landing_file(
            lake, PRODUCTS, file_name, {"product_sku": "A", "unit_amount": price}
        )

    lake.silver(PRODUCTS).replace(
        create_df(spark, PRODUCTS.schema, [("A", None, Decimal(10))])
    )
    write_price("1.ndjson", 10)
    run_until_drained(prices.watch_prices(lake))
    write_price("2.ndjson", 12)
    lake.silver(PRODUCTS).upsert(
        create_df(spark, PRODUCTS.schema, [("A", None, Decimal(12))])
    )
    drain_with_stop(lambda: prices.watch_prices(lake), "price_changes")
    write_price("3.ndjson", None)
    write_price("4.ndjson", 10)
    run_until_drained(prices.watch_prices(lake))

    events = collect_rows(prices.get_price_events_table(lake).read())
    assert events == [("A", "2.ndjson", 10, 12), ("A", "4.ndjson", 12, 10)]


def test_headers_and_lines_join_in_either_arrival_order(lake, drain_with_stop):
    write_landing_file(lake, HEADERS, "1.ndjson", {"id": 1})
    write_landing_file(lake, LINES, "2.ndjson", {"sale_id": 1, "line_no": 2})
    run_until_drained(fact.sales_items(lake))
    assert collect_rows(fact.get_live_fact_table(lake).read()) == []

    write_landing_file(lake, LINES, "1.ndjson", {"sale_id": 1, "line_no": 1})
    write_landing_file(lake, HEADERS, "2.ndjson", {"id": 1}, {"id": 1})
    write_landing_file(lake, HEADERS, "3.ndjson", {"id": 1})
    drain_with_stop(lambda: fact.sales_items(lake), "live_sales_item")

    fact_rows = collect_rows(
        fact.get_live_fact_table(lake).read(), "file_name", "sales_item_id"
    )
    assert fact_rows == [("1.ndjson", "1-1"), ("2.ndjson", "1-2"), ("2.ndjson", "1-2")]
    assert fact.get_live_fact_table(lake).marks()["waiting"] == {"3.ndjson": "headers"}


def test_join_key_skewed_on_both_sides_is_split_without_losing_rows(lake, monkeypatch):
    monkeypatch.setattr(fact, "_PAIRS_PER_SLICE", 100)
    days = [1] * 30 + [*range(2, 12)]
    headers = [{"id": 7, "datetime": f"2025-03-{day:02}T00:00:00"} for day in days]
    write_landing_file(lake, HEADERS, "1.ndjson", *headers)
    write_landing_file(
        lake, LINES, "1.ndjson", *[{"sale_id": 7, "line_no": n % 5} for n in range(200)]
    )
    run_until_drained(fact.sales_items(lake))

    fact_df = fact.get_live_fact_table(lake).read()
    expected = sorted((f"7-{n % 5}", day) for n in range(200) for day in days)
    assert (
        collect_rows(fact_df.selectExpr("sales_item_id", "day(sales_datetime)"))
        == expected
    )
    assert max(
        collect_rows(fact_df.groupBy("_metadata.file_path").count(), "count")
    ) < (3000,)


@pytest.mark.parametrize(
    ("mart", "expected"),
    [
        (totals.CALENDAR_KPIS, streams_sql.STREAM_CALENDAR_KPIS),
        (totals.HOURLY_ARRIVALS, streams_sql.STREAM_NEW_SALES_HOURLY),
    ],
    ids=["calendar", "hourly"],
)
def test_totals_are_unaffected_by_arrival_order_duplicates_and_restarts(
    spark, lake, tmp_path, snapshot_folder, drain_with_stop, mart, expected
):
    folder = snapshot_folder("awkward")
    input_path = str(tmp_path / "inbox")
    deliveries = collect_rows(Snapshot(spark, folder).feed())
    random.Random(1).shuffle(deliveries)

    def append_batch(rows):
        create_df(spark, DELIVERY_SCHEMA, rows).write.parquet(input_path, mode="append")

    def build_stream():
        return mart.keep_current(
            spark.readStream.schema(DELIVERY_SCHEMA).parquet(input_path), lake
        )

    append_batch(deliveries[:40])
    run_until_drained(build_stream())
    append_batch(deliveries[30:80])
    drain_with_stop(build_stream, f"{mart.name}_ledger")
    lake.table("meta", f"{mart.name}_ledger").compact()
    append_batch(deliveries[80:] + deliveries[:10])
    drain_with_stop(build_stream, mart.name)
    assert_same_table(mart.read(lake), run_sql(folder, expected))


def test_each_line_is_routed_to_exactly_one_sink(
    spark, lake, snapshot_folder, drain_with_stop
):
    snapshot = Snapshot(spark, snapshot_folder("awkward"))
    drain_with_stop(
        lambda: quarantine.route_lines(snapshot.stream_raw_lines(), lake), "products"
    )

    valid_dfs = {d.table: quarantine.sound_lines(lake, d).read() for d in DATASETS}
    key_cols = ["dataset", "file_name", "line_pos"]
    routed = collect_rows(union_labelled("dataset", valid_dfs), *key_cols)
    routed += collect_rows(quarantine.read_all_quarantined_lines(lake), *key_cols)
    assert sorted(routed) == collect_rows(
        filter_completed_files(snapshot.raw_lines()).filter(~is_blank()), *key_cols
    )


def test_lines_are_routed_directly_from_landing_folders(lake):
    write_landing_file(
        lake, PRODUCTS, "1.ndjson", {"product_sku": "A"}, "", "made-up damage"
    )
    run_until_drained(quarantine.route_landed_lines(lake))
    write_landing_file(lake, LINES, "1.ndjson", "{}")
    run_until_drained(quarantine.route_landed_lines(lake))

    assert collect_rows(
        quarantine.sound_lines(lake, PRODUCTS).read(), "product_sku"
    ) == [("A",)]
    assert collect_rows(quarantine.read_all_quarantined_lines(lake)) == [
        ("products", "1.ndjson", 3, "malformed", "made-up damage"),
        ("sales_product", "1.ndjson", 1, "null_key", "{}"),
    ]


def test_sink_rejects_stream_with_different_checkpoint(spark, lake):
    sink, df = lake.gold("events"), spark.range(1)
    MicroBatch(df, "first", 0).append_once(sink, df)
    with pytest.raises(JobError, match="another checkpoint"):
        MicroBatch(df, "second", 0).append_once(sink, df)
