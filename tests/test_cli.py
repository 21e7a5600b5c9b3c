from datetime import date

import pytest

from tests.support import (
    assert_same_table,
    write_landing_file,
    collect_rows,
    run_sql,
    utc,
)
from tillhouse import cli
from tillhouse.datasets import CUSTOMERS, HEADERS, LINES, PRODUCTS
from tillhouse.plans.reports import REPORTS
from tillhouse.queries.audits_sql import SALE_ID_GAPS
from tillhouse.sources import api_client, jdbc


@pytest.fixture
def run(spark, lake, settings):
    settings({"spark.sql.session.timeZone": "UTC"})
    return lambda *args: cli.main(["--root", lake.root.path, *args])


def test_rejected_batch_exits_with_code_1_after_loading_other_batches(run, lake):
    write_landing_file(lake, PRODUCTS, "1.ndjson", {"product_sku": None})
    write_landing_file(lake, HEADERS, "1.ndjson", {"id": 1})
    assert run("load") == 1
    assert lake.silver(HEADERS).read().count() == 1


def test_sql_command_writes_all_rows_to_output(spark, run, tmp_path):
    assert (
        run("sql", "SELECT * FROM range(500)", "--output", str(tmp_path / "result"))
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 500


def test_every_report_can_be_published(run, lake, snapshot_folder):
    folder = snapshot_folder("awkward")
    assert run("init", "--snapshot", folder) == 0
    assert run("--run-time", "2025-03-05T10:00", "report", *REPORTS) == 0
    assert [
        name for name in REPORTS if lake.table("reports", name).read().isEmpty()
    ] == []
    assert_same_table(
        lake.table("reports", "id_gaps").read(), run_sql(folder, SALE_ID_GAPS)
    )
    assert collect_rows(lake.table("reports", "weekly_demand").read())[0][1] == date(
        2025, 3, 3
    )


def test_validate_quarantines_invalid_records_and_treats_sales_as_atomic(run, lake):
    product = {"product_sku": "A", "description": "", "unit_amount": 0, "supplier": "S"}
    header = {"datetime": "2025-03-01T11:00:00Z", "total_amount": 1, "customer_id": "C"}
    line = {"line_no": 1, "product_sku": "A", "amount": 1}
    write_landing_file(
        lake, PRODUCTS, "1.ndjson", product, {**product, "unit_amount": -1}
    )
    emails = [None, "nope", ["bad", 1]]
    write_landing_file(
        lake,
        CUSTOMERS,
        "1.ndjson",
        *[{"customer_id": "C", "emails": e} for e in emails],
    )
    write_landing_file(
        lake, HEADERS, "1.ndjson", {**header, "id": 1}, {**header, "id": 2}
    )
    lines = [
        {**line, "sale_id": sale_id, "quantity": sale_id % 2} for sale_id in (1, 2, 3)
    ]
    write_landing_file(lake, LINES, "1.ndjson", *lines)

    assert run("validate") == run("validate") == 0

    def read_quarantine(name, column="verdict"):
        return collect_rows(
            lake.table("quarantine", f"invalid_{name}").read(), "line_pos", column
        )

    assert collect_rows(
        lake.table("checked", "valid_products").read(), "unit_amount"
    ) == [(0,)]
    assert read_quarantine("products", "violations") == [(2, ["price_negative"])]
    assert read_quarantine("customers") == [(2, "bad_value"), (3, "bad_value")]
    assert read_quarantine("headers") == [(2, "sale_invalid")]
    assert read_quarantine("lines") == [(2, "rule_broken"), (3, "no_header")]


def test_shared_views_expose_current_rows_by_layer_and_name(spark, run, lake):
    assert run("init") == 0
    for batch_index, sale_ids in enumerate([(1, 2), (3,), (3, 4)]):
        write_landing_file(
            lake,
            HEADERS,
            f"{batch_index}.ndjson",
            *[{"id": sale_id} for sale_id in sale_ids],
        )
        assert run("load") == 0
    assert run("share", "--prefix", "shop_") == 0
    assert collect_rows(spark.table("shop_silver.sales_customer"), "id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert spark.table("shop_silver.products").schema == PRODUCTS.schema


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["refresh"], api_client.KEY_VARIABLE),
        (["load", "--take", "newest"], "no batch has landed"),
        (["stream", "calendar-kpis"], "needs --feed"),
        (["export", "lines"], jdbc.URL_SETTING),
    ],
)
def test_failed_job_logs_reason_and_exits_with_code_1(
    run, monkeypatch, caplog, arguments, message
):
    monkeypatch.delenv(api_client.KEY_VARIABLE, raising=False)
    assert run(*arguments) == 1
    assert message in caplog.text
