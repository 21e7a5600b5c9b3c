"""Tests for the API source. Transports are mocked, so no connection is opened; the key is fake."""

import io
import json
from bisect import bisect_left
from urllib.error import HTTPError

import pytest
from pyspark.errors import PySparkException

from tests.fake_shop import KEY, URL, FakeShop
from tests.support import RUN_TS, create_df, collect_rows
from tillhouse.datasets import HEADERS, PRODUCTS
from tillhouse.errors import SettingsError, SourceError
from tillhouse.operators import envelopes
from tillhouse.plans import cursor, extract
from tillhouse.sources import api_client
from tillhouse.sources.api import LiveApi
from tillhouse.sources.api_client import ApiClient
from tillhouse.sources.paged_sales import (
    IdRange,
    PollingStreamReader,
    PollingBatchReader,
)
from tillhouse.sources.sales_archive import SalesArchive

EMPTY_PAGE_RESPONSE = (200, '{"items": []}')


def make_mock_client(*responses):
    calls = []

    def transport(*request):
        calls.append(request)
        return responses[len(calls) - 1]

    return ApiClient(f"{URL}/", KEY, retry_wait_seconds=0, transport=transport), calls


def test_request_uses_raw_api_key_and_30_second_timeout():
    client, calls = make_mock_client(EMPTY_PAGE_RESPONSE)
    client.sales_page(7, 250)
    headers = {"Authorization": KEY, "Accept": "application/json"}
    assert calls == [(f"{URL}/sales?start_sales_id=7&limit=250", headers, 30)]
    assert KEY not in repr(client)


@pytest.mark.parametrize("given", [api_client.URL_VARIABLE, api_client.KEY_VARIABLE])
def test_url_and_key_env_vars_are_both_required(monkeypatch, given):
    monkeypatch.delenv(api_client.URL_VARIABLE, raising=False)
    monkeypatch.delenv(api_client.KEY_VARIABLE, raising=False)
    monkeypatch.setenv(given, URL)
    with pytest.raises(SettingsError):
        ApiClient.from_environment()


@pytest.mark.parametrize("status", [None, 429, 500, 503])
def test_transient_failure_is_retried_once(status):
    assert (
        make_mock_client((status, ""), EMPTY_PAGE_RESPONSE)[0].page("/products")
        == EMPTY_PAGE_RESPONSE[1]
    )
    client, calls = make_mock_client((status, ""), (status, ""), EMPTY_PAGE_RESPONSE)
    with pytest.raises(SourceError):
        client.page("/products")
    assert len(calls) == 2


@pytest.mark.parametrize(
    "answer",
    [(401, ""), (404, ""), (200, "<html>"), (200, "[]"), (200, '{"items": null}')],
)
def test_permanent_failure_is_not_retried(answer):
    client, calls = make_mock_client(answer, EMPTY_PAGE_RESPONSE)
    with pytest.raises(SourceError):
        client.page("/products")
    assert len(calls) == 1


def test_http_get_maps_responses_and_errors_to_status_and_body(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    unauthorized_error = HTTPError(URL, 401, "no", {}, None)
    outcomes = iter(
        [FakeResponse("é".encode()), unauthorized_error, TimeoutError("late")]
    )

    def urlopen(request, timeout):
        assert (request.unredirected_hdrs, timeout) == ({"Authorization": KEY}, 30)
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(api_client, "urlopen", urlopen)
    responses = [api_client.http_get(URL, {"Authorization": KEY}, 30) for _ in range(3)]
    assert responses == [(200, "é"), (401, "no"), (None, "late")]


@pytest.mark.parametrize(
    ("sale_ids", "offsets"),
    [
        ([], [5, 5]),
        ([1, 4], [5, 5]),
        ([5], [6, 6]),
        ([5, 6, 104], [105, 105]),
        ([10**12, 10**12 + 37], [10**12 + 38] * 2),
        ([7, 10**12], [107, 10**12 + 1, 10**12 + 1]),
        (range(1, 2**62), [105, 205, 305]),
    ],
)
def test_poll_is_bounded_skips_gaps_and_stops_at_latest_sale(sale_ids, offsets):
    reader = PollingStreamReader(
        FakeShop(sale_ids).client(), {"start_id": "5", "max_ids": "100"}
    )
    assert [reader.latestOffset()["next_id"] for _ in offsets] == offsets
    assert reader.initialOffset() == {"next_id": 5}


def test_parallel_fetch_returns_all_sales(spark):
    ids = [*range(1, 300, 3), *range(900, 1000)]
    api = LiveApi(spark, FakeShop(ids).client(), RUN_TS, {"page_size": 20, "tasks": 4})
    sales_df = envelopes.parse_nested_sales(
        envelopes.parse_envelopes(api.sales_pages(10))
    )
    assert collect_rows(sales_df.select("id").distinct()) == [
        (i,) for i in ids if i >= 10
    ]
    assert api.sales_pages(1000).isEmpty()


@pytest.mark.parametrize("fault", ['{"items": []}', "{}", '{"items": [{"id": null}]}'])
def test_mid_range_page_without_sales_fails_without_advancing_cursor(
    spark, lake, fault
):
    shop = FakeShop(range(1, 4001), faulty=range(250, 251), fault=fault)
    with pytest.raises(
        PySparkException, match="from id 251 on, but keeps sending none"
    ):
        extract.ingest_sales(
            LiveApi(spark, shop.client(), RUN_TS, {"tasks": 2}), lake, RUN_TS
        )
    assert cursor.get_stored_cursor(lake.state().read()) is None
    assert lake.bronze(HEADERS).batches() == []


def test_transient_empty_page_is_retried():
    sale_response = (200, '{"items": [{"id": 5}]}')
    (pages,) = PollingBatchReader(
        make_mock_client(EMPTY_PAGE_RESPONSE, sale_response)[0], {}
    ).read(IdRange(5, 6))
    assert pages["body"].to_pylist() == [sale_response[1]]


def test_records_without_id_are_not_treated_as_end_of_data():
    def make_response(n_without_id, *ids):
        return 200, json.dumps(
            {"items": [{}] * n_without_id + [{"id": i} for i in ids]}
        )

    assert (
        PollingBatchReader(
            make_mock_client(make_response(10), make_response(40, 9))[0], {}
        ).first_id_from(1)
        == 9
    )
    with pytest.raises(SourceError, match="holds no id"):
        PollingBatchReader(
            make_mock_client(make_response(10), make_response(250))[0], {}
        ).first_id_from(1)


def test_default_options_ingest_full_backlog_across_large_id_gaps(spark, lake, caplog):
    ids = [*range(1, 6), *range(3_000_000, 3_001_000), 2**62]
    batch_name = extract.ingest_sales(
        LiveApi(spark, FakeShop(ids).client(), RUN_TS), lake, RUN_TS
    )
    assert collect_rows(extract.read_landed(lake, HEADERS, [batch_name]), "id") == [
        (i,) for i in ids
    ]
    assert "are left" not in caplog.text


def test_unbounded_source_requires_max_ids_and_logs_when_reached(spark, caplog):
    with pytest.raises(SourceError, match="max_ids"):
        LiveApi(spark, FakeShop().client(), RUN_TS).sales_pages(1)
    LiveApi(spark, FakeShop().client(), RUN_TS, {"max_ids": 100}).sales_pages(1)
    assert "max_ids = 100; sales from id 101 on are left" in caplog.text


@pytest.mark.parametrize(
    "outliers", [[10**12], [-(10**9)], range(10**9, 10**11, 10**9)]
)
def test_outlier_ids_do_not_skew_partitions(outliers):
    ids = sorted([*range(1, 20_001), *outliers])
    partitions = PollingBatchReader(
        FakeShop(ids).client(), {"start_id": ids[0]}
    ).partitions()
    sizes = [
        bisect_left(ids, part.end) - bisect_left(ids, part.start) for part in partitions
    ]
    assert (
        sum(sizes) == len(ids) and len(sizes) == 8 and max(sizes) < 1.5 * len(ids) / 8
    )


@pytest.mark.parametrize(
    ("held", "tells_total"), [(1001, True), (1001, False), (250, False), (0, True)]
)
def test_offset_pagination_fetches_full_catalog(spark, held, tells_total):
    client = FakeShop(products=held, tells_total=tells_total).client()
    responses_df = LiveApi(spark, client, RUN_TS, {"tasks": 3}, "skip").catalog_pages(
        PRODUCTS
    )
    pages_df = envelopes.parse_envelopes(responses_df)
    records_df = envelopes.records(pages_df)
    fetched_rows = collect_rows(
        records_df,
        *envelopes.FETCH_ORDER,
        records_df.record["product_sku"].cast("string"),
    )
    assert [sku for *_, sku in fetched_rows] == [
        f"P{number}" for number in range(1, held + 1)
    ]
    assert envelopes.find_truncated_runs(pages_df).isEmpty()


def test_catalog_fetch_fails_on_short_page_or_ignored_offset(spark):
    client = FakeShop(products=1001, faulty=range(500, 501)).client()
    with pytest.raises(PySparkException, match="short page at offset 500"):
        LiveApi(spark, client, RUN_TS, offset_parameter="skip").catalog_pages(PRODUCTS)
    with pytest.raises(SourceError, match="offset parameter"):
        LiveApi(spark, client, RUN_TS, offset_parameter="unknown").catalog_pages(
            PRODUCTS
        )


def test_fetch_fails_on_invalid_api_key(spark):
    with pytest.raises(SourceError, match="key was refused"):
        LiveApi(spark, FakeShop().client("another-made-up-key"), RUN_TS).sales_pages(1)


def test_archive_paginates_across_files(spark, tmp_path, as_on_a_cluster):
    sales_df = create_df(
        spark, "id bigint, record string", [(i, str(i)) for i in range(0, 200, 2)]
    )
    archive = SalesArchive.write(sales_df, str(tmp_path / "an archive"))
    assert len(archive.files) > 4
    assert (
        archive.sales_page(31, 40)
        == f'{{"items":[{",".join(map(str, range(32, 112, 2)))}]}}'
    )
    assert archive.sales_page(199, 40) == '{"items":[]}'
