"""In-process fakes for the source API. The API key and all records are synthetic."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from tests.support import RUN_TS, create_df
from tillhouse.datasets import RESPONSE_SCHEMA
from tillhouse.sources.api import RecordedApi
from tillhouse.sources.api_client import ApiClient

URL = "https://shop.example/api"
KEY = "made-up-key"


@dataclass(frozen=True)
class FakeShop:
    """Fake HTTP transport that serves numbered products, 50 customers and one simple sale per id.

    Requests whose start offset is in ``faulty`` receive ``fault`` as the response body. Probe
    requests (a limit of 10 or less) are unaffected.
    """

    sale_ids: Sequence[int] = range(1, 2**63)
    products: int = 200
    tells_total: bool = True
    faulty: range = range(0)
    fault: str = '{"items": []}'

    def __call__(self, url, headers, timeout):
        if headers["Authorization"] != KEY:
            return 401, ""
        request = urlsplit(url)
        params = {name: int(value) for name, value in parse_qsl(request.query)}
        record_ids, make_record = {
            "/api/products": (range(1, self.products + 1), product),
            "/api/customers": (range(1, 51), customer),
            "/api/sales": (self.sale_ids, sale),
        }[request.path]
        offset = bisect_left(record_ids, params.get("start_sales_id", 0)) + params.get(
            "skip", 0
        )
        items = [
            make_record(record_id)
            for record_id in record_ids[offset : offset + params["limit"]]
        ]
        if offset in self.faulty and params["limit"] > 10:
            return 200, self.fault
        total = {"total_items": len(record_ids)} if self.tells_total else {}
        return 200, json.dumps({"items": items, **total})

    def client(self, key=KEY):
        return ApiClient(URL, key, retry_wait_seconds=0, transport=self)


def product(number):
    return {
        "product_sku": f"P{number}",
        "unit_amount": 10 + number / 10,
        "supplier": "S",
    }


def customer(number):
    return {"customer_id": f"C{number}", "emails": [f"c{number}@shop.example"]}


def sale(number, **changes):
    line = {"product_sku": "P1", "quantity": 2, "amount": 59.8}
    header = {
        "datetime": "2025-03-01T11:00:00Z",
        "total_amount": 119.6,
        "customer_id": "C1",
    }
    return {"id": number, **header, "items": [line], **changes}


def recording(spark, *calls):
    """Build a ``RecordedApi`` from ``(endpoint, records or body[, status[, run_ts]])`` tuples."""

    def make_response_row(number, endpoint, content, status=200, run_ts=RUN_TS):
        body = json.dumps({"items": content}) if isinstance(content, list) else content
        return number, endpoint, run_ts, number, 250, status, body

    rows = [
        make_response_row(number, *call) for number, call in enumerate(calls, start=1)
    ]
    return RecordedApi(create_df(spark, RESPONSE_SCHEMA, rows))
