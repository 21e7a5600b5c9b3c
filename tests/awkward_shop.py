"""Generate a small shop snapshot with a high density of edge cases.

All data is synthetic, including the contact details and the malformed JSON. Values are sampled
from small pools to produce key collisions and combinations of nulls, ties and edge cases.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support import TEST_BATCH_ID, utc, write_snapshot

CURSOR = 40
OTHER_BATCH = "FFFFFFFF-0000-4000-8000-00000000000B"
EDGE_CASE_SKUS = ["A", "a", "A ", "001", "1", "", "é", "é", "\U0001f600", "Ａ"]
CUSTOMER_IDS = ["", "c", "C", "c ", *[f"K{number}" for number in range(8)]]
TEXTS = [None, "", " ", "x", "X", 'a "quoted"\nline\\', "null", "\u2028"]
PRICES = [
    None,
    *map(Decimal, ["0", "-2.5", "0.0001", "10", "10", "200", "200", "999999999.9999"]),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "-5", "10", "18", "199.99", "200.01", "30", "9.9995"]),
]
AMOUNTS += [Decimal("99999999999999.9999"), Decimal("-9400000000.0001")]
QUANTITIES = [None, 0, -1, 1, 1, 1, 2, 3, 2_000_000_000]
EMAILS = [
    None,
    "",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "É@x.example",
    "é@x.example",
]
EMAILS += ["a@b", "a@@b.example", "a b@x.example", "@x.example"]
EMAILS += ["a@x..example", "a@x.example\n", "1"]
PHONES = [None, "", "n/a", "1", "+0 11", "011", "(0)-22", "022", "٣"]
VALID_TIMESTAMP_STRINGS = [
    "2024-01-15T10:00:00Z",
    "2024-01-15T11:00:00+01:00",
    "2024-01-15T23:30:00-02:00",
    "2024-02-15T10:00:00",
    "2024-02-29T23:59:59.999999Z",
    "2024-03-10T02:30:00",
    "2024-11-03T04:15:00.5+00:00",
    "2025-03-02T00:00:00+05:30",
    "0900-06-01T00:00:00Z",
    "9999-12-30T23:59:59-14:00",
]
INVALID_TIMESTAMP_STRINGS = [
    "",
    "n/a",
    "2024-01-15",
    "2024-01-15 10:00:00",
    "2023-02-29T00:00:00Z",
]
INVALID_TIMESTAMP_STRINGS += [
    "2024-01-15T24:00:00Z",
    "2024-01-15T10:00:00Z\n",
    "2024-01-15T10:00:00.1234567Z",
]
TIMESTAMPS = [
    None,
    *map(utc, ["0900-06-01T12:00", "1969-12-31T23:59:59.5", "9999-12-30T12:00"]),
    *map(utc, ["2024-01-15T10:00", "2024-01-31T23:30", "2024-02-15T10:00"]),
    *map(
        utc,
        [
            "2024-03-30T23:00",
            "2024-03-31T22:00",
            "2024-11-03T04:15",
            "2025-03-01T12:00",
        ],
    ),
]
MISTYPED_VALUES = [
    None,
    True,
    7,
    2.0,
    2.5,
    1e2,
    10**15,
    10**20,
    "7",
    "x",
    [],
    ["x", None],
    [1],
    {"a": 1},
]
INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "\t",
    "null",
    "[]",
    "12",
    '{"a":',
    "<html>",
    "{} x",
    "{}{}",
    "{'a':1}",
]
FILES = [f"2025030{day}_000000.ndjson" for day in range(1, 7)]


def write_edge_case_snapshot(folder, seed=1):
    generator = _ShopDataGenerator(seed)
    headers, lines = generator.sales_history()
    products = [
        (*generator.product(sku), *generator.stamps()) for sku in EDGE_CASE_SKUS[:-2]
    ]
    return write_snapshot(
        folder,
        silver_products=[
            *products,
            ("steady", None, Decimal(10)),
            ("elastic", None, Decimal(10)),
        ],
        silver_customers=[
            (*generator.customer(key), *generator.stamps()) for key in CUSTOMER_IDS[:-2]
        ],
        silver_headers=headers,
        silver_lines=lines,
        bronze_products=generator.batches(EDGE_CASE_SKUS, generator.product),
        bronze_customers=generator.batches(CUSTOMER_IDS, generator.customer),
        bronze_headers=generator.batches(range(25, 45), generator.header),
        bronze_lines=generator.batches(
            [(s, n) for s in range(25, 45) for n in (1, 2)], generator.line
        ),
        bronze_text=generator.text_files(),
        sale_feed=generator.feed(),
        api_responses=generator.responses(),
        ingestion_state=[
            ("sales", CURSOR, None, "kept"),
            ("Sales", 1, None, None),
            ("other",),
        ],
    )


class _ShopDataGenerator(random.Random):
    def contacts(self, pool):
        return self.choice(
            [None, [], *[self.choices(pool, k=size) for size in (1, 1, 3)]]
        )

    def stamps(self):
        return self.choice(TIMESTAMPS), self.choice(
            [None, TEST_BATCH_ID, TEST_BATCH_ID, OTHER_BATCH.lower()]
        )

    def product(self, sku):
        return (
            sku,
            self.choice(TEXTS[:2] * 6 + TEXTS),
            self.choice(PRICES),
            self.choice(TEXTS[:4]),
        )

    def customer(self, key):
        return key, self.contacts(EMAILS), self.contacts(PHONES)

    def header(self, sale_id, timestamps=(None, *VALID_TIMESTAMP_STRINGS)):
        customer_id = self.choice([None, *CUSTOMER_IDS[:3]])
        return sale_id, self.choice(timestamps), self.choice(AMOUNTS[:4]), customer_id

    def item(self):
        return (
            self.choice([None, "0- ", *EDGE_CASE_SKUS]),
            self.choice(QUANTITIES),
            self.choice(AMOUNTS),
        )

    def line(self, key):
        return (*(key or (None, 1)), *self.item())

    def sale(self, sale_id):
        items = [
            dict(zip(("product_sku", "quantity", "amount"), self.item()))
            for _ in range(4)
        ]
        lines = self.choice(
            [None, *[self.sample([None, *items], size) for size in range(4)]]
        )
        return (
            *self.header(
                sale_id,
                [None, *VALID_TIMESTAMP_STRINGS * 3, *INVALID_TIMESTAMP_STRINGS],
            ),
            lines,
        )

    def sales_history(self):
        headers, lines = [], []
        for sale_id in [-3, *range(1, 35), *range(100, 400), 2**62, 2**62 + 2]:
            header_values = (
                self.choice(TIMESTAMPS),
                self.choice(AMOUNTS),
                self.choice([None, *CUSTOMER_IDS]),
            )
            if self.random() < 0.9 and sale_id not in (-3, 2**62 + 2):
                headers.append((sale_id, *header_values, *self.stamps()))
            for line_no in sorted(self.sample(range(1, 9), self.randrange(8))):
                lines.append((sale_id, line_no, *self.item(), *self.stamps()))
        # A sale with renumbered lines is still a duplicate; one with reordered lines is not.
        first_item = (None, None, None)
        second_item = ("A", 1, Decimal(10))
        line_variants = [
            {1: first_item, 2: second_item},
            {2: first_item, 7: second_item},
            {1: second_item, 2: first_item},
        ] * 2
        for sale_id, sale_lines in enumerate(line_variants, start=500):
            headers.append((sale_id, TIMESTAMPS[2], None, "c"))
            lines += [(sale_id, line_no, *item) for line_no, item in sale_lines.items()]
        # Discounts range from 1 to below -1; quantity varies for only one of the two products.
        headers.append((600, TIMESTAMPS[2], None, "buys little else"))
        for step in range(45):
            amount, quantity = Decimal(step) / 2, step % 3 + 1
            lines.append((600, step + 1, "steady", 1, amount))
            lines.append((600, step + 101, "elastic", quantity, amount * quantity))
        return headers, lines

    def batches(self, keys, make_record):
        """Generate rows for six batch files, of which the second to fourth each fail validation."""
        rows = []
        for file_name in FILES:
            metadata = (
                self.choice(VALID_TIMESTAMP_STRINGS),
                self.choice([TEST_BATCH_ID, OTHER_BATCH]),
            )
            rows += [
                (file_name, *make_record(key), *metadata)
                for key in self.sample(keys, len(keys) * 2 // 3)
            ]
        invalid_metadata = self.choice(
            [
                (self.choice(INVALID_TIMESTAMP_STRINGS), TEST_BATCH_ID),
                (VALID_TIMESTAMP_STRINGS[0], "no uuid"),
            ]
        )
        return [
            *rows,
            (FILES[1], *make_record(None), VALID_TIMESTAMP_STRINGS[0], TEST_BATCH_ID),
            *[
                (
                    FILES[2],
                    *make_record(keys[0]),
                    VALID_TIMESTAMP_STRINGS[0],
                    TEST_BATCH_ID,
                )
            ]
            * 2,
            *[row for row in rows if row[0] == FILES[2]][:2],
            (FILES[3], *make_record(keys[1]), *invalid_metadata),
        ]

    def feed(self):
        deliveries = [
            (
                number,
                self.choice(TIMESTAMPS[1:]),
                *self.sale(self.choice([None, 0, *range(28, 50)])),
            )
            for number in range(1, 90)
        ]
        with_duplicates = deliveries + self.sample(deliveries, 15)
        return self.sample(with_duplicates, len(with_duplicates))

    def as_json(self, fields, values, corruption_rate=0.3):
        """Build a JSON record that may have missing, unexpected or mistyped fields."""
        record = json.loads(
            json.dumps(dict(zip(fields.split(), values)), default=float)
        )
        while self.random() < corruption_rate:
            field = self.choice([*fields.split(), "extra", "ID", "a.b", "_batch_id"])
            if self.random() < 0.3:
                record.pop(field, None)
            else:
                record[field] = self.choice(MISTYPED_VALUES)
        return record

    def text_files(self):
        dataset_specs = {
            "products": (
                "product_sku description unit_amount supplier",
                self.product,
                EDGE_CASE_SKUS,
            ),
            "customers": (
                "customer_id emails phone_numbers",
                self.customer,
                CUSTOMER_IDS,
            ),
            "sales_customer": (
                "id datetime total_amount customer_id",
                self.header,
                [1, 2, 3],
            ),
            "sales_product": (
                "sale_id line_no product_sku quantity amount",
                self.line,
                [(1, 1)],
            ),
            "returns": ("id", self.header, [1]),
        }
        rows = []
        for dataset, (fields, make_record, keys) in dataset_specs.items():
            rows.append(("20250101_000000.ndjson", dataset, 1, ""))
            rows.append(("20250102_000000.ndjson", dataset, 1, "{\n}\r"))
            for file_name in [*FILES[:3], f"{FILES[3]}.tmp"]:
                corruption_rate = 0 if file_name == FILES[2] else 0.4
                for position in range(3, 90 if corruption_rate else 20, 3):
                    metadata = (self.choice(VALID_TIMESTAMP_STRINGS), OTHER_BATCH)
                    values = (*make_record(self.choice([None, *keys])), *metadata)
                    payload = self.as_json(
                        f"{fields} _ingestion_ts _batch_id", values, corruption_rate
                    )
                    is_malformed = self.random() < corruption_rate / 2
                    line = (
                        self.choice(INVALID_JSON_OBJECTS)
                        if is_malformed
                        else json.dumps(payload)
                    )
                    rows.append((file_name, dataset, position, line))
        return self.sample(rows, len(rows))

    def page(self, endpoint, start):
        if endpoint == "/sales":
            ids = [
                start or 1,
                *self.sample([None, 3, (start or 1) + 1, (start or 1) + 2], 2),
            ]
            fields, records = "id datetime total_amount customer_id items", map(
                self.sale, ids
            )
        elif endpoint == "/products":
            fields = "product_sku description unit_amount supplier"
            records = map(self.product, self.choices([None, *EDGE_CASE_SKUS], k=3))
        else:
            fields = "customer_id emails phone_numbers"
            records = map(self.customer, self.choices([None, *CUSTOMER_IDS], k=3))
        items = [
            *[self.as_json(fields, record) for record in records],
            self.choice([None, 1, {}]),
        ]
        items = self.choice([self.sample(items, 4)] * 8 + [[], None, "[]", {}])
        body = {
            self.choice(["items"] * 9 + ["Items"]): items,
            "total_items": self.choice(MISTYPED_VALUES),
        }
        return json.dumps(
            body, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def responses(self):
        rows = []
        for number in range(1, 200):
            endpoint = self.choice(
                ["/products", "/customers", "/sales", "/sales", "/other"]
            )
            start = self.choice([None, *range(CURSOR - 3, CURSOR + 14)])
            run_ts = utc("2024-11-03T04:15") + timedelta(
                milliseconds=self.choice([0, 900, 1000])
            )
            body = self.choice(
                [self.page(endpoint, start)] * 80 + [None, *INVALID_JSON_OBJECTS]
            )
            status = self.choice([200] * 20 + [None, 401, 503])
            rows.append((number, endpoint, run_ts, start, 10, status, body))
        return rows
