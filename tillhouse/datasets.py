"""Schemas and keys for all source, landed and stored datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)

INGESTION_TS = "_ingestion_ts"
BATCH_ID = "_batch_id"
METADATA_COLUMNS = (INGESTION_TS, BATCH_ID)

SALES_ENDPOINT = "/sales"
MAX_PAGE_SIZE = 250


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


@dataclass(frozen=True)
class Dataset:
    """A dataset that is landed in bronze and upserted by key into silver."""

    name: str
    table: str
    keys: tuple[str, ...]
    payload: StructType
    endpoint: str

    @property
    def schema(self) -> StructType:
        """The silver schema: the payload columns plus the ingestion timestamp and batch ID."""
        return concat_schemas(
            self.payload, build_schema(**{INGESTION_TS: TIMESTAMP, BATCH_ID: STRING})
        )

    @property
    def landed_schema(self) -> StructType:
        """The bronze schema: the silver schema with timestamps kept as raw strings."""
        return build_schema(
            **{
                f.name: STRING if f.dataType == TIMESTAMP else f.dataType
                for f in self.schema
            }
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def attributes(self) -> list[str]:
        """The payload columns that are not part of the key."""
        return [name for name in self.payload.names if name not in self.keys]


PRODUCTS = Dataset(
    name="products",
    table="products",
    keys=("product_sku",),
    payload=build_schema(
        product_sku=STRING, description=STRING, unit_amount=MONEY, supplier=STRING
    ),
    endpoint="/products",
)
CUSTOMERS = Dataset(
    name="customers",
    table="customers",
    keys=("customer_id",),
    payload=build_schema(
        customer_id=STRING, emails=STRING_ARRAY, phone_numbers=STRING_ARRAY
    ),
    endpoint="/customers",
)
HEADERS = Dataset(
    name="headers",
    table="sales_customer",
    keys=("id",),
    payload=build_schema(
        id=BIGINT, datetime=TIMESTAMP, total_amount=MONEY, customer_id=STRING
    ),
    endpoint=SALES_ENDPOINT,
)
LINES = Dataset(
    name="lines",
    table="sales_product",
    keys=("sale_id", "line_no"),
    payload=build_schema(
        sale_id=BIGINT, line_no=INT, product_sku=STRING, quantity=INT, amount=MONEY
    ),
    endpoint=SALES_ENDPOINT,
)

CATALOGS = (PRODUCTS, CUSTOMERS)
DATASETS = (PRODUCTS, CUSTOMERS, HEADERS, LINES)
FACT_SOURCES = (LINES, HEADERS, PRODUCTS)

SALE_ITEM_SCHEMA = build_schema(product_sku=STRING, quantity=INT, amount=MONEY)
SALE_SCHEMA = build_schema(
    id=BIGINT,
    datetime=STRING,
    total_amount=MONEY,
    customer_id=STRING,
    items=ArrayType(SALE_ITEM_SCHEMA),
)
DELIVERY_SCHEMA = concat_schemas(
    build_schema(delivery_no=BIGINT, received_at=TIMESTAMP), SALE_SCHEMA
)
RESPONSE_SCHEMA = build_schema(
    response_id=BIGINT,
    endpoint=STRING,
    run_ts=TIMESTAMP,
    start_sales_id=BIGINT,
    page_limit=INT,
    http_status=INT,
    body=STRING,
)
RAW_LINE_SCHEMA = build_schema(
    file_name=STRING, dataset=STRING, line_pos=BIGINT, raw_line=STRING
)
INGESTION_STATE_SCHEMA = build_schema(
    source_name=STRING, last_sales_id=BIGINT, last_run_ts=TIMESTAMP, note=STRING
)
FACT_SCHEMA = build_schema(
    sales_item_id=STRING,
    sales_datetime=TimestampNTZType(),
    item_amount=MONEY,
    product_sku=STRING,
    item_quantity=DecimalType(10, 0),
    product_description=STRING,
    discount_perc=MONEY,
)
