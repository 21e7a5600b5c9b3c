"""Build priced fact rows from the header and line streams, regardless of arrival order.

A stream-stream join that never drops late data would need unbounded state. However, a line only
joins to headers from the same batch, and batches land atomically. The only state needed is the
names of batches still waiting for their other side; their rows remain in bronze.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import (
    FACT_SCHEMA,
    HEADERS,
    LINES,
    PRODUCTS,
    STRING,
    Dataset,
    concat_schemas,
    build_schema,
)
from tillhouse.operators import models
from tillhouse.operators.conform import conform_lines
from tillhouse.operators.rows import union_labelled
from tillhouse.runtime import cached, get_shuffle_partitions
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch

_SIDES = (HEADERS, LINES)
_SALE = ["file_name", "sale_id"]
_PAIRS_PER_SLICE = 250_000


def get_live_fact_table(lake: Lakehouse) -> Table:
    """Return the streaming fact table: one row per line-header pair, without deduplication."""
    return lake.table(
        "gold",
        "live_sales_item",
        concat_schemas(build_schema(file_name=STRING), FACT_SCHEMA),
    )


def sales_items(lake: Lakehouse) -> DataStreamWriter:
    """Append a batch to the live fact table once both its headers and lines have landed."""
    sink = get_live_fact_table(lake)
    streams = {
        side.name: _parse_lines(lake.bronze(side).stream(), side) for side in _SIDES
    }

    def process_batch(batch: MicroBatch) -> None:
        pending = sink.marks().get("waiting", {})
        with cached(batch.rows) as batch_df:
            batch_sides = batch_df.select("file_name", "side").distinct().collect()
            completed = {
                name for name, side in batch_sides if pending.get(name, side) != side
            }

            def read_side(side: Dataset) -> DataFrame:
                names = [name for name in completed if pending[name] == side.name]
                pending_df = _parse_lines(lake.bronze(side).read(names), side)
                incoming_df = batch_df.filter(col("side") == side.name)
                return incoming_df.select(pending_df.columns).union(pending_df)

            fact_df = _build_fact(
                read_side(LINES), read_side(HEADERS), lake.silver(PRODUCTS).read()
            )
            batch.append_once(
                sink,
                fact_df,
                waiting=_find_unpaired_batches([*pending.items(), *batch_sides]),
            )

    return for_each_batch(
        union_labelled("side", streams), lake, "sales_items", process_batch
    )


def _find_unpaired_batches(batch_sides: list[tuple[str, str]]) -> dict[str, str]:
    """Map batch name to side for batches where only one side has arrived."""
    side_counts = Counter(name for name, _ in batch_sides)
    return {name: side for name, side in batch_sides if side_counts[name] == 1}


def _parse_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    return conform_lines(lines, dataset).select("file_name", *dataset.payload.names)


def _build_fact(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Join lines to products and headers. Duplicate ids cause fan-out, so lines are priced first,
    identical headers are expanded last, and skewed sales are salted across several tasks.
    """
    header_counts = headers.groupBy(
        "file_name", col("id").alias("sale_id"), "datetime"
    ).count()
    counts_per_sale = [
        header_counts.groupBy(_SALE).agg(F.sum("count").alias("headers")),
        lines.groupBy(_SALE).agg(count("*").alias("lines")),
    ]
    required_salts = least(
        "lines", ceil(col("lines") / _PAIRS_PER_SLICE * col("headers"))
    )
    skewed_keys = (
        counts_per_sale[0]
        .join(counts_per_sale[1], _SALE)
        .select(*_SALE, required_salts.alias("slices"))
        .filter("slices > 1")
    )
    skewed_keys = materialize(skewed_keys)
    num_salts = coalesce("slices", lit(1))

    row_hash = xxhash64(monotonically_increasing_id())
    priced_lines = models.join_product_details(
        lines.withColumn("position", row_hash), products
    )
    salted_lines = (
        priced_lines.join(skewed_keys, _SALE, "left")
        .withColumn("slice", pmod("position", num_salts))
        .repartition(get_shuffle_partitions(lines.sparkSession), *_SALE, "slice")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_headers = header_counts.join(skewed_keys, _SALE, "left").withColumn(
        "slice", all_salts
    )
    # Force a sort-merge join: broadcasting the lines would put all salts back into one task.
    joined_df = salted_lines.hint("merge").join(replicated_headers, [*_SALE, "slice"])
    fact_df = models.fact_rows(joined_df, "file_name", "count")
    return fact_df.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")
