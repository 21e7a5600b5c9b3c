"""Route raw lines as they land: valid lines to typed tables, invalid lines to quarantine."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.datasets import (
    BIGINT,
    DATASETS,
    STRING,
    Dataset,
    concat_schemas,
    build_schema,
)
from tillhouse.operators.conform import (
    conform_lines,
    filter_completed_files,
    flag_null_keys,
)
from tillhouse.operators.rows import union_labelled
from tillhouse.runtime import cached, run_in_parallel
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import numbered_lines
from tillhouse.sources.tables import Table
from tillhouse.streaming.micro_batches import MicroBatch, for_each_batch

_ORIGIN_SCHEMA = build_schema(file_name=STRING, line_pos=BIGINT)
_QUARANTINE_SCHEMA = concat_schemas(
    _ORIGIN_SCHEMA, build_schema(fault=STRING, raw_line=STRING)
)


def sound_lines(lake: Lakehouse, dataset: Dataset) -> Table:
    return lake.table(
        "checked", dataset.table, concat_schemas(_ORIGIN_SCHEMA, dataset.schema)
    )


def get_quarantine_table(lake: Lakehouse, dataset: Dataset) -> Table:
    return lake.table("quarantine", dataset.table, _QUARANTINE_SCHEMA)


def read_all_quarantined_lines(lake: Lakehouse) -> DataFrame:
    return union_labelled(
        "dataset", {d.table: get_quarantine_table(lake, d).read() for d in DATASETS}
    )


def route_landed_lines(lake: Lakehouse) -> DataStreamWriter:
    """Route each non-blank bronze line to either its dataset's checked or quarantine table."""

    def route_batch(batch: MicroBatch, dataset: Dataset) -> None:
        with numbered_lines(filter_completed_files(batch.rows, [dataset])) as lines:
            _validate_and_store_lines(batch, lake, dataset, lines)

    bronze_stream = union_labelled(
        "dataset", {d.table: lake.bronze(d).stream() for d in DATASETS}
    )
    return _route_by_dataset(bronze_stream, lake, route_batch)


def route_lines(raw_lines: DataFrame, lake: Lakehouse) -> DataStreamWriter:
    """Route pre-numbered lines, e.g. from a log shipper, as ``route_landed_lines`` does."""

    def route_batch(batch: MicroBatch, dataset: Dataset) -> None:
        _validate_and_store_lines(
            batch, lake, dataset, filter_completed_files(batch.rows, [dataset])
        )

    return _route_by_dataset(raw_lines, lake, route_batch)


def _route_by_dataset(
    lines: DataFrame,
    lake: Lakehouse,
    route_batch: Callable[[MicroBatch, Dataset], None],
) -> DataStreamWriter:
    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows):
            run_in_parallel(
                lake.spark,
                [partial(route_batch, batch, dataset) for dataset in DATASETS],
            )

    return for_each_batch(lines, lake, "route_lines", process_batch)


def _validate_and_store_lines(
    batch: MicroBatch, lake: Lakehouse, dataset: Dataset, lines: DataFrame
) -> None:
    is_valid = col("fault").isNull()
    outputs = [
        (sound_lines(lake, dataset), is_valid),
        (get_quarantine_table(lake, dataset), ~is_valid),
    ]
    with cached(flag_null_keys(conform_lines(lines, dataset), dataset)) as validated_df:
        for table, condition in outputs:
            batch.append_once(
                table, validated_df.filter(condition).select(table.schema.names)
            )
