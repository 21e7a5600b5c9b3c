"""Validate records and split them into valid and quarantine tables."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillhouse.datasets import CUSTOMERS, DATASETS, HEADERS, LINES, PRODUCTS, Dataset
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators import validation
from tillhouse.operators.conform import (
    conform_lines,
    filter_completed_files,
    flag_null_keys,
)
from tillhouse.operators.rows import union_labelled
from tillhouse.runtime import run_in_parallel
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import numbered_lines
from tillhouse.sources.scratch import materialize

_VALIDATORS = {
    PRODUCTS: validation.validate_products,
    CUSTOMERS: validation.validate_customers,
    HEADERS: validation.validate_headers,
    LINES: validation.validate_lines,
}
_LINEAGE_COLUMNS = ("file_name", "line_pos")


def validate_landed_records(lake: Lakehouse) -> DataFrame:
    """Write every landed record to ``checked.valid_<name>`` or ``quarantine.invalid_<name>``.

    Returns a ``verdict`` per line, in order of precedence: its ``fault`` code, ``rule_broken``,
    ``no_header``, ``sale_invalid`` (a sale's header and lines pass or fail together), ``valid``.
    """

    def read_lines(dataset: Dataset) -> AbstractContextManager[DataFrame]:
        folder = lake.bronze(dataset)
        return numbered_lines(folder.read(folder.batches()))

    return _validate_datasets(lake, read_lines)


def validate_raw_lines(lake: Lakehouse, raw_lines: DataFrame) -> DataFrame:
    """Like ``validate_landed_records``, for numbered lines with their landing folder in ``dataset``."""
    return _validate_datasets(
        lake, lambda dataset: nullcontext(filter_completed_files(raw_lines, [dataset]))
    )


def write_valid_and_invalid(
    lake: Lakehouse, name: str, validated: DataFrame
) -> DataFrame:
    """Overwrite ``checked.valid_<name>`` and ``quarantine.invalid_<name>``; return their union."""
    valid_table = lake.table("checked", f"valid_{name}")
    invalid_table = lake.table("quarantine", f"invalid_{name}")
    run_in_parallel(
        lake.spark,
        [
            partial(valid_table.replace, validated.filter(col("is_valid"))),
            partial(invalid_table.replace, validated.filter(~col("is_valid"))),
        ],
    )
    return valid_table.read().unionByName(invalid_table.read())


def _validate_datasets(
    lake: Lakehouse, read_lines: Callable[[Dataset], AbstractContextManager[DataFrame]]
) -> DataFrame:
    def validate_dataset(dataset: Dataset) -> DataFrame:
        with read_lines(dataset) as lines:
            validated = _VALIDATORS[dataset](
                flag_null_keys(conform_lines(lines, dataset), dataset)
            )
            verdict = coalesce("fault", when(~col("is_valid"), "rule_broken"))
            return materialize(validated.withColumn("verdict", verdict))

    results = dict(
        zip(
            DATASETS,
            run_in_parallel(
                lake.spark, [partial(validate_dataset, d) for d in DATASETS]
            ),
        )
    )
    results |= _propagate_sale_failures(
        {dataset: results[dataset] for dataset in (HEADERS, LINES)}
    )
    written_results = run_in_parallel(
        lake.spark,
        [partial(_write_validation_results, lake, d, results[d]) for d in DATASETS],
    )
    return union_labelled(
        "dataset", {d.table: df for d, df in zip(DATASETS, written_results)}
    )


def _propagate_sale_failures(
    results: dict[Dataset, DataFrame],
) -> dict[Dataset, DataFrame]:
    keyed_results = {
        dataset: df.withColumn("sale", col(dataset.keys[0]))
        for dataset, df in results.items()
    }
    rejection_rules = {
        "no_header": count_if(col("side") == HEADERS.name) == 0,
        "sale_invalid": count("verdict") > 0,
    }
    failed_sales = materialize(
        union_labelled(
            "side", {dataset.name: df for dataset, df in keyed_results.items()}
        )
        .groupBy("file_name", "sale")
        .agg(first_matching_label(rejection_rules).alias("objection"))
        .dropna()
    )
    verdict = coalesce("verdict", "objection")
    return {
        dataset: df.join(failed_sales, ["file_name", "sale"], "left").withColumn(
            "verdict", verdict
        )
        for dataset, df in keyed_results.items()
    }


def _write_validation_results(
    lake: Lakehouse, dataset: Dataset, judged: DataFrame
) -> DataFrame:
    valid_table = lake.table("checked", f"valid_{dataset.name}")
    invalid_table = lake.table("quarantine", f"invalid_{dataset.name}")
    is_valid = col("verdict").isNull()
    valid_table.replace(
        judged.filter(is_valid).select(*_LINEAGE_COLUMNS, *dataset.columns)
    )
    invalid_table.replace(
        judged.filter(~is_valid).select(
            *_LINEAGE_COLUMNS, "verdict", "violations", "raw_line"
        )
    )
    valid_results = valid_table.read().select(
        *_LINEAGE_COLUMNS, lit("valid").alias("verdict")
    )
    return valid_results.union(invalid_table.read().select(valid_results.columns))
