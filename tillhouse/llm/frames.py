"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, xxhash64


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame from a JSON literal that is parsed in the JVM."""
    records = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``, replacing columns of the same name.

    The join is null-safe. If ``df`` may have hot keys, materialize ``lookup_df`` first: Spark then
    knows its size, and either broadcasts it or splits the skewed partitions.
    """
    value_columns = [name for name in lookup_df.columns if name not in join_keys]
    join_condition = [
        col(f"rows.{key}").eqNullSafe(col(f"table.{key}")) for key in join_keys
    ]
    joined = (
        df.drop(*value_columns)
        .alias("rows")
        .join(lookup_df.alias("table"), join_condition, how)
    )
    return joined.select("rows.*", *[f"table.{name}" for name in value_columns])


def bounded_sample(df: DataFrame, max_rows: int, key: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by hashing ``key``."""
    hash_fraction = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    # Pre-filter so the final top-k does not collect ``max_rows`` rows from every partition.
    sample_fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction <= sample_fraction)
        .orderBy(hash_fraction)
        .limit(max_rows)
    )
