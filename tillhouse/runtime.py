"""Spark session utilities shared by all jobs."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Performance settings that do not affect query results.
TUNING = {
    # One product or customer can account for much of the data, so always split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and a JSON parsing stage can exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each Arrow batch has several off-heap copies, and string columns fill it quickly.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024),
    # Also the minimum split size. At about six bytes per sale line, 4 MB is too much for one task.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Avoid writing a small cached batch as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# Settings for jobs on the shop's tables. Spark sizes tasks by compressed bytes, and these narrow
# rows need many times that much memory in a sort or a hash table.
SHOP_TUNING = {
    **TUNING,
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # By default, a hot product key's partition is only split above roughly ten million lines.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join when catalog partitions are small, to avoid sorting the sale lines.
    "spark.sql.join.preferSortMergeJoin": "false",
}
# Never applied to a caller's session: these have visible side effects or must be set at startup.
OWN_SESSION = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default timestamp encoding, this one has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A refresh or micro-batch generates more than the default 100 classes, and reuses them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans noticeably slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROWS_PER_TASK = 1_000_000


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING
) -> SparkSession:
    """Apply ``settings`` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a session builder with the project's settings. Results do not depend on them."""
    return SparkSession.builder.appName(app_name).config(map=OWN_SESSION)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for small, CPU-heavy steps Spark under-parallelizes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed for a row count, for steps that fan out their input."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _ROWS_PER_TASK))


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to at least ``partitions``."""
    key = "spark.sql.shuffle.partitions"
    previous_value = get_shuffle_partitions(spark)
    spark.conf.set(key, max(previous_value, partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def utc_now() -> datetime:
    """Return the current UTC time in whole seconds, the precision of batch names and timestamps."""
    return datetime.now(timezone.utc).replace(microsecond=0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache ``rows``. Lineage is kept, so losing an executor only costs a recompute."""
    # A new thread has no active session. Without one, Spark would key the cache entry on a plan
    # built with default settings, and later lookups would miss.
    jvm_session = rows.sparkSession._jsparkSession
    jvm_session.setActiveSession(jvm_session)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action.

    A chain of steps that each materialize their result then needs disk for only one step at a time.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, wait for all, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can plan it without starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_package_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
