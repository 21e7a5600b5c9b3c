"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import SettingsError
from tillhouse.sources.files import Location, TemporaryFolder

_SCRATCH_SCOPE_KEY = "tillhouse.scratchScope"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``, kept until its scope or the application ends."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    parent = Location(spark, sc.getLocalProperty(_SCRATCH_SCOPE_KEY) or checkpoint_dir)
    return parent.absolute().new_temporary_folder(f"tillhouse-{purpose}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders created inside the block when it exits."""
    sc = spark.sparkContext
    folder = create_scratch_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    # A local property is inherited by threads started in the block and is invisible to others.
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, freezes nondeterministic
    results, and gives the planner accurate size statistics.
    """
    path = (create_scratch_folder(df.sparkSession, "step") / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
