"""Lakehouse storage under a single root folder, with tables addressed by layer and name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.datasets import DATASETS, INGESTION_STATE_SCHEMA, Dataset
from tillhouse.runtime import SHOP_TUNING, apply_default_settings
from tillhouse.sources.files import Location
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.load_log import LoadLog
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

TABLE_LAYERS = ("silver", "gold", "reports", "meta", "checked", "quarantine")


class Lakehouse:
    """Entry point to the storage layers. Creating an instance does not read or write any data.

    ``bronze`` holds landed batches, ``silver`` the current row per key, ``gold`` the published
    models, ``reports`` audits and analyses, and ``meta`` cursors and stream state. Validation jobs
    write valid rows to ``checked`` and invalid rows to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_default_settings(spark, SHOP_TUNING)
        self.root = Location(spark, root).absolute()

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
    ) -> Table:
        if layer not in TABLE_LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {TABLE_LAYERS}")
        return Table(self.root / layer / name, schema, keys)

    def bronze(self, dataset: Dataset) -> LandingFolder:
        return LandingFolder(self.root / "bronze" / dataset.table)

    def silver(self, dataset: Dataset) -> Table:
        return self.table("silver", dataset.table, dataset.schema, dataset.keys)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    def state(self) -> Table:
        """Return the ingestion state table, which has one cursor row per source."""
        return self.table(
            "meta", "ingestion_state", INGESTION_STATE_SCHEMA, ["source_name"]
        )

    def load_log(self, dataset: Dataset) -> LoadLog:
        return LoadLog(self.root / "load_log" / dataset.table)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with its tables to share their lifecycle."""
        return (self.root / "checkpoints" / stream_name).path

    def declare(self) -> None:
        """Create any missing silver and state tables. Existing tables are left unchanged."""
        for table in [*map(self.silver, DATASETS), self.state()]:
            table.declare()

    def set_aside(self, name: str, df: DataFrame, source_cols: Sequence[str]) -> None:
        """Append rows to a quarantine table, skipping those whose source is already in it.

        ``source_cols`` identify the file or response a row came from, making reruns idempotent.
        """
        quarantine = self.table("quarantine", name)
        if quarantine.version():
            existing_df = materialize(quarantine.read().select(*source_cols).distinct())
            df = df.join(existing_df, list(source_cols), "left_anti").select(df.columns)
        quarantine.append(df)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by layer and name."""
        entries = [
            (layer, name)
            for layer in TABLE_LAYERS
            for name in (self.root / layer).names()
        ]
        return {
            entry: self.table(*entry)
            for entry in entries
            if self.table(*entry).version()
        }

    def register_views(self) -> None:
        """Register the current version of every table as a temp view named ``<layer>_<name>``.

        The views are session-scoped. Load logs are registered as ``load_log_<name>``.
        """
        for (layer, name), table in self.tables().items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")
        for dataset in DATASETS:
            self.load_log(dataset).read().createOrReplaceTempView(
                f"load_log_{dataset.table}"
            )
