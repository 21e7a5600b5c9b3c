"""A snapshot of a shop's data, stored as one folder of Parquet tables.

Reports read it in place. Jobs that write run in a scratch lakehouse, into which the tables they
need are restored unchanged, so the snapshot itself is never modified.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from tillhouse import datasets
from tillhouse.datasets import DATASETS, Dataset
from tillhouse.functions.strict_json import to_json_line
from tillhouse.runtime import (
    SHOP_TUNING,
    run_in_parallel,
    get_shuffle_partitions,
    apply_default_settings,
)
from tillhouse.sources.api import RecordedApi
from tillhouse.sources.files import Location
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.scratch import create_scratch_folder

_FILE_NAME_SCHEMA = datasets.build_schema(file_name=datasets.STRING)
SCHEMAS = {
    "api_responses": datasets.RESPONSE_SCHEMA,
    "sale_feed": datasets.DELIVERY_SCHEMA,
    "bronze_text": datasets.RAW_LINE_SCHEMA,
    **{
        f"bronze_{d.name}": datasets.concat_schemas(_FILE_NAME_SCHEMA, d.landed_schema)
        for d in DATASETS
    },
    **{f"silver_{d.name}": d.schema for d in DATASETS},
    "ingestion_state": datasets.INGESTION_STATE_SCHEMA,
}
_BYTES_PER_TASK = 64 * 1024 * 1024


class Snapshot:
    """Reads ``<folder>/<table>.parquet`` with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_default_settings(spark, SHOP_TUNING)
        self.folder = Location(spark, folder)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            self._location(table).path
        )

    def silver(self, dataset: Dataset) -> DataFrame:
        return self.read(f"silver_{dataset.name}")

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Return the parsed records of the landed batches, each with its ``file_name``."""
        return self.read(f"bronze_{dataset.name}")

    def state(self) -> DataFrame:
        return self.read("ingestion_state")

    def feed(self) -> DataFrame:
        """Return the feed deliveries, which contain nested sales records."""
        return self.read("sale_feed")

    def responses(self) -> DataFrame:
        return self._spread(self.read("api_responses"), "response_id")

    def api(self) -> RecordedApi:
        return RecordedApi(self.responses())

    def raw_lines(self) -> DataFrame:
        """Return the raw lines of landed files that were never parsed."""
        return self._spread(self.read("bronze_text"), "line_pos")

    def restore(
        self,
        silver: Sequence[Dataset] = (),
        bronze: Sequence[Dataset] = (),
        raw: Sequence[Dataset] = (),
        state: bool = False,
    ) -> Lakehouse:
        """Restore the selected tables into a new scratch lakehouse.

        ``silver`` tables and the ``state`` are linked, not copied. ``bronze`` lands a dataset's
        parsed batches as files, and ``raw`` lands its raw lines.
        """
        lake = Lakehouse(
            self.spark, create_scratch_folder(self.spark, "lakehouse").path
        )
        for dataset in silver:
            lake.silver(dataset).adopt(self._location(f"silver_{dataset.name}").path)
        if state:
            lake.state().adopt(self._location("ingestion_state").path)
        batch_jobs = [
            partial(self.restore_batches, lake, dataset) for dataset in bronze
        ]
        run_in_parallel(
            self.spark, batch_jobs + [partial(self._restore_raw, lake, d) for d in raw]
        )
        return lake

    def copy_tables(self, lake: Lakehouse) -> None:
        """Overwrite a lakehouse's silver and state tables with copies from the snapshot."""
        copy_jobs = [partial(lake.silver(d).replace, self.silver(d)) for d in DATASETS]
        run_in_parallel(
            self.spark, [*copy_jobs, partial(lake.state().replace, self.state())]
        )

    def batch_names(self, dataset: Dataset) -> list[str]:
        rows = self.bronze(dataset).select("file_name").distinct().collect()
        return sorted(row.file_name for row in rows)

    def restore_batches(
        self, lake: Lakehouse, dataset: Dataset, names: Sequence[str] | None = None
    ) -> None:
        """Land parsed batches (all by default) as the NDJSON files they came from."""
        df = self.bronze(dataset)
        if names is not None:
            df = df.filter(col("file_name").isin(list(names)))
        lake.bronze(dataset).land(
            df.withColumn("raw_line", to_json_line(*dataset.columns))
        )

    def stream_raw_lines(self) -> DataFrame:
        """Stream the raw lines in a single micro-batch."""
        # File streams require a folder or a glob pattern, and the table may be a single file.
        pattern = self.folder / "{bronze_text.parquet}"
        lines = self.spark.readStream.schema(datasets.RAW_LINE_SCHEMA).parquet(
            pattern.path
        )
        return self._spread(lines, "line_pos")

    def stream_feed(self, num_batches: int) -> DataFrame:
        """Stream the feed deliveries in roughly ``num_batches`` micro-batches."""
        input_path = (create_scratch_folder(self.spark, "inbox") / "deliveries").path
        files_per_batch = 1 + self._location("sale_feed").size() // (
            _BYTES_PER_TASK * num_batches
        )
        feed_df = self.feed().repartitionByRange(
            num_batches * files_per_batch, "delivery_no"
        )
        feed_df.write.parquet(input_path)
        reader = self.spark.readStream.schema(datasets.DELIVERY_SCHEMA)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_path)

    def _restore_raw(self, lake: Lakehouse, dataset: Dataset) -> None:
        """Land a dataset's raw lines as the files they came from, in their original order."""
        order = ["file_name", "line_pos"]
        lines = self.read("bronze_text").filter(col("dataset") == dataset.table)
        # Each row must be read back as one line. JSON treats a carriage return like a line feed.
        lines = lines.withColumn("raw_line", replace("raw_line", lit("\n"), lit("\r")))
        lake.bronze(dataset).land(
            lines.repartitionByRange(*order).sortWithinPartitions(*order)
        )

    def _spread(self, df: DataFrame, column: str) -> DataFrame:
        """Repartition by ``column``, since one compressed split can hold gigabytes of JSON."""
        return df.repartition(get_shuffle_partitions(self.spark), column)

    def _location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"
