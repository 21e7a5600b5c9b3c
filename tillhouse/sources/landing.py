"""The bronze layer: one folder of immutable, timestamp-named NDJSON batches per dataset.

A batch is an entry whose name ends in ``.ndjson``. External programs deliver it as a single file,
while Spark writes a folder of part files to avoid sending a whole batch through one task. Either
way, it is published by an atomic rename. Entries with other names are incomplete writes.
"""

import itertools
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

from tillhouse.errors import MissingBatchError
from tillhouse.functions.stamps import BATCH_SUFFIX
from tillhouse.runtime import cached
from tillhouse.sources.files import Location, TemporaryFolder
from tillhouse.sources.scratch import materialize


def make_unique_name(name: str, existing: Collection[str]) -> str:
    """Return ``name``, or a numbered variant that sorts after it on a same-second collision."""
    stem = name.removesuffix(BATCH_SUFFIX)
    numbered = (f"{stem}_{number:04d}{BATCH_SUFFIX}" for number in itertools.count(1))
    return next(
        choice for choice in itertools.chain([name], numbered) if choice not in existing
    )


@contextmanager
def numbered_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield a landing folder's lines with ``line_pos``, the 1-based line number within the batch.

    Each task numbers its own lines, and each split is then offset by the line count of the
    preceding splits. This avoids sorting a batch, particularly in a single task.
    """
    # Cache so that counting the splits and applying the offsets see the same row ids.
    with cached(lines.withColumn("row_id", monotonically_increasing_id())) as df:
        keys = ["file_name", "piece"]
        sizes_df = df.groupBy(keys).agg(
            count("*").alias("size"), F.max("row_id").alias("last")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("file_name").orderBy("piece")
        )
        offsets_df = sizes_df.select(
            *keys, (running_total - col("last")).alias("shift")
        )
        line_pos = (col("row_id") + col("shift")).alias("line_pos")
        # Materialize the offsets so Spark knows it can broadcast them, avoiding a shuffle.
        yield df.join(materialize(offsets_df), keys).select(
            "file_name", line_pos, "raw_line"
        )


class LandingFolder:
    """The landed batches of one dataset, read and written as ``file_name`` and ``raw_line``.

    Reads also include a ``piece`` column, which identifies the input split a line came from.
    """

    def __init__(self, home: Location):
        self.home = home
        self.spark = home.spark

    def batches(self) -> list[str]:
        """Return the names of the completed batches, oldest first."""
        return [name for name in self.home.names() if name.endswith(BATCH_SUFFIX)]

    def newest(self) -> str:
        """Return the batch name that sorts last, ignoring file times and parsed timestamps."""
        names = self.batches()
        if not names:
            raise MissingBatchError(f"no batch has landed in {self.home}")
        return names[-1]

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the lines of the named batches without opening any other file."""
        paths = [
            (self.home / re.sub(r"([*?\[\]{}\\])", r"\\\1", name)).path
            for name in names
        ]
        return self.spark.read.text(paths, lineSep="\n").select(self._columns())

    def stream(self) -> DataFrame:
        """Stream the lines of each batch as it lands. A micro-batch always holds whole batches."""
        # Don't limit files per trigger, which could split a batch, or the age of late files.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        text_df = reader.text((self.home / f"*{BATCH_SUFFIX}").path, lineSep="\n")
        return text_df.select(self._columns())

    def land(self, lines: DataFrame) -> list[str]:
        """Write one batch per ``file_name`` and return the published names.

        Empty input creates no batch. Existing batches are never overwritten.
        """
        return self.publish(self.stage(lines))

    def stage(self, lines: DataFrame) -> TemporaryFolder:
        """Write the batches to a staging folder hidden from readers (first step of ``land``)."""
        staging = self.home.new_temporary_folder("_landing")
        writer = lines.select("file_name", "raw_line").write.partitionBy("file_name")
        writer.text((staging / "batches").path)
        return staging

    def publish(self, staging: TemporaryFolder) -> list[str]:
        """Move staged batches into place, oldest first (second step of ``land``)."""
        batches_dir = staging / "batches"
        existing = set(self.home.names())
        published = []
        for partition in batches_dir.names():
            name = make_unique_name(
                unquote(partition.removeprefix("file_name=")), existing
            )
            (batches_dir / partition).move_to(self.home / name)
            existing.add(name)
            published.append(name)
        staging.remove()
        return published

    def _columns(self) -> list[Column]:
        relative_path = substring_index(
            "_metadata.file_path", f"/{self.home.name}/", -1
        )
        uri_segment = substring_index(relative_path, "/", 1)
        name = url_decode(replace(uri_segment, lit("+"), lit("%2B")))
        # Order by name length first so that part 100000 sorts after part 99999.
        part = col("_metadata.file_name")
        split_id = struct(
            length(part).alias("digits"), part, "_metadata.file_block_start"
        )
        return [
            name.alias("file_name"),
            col("value").alias("raw_line"),
            split_id.alias("piece"),
        ]
