"""Serve archived sales by id, so that a stream can be replayed without calling the API again."""

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALES_PER_FILE = 1_000_000
_ROW_GROUP_BYTES = 512 * 1024


@dataclass(frozen=True, order=True)
class ArchiveFile:
    """A Parquet file sorted by id. Row groups are kept small, and a page reads roughly one."""

    first_id: int
    last_id: int
    uri: str

    def records_from(self, start_id: int, limit: int) -> list[str]:
        predicate = ds.field("id") >= start_id
        page = self._rows.head(
            limit, ["record"], predicate, batch_readahead=0, use_threads=False
        )
        return page["record"].to_pylist()

    @cached_property
    def _rows(self) -> ds.Dataset:
        # Arrow expects the s3:// scheme, not Hadoop's s3a://.
        return ds.dataset(self.uri.replace("s3a://", "s3://", 1), format="parquet")


@dataclass(frozen=True)
class SalesArchive:
    """Parquet files holding each sale's ``id`` and JSON ``record``, sorted by id."""

    files: tuple[ArchiveFile, ...]

    @classmethod
    def write(cls, df: DataFrame, path: str) -> "SalesArchive":
        """Archive one ``record`` per ``id`` in a new folder."""
        sorted_df = (
            df.select("id", "record")
            .repartitionByRange("id")
            .sortWithinPartitions("id")
        )
        options = {
            "maxRecordsPerFile": _SALES_PER_FILE,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        sorted_df.write.options(**options).parquet(path)
        stored_df = df.sparkSession.read.schema(sorted_df.schema).parquet(path)
        index = (
            stored_df.groupBy("_metadata.file_path")
            .agg(F.min("id"), F.max("id"))
            .collect()
        )
        return cls(
            tuple(sorted(ArchiveFile(first, last, uri) for uri, first, last in index))
        )

    def id_span(self, start_id: int) -> int:
        """Return the id span from ``start_id`` (or the first sale) to the last sale, at least 1."""
        if not self.files:
            return 1
        return (
            max(self.files[-1].last_id - max(start_id, self.files[0].first_id), 0) + 1
        )

    def sales_page(self, start_id: int, limit: int) -> str:
        records: list[str] = []
        file_index = bisect_left(self.files, start_id, key=lambda file: file.last_id)
        while file_index < len(self.files) and len(records) < limit:
            records += self.files[file_index].records_from(
                start_id, limit - len(records)
            )
            file_index += 1
        return f'{{"items":[{",".join(records)}]}}'
