"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to a new directory and becomes visible once a versioned manifest references it. Data files are
immutable, so a failed job leaves the previous version readable. Each table supports a single writer
at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.files import Location
from tillhouse.sources.key_ranges import (
    filter_to_stored_key_ranges,
    build_key_range_filter,
)
from tillhouse.sources.scratch import materialize, scratch_scope

_MOST_BROADCAST_KEYS = 2_000_000


class Table:
    """A versioned Parquet table. With a declared ``schema``, it reads as empty until first written.

    ``marks`` are small JSON commit metadata, such as streaming progress. They are committed
    atomically with the data and carried forward to later versions.
    """

    def __init__(
        self, home: Location, schema: StructType | None = None, keys: Sequence[str] = ()
    ):
        self.home = home
        self.spark = home.spark
        self.schema = schema
        self.keys = list(keys)

    def version(self) -> int:
        """The number of commits so far; 0 for a table that does not exist yet."""
        manifests = (self.home / "versions").names()
        return int(manifests[-1].removesuffix(".json")) if manifests else 0

    def marks(self) -> dict:
        return self._manifest(self.version())["marks"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: latest). Later writes do not affect it."""
        manifest = self._manifest(self.version() if version is None else version)
        return self._scan(manifest["paths"], self._schema_in(manifest))

    def read_near(
        self, df: DataFrame, key: str, version: int | None = None
    ) -> DataFrame:
        """Read rows in the ``key`` ranges covering ``df``. May include non-matching keys."""
        return self.read(version).filter(build_key_range_filter(df, key))

    def written_between(self, start_version: int, end_version: int) -> DataFrame | None:
        """Return rows appended or upserted after ``start_version``, through ``end_version``.

        Return None if the range includes an overwrite or delete, which these rows cannot represent.
        """
        written = [
            self._manifest(v)["written"]
            for v in range(start_version + 1, end_version + 1)
        ]
        if None in written:
            return None
        paths = [path for commit_paths in written for path in commit_paths]
        return self._scan(paths, self._schema_in(self._manifest(end_version)))

    def declare(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.version():
            self._commit(0, self.schema, paths=[], written=[])

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as the table contents without copying or modifying it."""
        self._commit(self.version(), self.schema, paths=[path], written=None)

    def replace(self, df: DataFrame, marks: Mapping | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        base_version = self.version()
        self._commit(
            base_version, df.schema, [self._write(df)], written=None, marks=marks
        )

    def append(self, df: DataFrame, marks: Mapping | None = None) -> None:
        base_version = self.version()
        new_paths = [self._write(df)]
        self._commit(
            base_version,
            df.schema,
            self._manifest(base_version)["paths"] + new_paths,
            new_paths,
            marks,
        )

    def upsert(self, df: DataFrame, displacing: DataFrame | None = None) -> None:
        """Insert rows with new keys and replace existing ones. Keys must be unique in ``df``.

        Only files containing a matching key are rewritten; the rest are shared with the previous
        version. New rows are sorted by key to enable data skipping in later lookups.
        If given, ``displacing`` holds values of the first key column, including all those in
        ``df``. Every existing row with one of those values is deleted.
        """
        base_version = self.version()
        new_paths = [self._write(df.sortWithinPartitions(*self.keys))]
        incoming_keys = self._scan(new_paths, df.schema).select(self.keys)
        keys = incoming_keys if displacing is None else displacing
        files = sorted(unquote(uri) for uri in self.read(base_version).inputFiles())
        paths = self._without(keys, files, base_version, df.schema) if files else []
        self._commit(
            base_version,
            df.schema,
            paths + new_paths,
            new_paths if displacing is None else None,
        )

    def compact(self) -> None:
        """Compact the table into fewer files, sorted by key to keep upserts selective."""
        base_version = self.version()
        current_df = self.read(base_version)
        compacted_df = (
            self._in_key_order(current_df)
            if self.keys
            else current_df.hint("rebalance")
        )
        self._commit(
            base_version, compacted_df.schema, [self._write(compacted_df)], written=[]
        )

    def expired_folders(self, keep_versions: int) -> list[str]:
        """List table-owned directories used only by versions before the last ``keep_versions``.

        Nothing is deleted; the caller is responsible for applying the retention policy.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        data_prefix = f"/{self.home.name}/data/"
        dirs_by_version = [
            {
                path.rpartition(data_prefix)[2].partition("/")[0]
                for path in manifest["paths"]
                if data_prefix in path
            }
            for manifest in map(self._manifest, range(1, self.version() + 1))
        ]
        expired = (
            set()
            .union(*dirs_by_version[:-keep_versions])
            .difference(*dirs_by_version[-keep_versions:])
        )
        data_dir = self.home / "data"
        return [(data_dir / name).path for name in data_dir.names() if name in expired]

    def _without(
        self, keys: DataFrame, files: list[str], version: int, schema: StructType
    ) -> list[str]:
        """Exclude rows matching ``keys`` from ``files``; return the untouched and rewritten paths.

        A few resent rows can affect every file, so their keys are broadcast to avoid shuffling
        the stored rows. For a large batch, the rewrite uses only the keys that match an
        existing row.
        """
        first_key = self.keys[0]
        candidates_df = self.read_near(keys, first_key, version)
        stored_keys = candidates_df.select(
            *keys.columns, col("_metadata.file_name").alias("_file")
        )
        # Most incoming ids are new and outside the stored key range, so they cannot match.
        min_key, max_key = stored_keys.agg(F.min(first_key), F.max(first_key)).first()
        keys = keys.filter(col(first_key).between(lit(min_key), lit(max_key)))
        if keys.count() <= _MOST_BROADCAST_KEYS:
            matched_files_df = stored_keys.join(
                broadcast(keys), keys.columns, "left_semi"
            ).select("_file")
            affected_files = _filter_files_by_name(
                files, [name for (name,) in matched_files_df.distinct().collect()]
            )
            rewritten_paths = (
                [self._rewrite(affected_files, keys, schema)] if affected_files else []
            )
        else:
            with scratch_scope(self.spark):
                matched_df = _materialize_matching_rows(
                    stored_keys,
                    filter_to_stored_key_ranges(
                        keys, stored_keys, first_key, min_key, max_key
                    ),
                )
                delete_counts = dict(matched_df.groupBy("_file").count().collect())
                affected_files, rewritten_paths = (
                    _filter_files_by_name(files, delete_counts),
                    [],
                )
                for names, use_broadcast in _group_files_for_rewrite(delete_counts):
                    delete_keys = matched_df.filter(col("_file").isin(names)).drop(
                        "_file"
                    )
                    rewritten_paths.append(
                        self._rewrite(
                            _filter_files_by_name(files, names),
                            delete_keys,
                            schema,
                            use_broadcast,
                        )
                    )
        return [*sorted(set(files) - set(affected_files)), *rewritten_paths]

    def _rewrite(
        self,
        files: list[str],
        keys: DataFrame,
        schema: StructType,
        use_broadcast: bool = True,
    ) -> str:
        """Rewrite ``files`` without the rows matching ``keys`` and return the new path.

        With ``use_broadcast``, rows keep their existing order. Sorting would need many times
        their on-disk size in memory and spill the whole table.
        """
        hinted_keys = broadcast(keys) if use_broadcast else keys.hint("merge")
        retained_df = self._scan(files, schema).join(
            hinted_keys, keys.columns, "left_anti"
        )
        ordered_df = retained_df if use_broadcast else self._in_key_order(retained_df)
        return self._write(ordered_df.select(schema.names))

    def _in_key_order(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)

    def _write(self, df: DataFrame) -> str:
        if (
            self.schema is not None
            and df.schema.simpleString() != self.schema.simpleString()
        ):
            raise TypeError(
                f"{self.home} is {self.schema.simpleString()}, got {df.dtypes}"
            )
        path = (self.home / "data" / uuid.uuid4().hex).path
        df.write.parquet(path)
        return path

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _schema_in(self, manifest: Mapping) -> StructType:
        if manifest["schema"]:
            return StructType.fromJson(manifest["schema"])
        if self.schema is None:
            raise FileNotFoundError(f"table {self.home} has not been built")
        return self.schema

    def _manifest(self, version: int) -> dict:
        if not version:
            return {"schema": None, "paths": [], "written": [], "marks": {}}
        return json.loads(
            (self.home / "versions" / _manifest_name(version)).read_text()
        )

    def _commit(
        self,
        base_version: int,
        schema: StructType,
        paths: list[str],
        written: list[str] | None,
        marks: Mapping | None = None,
    ) -> None:
        """Commit version ``base_version + 1``. Fails if a concurrent writer committed it first."""
        manifest = {
            "schema": schema.jsonValue(),
            "paths": paths,
            "written": written,
            "marks": {**self._manifest(base_version)["marks"], **(marks or {})},
        }
        (self.home / "versions").publish_text(
            _manifest_name(base_version + 1), json.dumps(manifest)
        )


def _materialize_matching_rows(stored_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Materialize the rows of ``stored_df`` that match ``keys`` to scratch storage."""
    keys = materialize(keys)
    hinted_keys = (
        broadcast(keys) if keys.count() <= _MOST_BROADCAST_KEYS else keys.hint("merge")
    )
    return materialize(stored_df.join(hinted_keys, keys.columns, "left_semi"))


def _group_files_for_rewrite(
    delete_counts: Mapping[str, int],
) -> Iterator[tuple[list[str], bool]]:
    """Yield groups of file names, each with whether its keys to delete can be broadcast.

    Files that individually exceed the broadcast limit form one final, non-broadcast group.
    """
    group, total, oversized_files = [], 0, []
    for name, delete_count in sorted(delete_counts.items()):
        if delete_count > _MOST_BROADCAST_KEYS:
            oversized_files.append(name)
            continue
        if total + delete_count > _MOST_BROADCAST_KEYS:
            yield group, True
            group, total = [], 0
        group.append(name)
        total += delete_count
    if group:
        yield group, True
    if oversized_files:
        yield oversized_files, False


def _filter_files_by_name(files: list[str], encoded_names: Iterable[str]) -> list[str]:
    names = set(map(unquote, encoded_names))
    return [path for path in files if path.rpartition("/")[2] in names]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
