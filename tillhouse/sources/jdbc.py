"""Export to and import from a relational database over JDBC.

Derby has no array or zoned timestamp types, and plain timestamps are converted through the JVM's
time zone. On Derby, arrays are therefore stored as JSON and timestamps as epoch microseconds.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, timestamp_micros, to_json, unix_micros
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillhouse.datasets import (
    BIGINT,
    TIMESTAMP,
    INT,
    MONEY,
    STRING,
    STRING_ARRAY,
    Dataset,
)
from tillhouse.errors import SettingsError
from tillhouse.functions.times import utc_wall_time, wall_micros
from tillhouse.sources.scratch import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.jdbc.url"

_JDBC_BATCH_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}
_TIMESTAMP_NTZ = TimestampNTZType()
_DERBY_TYPES = {
    BIGINT: "BIGINT",
    INT: "INTEGER",
    MONEY: "DECIMAL(18,4)",
    TIMESTAMP: "BIGINT",
    STRING: "CLOB",
    STRING_ARRAY: "CLOB",
}
# Spark writes strings to Derby as CLOB, which cannot be compared or be part of a key.
_TEXT_KEY_TYPE = "VARCHAR(1000)"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``connections`` limits how many tasks use it concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise SettingsError(f"set {URL_SETTING} to the database's JDBC URL")
        return cls(spark, url)

    def append(
        self, df: DataFrame, table: str, keys: Sequence[str], max_attempts: int = 3
    ) -> None:
        """Insert the rows whose ``keys`` are not in the table yet. The table must already exist.

        Each task commits independently. If its executor is lost right after the commit, the task
        retry violates the primary key, so a failed export is retried with only the missing rows.
        """
        for attempt in range(1, max_attempts + 1):
            new_df = df.join(
                self.read(table, split_by=keys[0]), list(keys), "left_anti"
            )
            sorted_df = new_df.repartitionByRange(
                self.connections, *keys
            ).sortWithinPartitions(*keys)
            try:
                self._storable(sorted_df).write.jdbc(
                    self.url, table, "append", self._options
                )
                return
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                log.warning(
                    "export to %s failed on attempt %d; resuming it", table, attempt
                )

    @contextmanager
    def replacing(self, df: DataFrame, table: str, key: str) -> Iterator[DataFrame]:
        """Write ``df`` to a staging table and yield the rows read back from it.

        If the block succeeds, the staging table replaces ``table`` in a single transaction.
        """
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        options = {**self._options, "numPartitions": str(self.connections)}
        if self._is_derby and df.schema[key].dataType == STRING:
            options["createTableColumnTypes"] = f"{key} {_TEXT_KEY_TYPE}"
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        try:
            self._storable(df).write.jdbc(self.url, staging_table, "error", options)
            self.execute(
                f'CREATE INDEX {staging_table}_key ON {staging_table} ("{key}")'
            )
            yield self.read(staging_table, key, df.schema)
            drop_statements = [f"DROP TABLE {table}"] if self._has_table(table) else []
            self.execute(*drop_statements, rename_sql.format(staging_table, table))
        finally:
            if self._has_table(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def read(
        self, table: str, split_by: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table in parallel over ranges of ``split_by``, casting to ``schema`` if given."""
        key = f'"{split_by}"'
        bounds = self._split_points(table, key)
        predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        if bounds:
            predicates += [
                f"({key} < {bounds[0]} OR {key} IS NULL)",
                f"{key} >= {bounds[-1]}",
            ]
        df = self._scan(table, predicates or None)
        return (
            df.select([restore_column_type(df, column) for column in schema])
            if schema
            else df
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        java = self.spark._jvm.java
        java_props = java.util.Properties()
        java_props.update(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, java_props)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @property
    def _options(self) -> dict[str, str]:
        return {**_JDBC_BATCH_OPTIONS, **self.properties}

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=self._options
        )

    def _has_table(self, table: str) -> bool:
        with suppress(Py4JJavaError):
            self.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            return True
        return False

    def _split_points(self, table: str, key: str) -> list[str]:
        """Return bounds for equal-sized partitions as SQL literals, in the database's key order."""
        (total,) = self._scan(
            f"(SELECT COUNT({key}) AS total FROM {table}) counted"
        ).first()
        keys_sql = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY {key}"
        offsets = {total * i // self.connections for i in range(self.connections)} - {0}
        values = (
            self._scan(
                f"({keys_sql} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY) cut"
            ).first()[0]
            for offset in sorted(offsets)
        )
        return [_to_sql_literal(value) for value in dict.fromkeys(values)]

    def _storable(self, df: DataFrame) -> DataFrame:
        return to_jdbc_types(df) if self._is_derby else df


@contextmanager
def embedded_database(spark: SparkSession, *datasets: Dataset) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database with an empty table for each of ``datasets``.

    Intended for testing exports. It runs in-process, so it needs no server but only works in
    local mode. Derby ignores trailing spaces when comparing string keys.
    """
    if not is_local(spark):
        raise SettingsError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    # Derby would otherwise write a log file into the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute(
        *map(_build_create_table_sql, datasets)
    )
    try:
        # Derby serializes inserts into a table, so additional connections would only block.
        yield Database(spark, url, connections=3)
    finally:
        # Derby reports a successful drop as an error.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute()


def _build_create_table_sql(dataset: Dataset) -> str:
    def get_sql_type(column: StructField) -> str:
        is_text_key = column.dataType == STRING and column.name in dataset.keys
        return _TEXT_KEY_TYPE if is_text_key else _DERBY_TYPES[column.dataType]

    column_defs = ", ".join(
        f'"{column.name}" {get_sql_type(column)}' for column in dataset.schema
    )
    primary_key = ", ".join(f'"{name}"' for name in dataset.keys)
    return f"CREATE TABLE {dataset.table} ({column_defs}, PRIMARY KEY ({primary_key}))"


def _to_sql_literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def to_jdbc_types(df: DataFrame) -> DataFrame:
    """Convert string arrays to JSON and timestamps to epoch microseconds."""
    converters = {
        TIMESTAMP: unix_micros,
        _TIMESTAMP_NTZ: wall_micros,
        STRING_ARRAY: to_json,
    }
    to_convert = [column for column in df.schema if column.dataType in converters]
    return df.withColumns(
        {c.name: converters[c.dataType](col(c.name)) for c in to_convert}
    )


def restore_column_type(df: DataFrame, target_field: StructField) -> Column:
    """Convert a column read from a database back to its declared type."""
    column = df[target_field.name]
    target_type = target_field.dataType
    stored_type = df.schema[target_field.name].dataType
    if stored_type == BIGINT and target_type in (TIMESTAMP, _TIMESTAMP_NTZ):
        timestamp = timestamp_micros(column)
        column = timestamp if target_type == TIMESTAMP else utc_wall_time(timestamp)
    elif stored_type == STRING and target_type == STRING_ARRAY:
        column = from_json(column, target_type)
    return column.cast(target_type).alias(target_field.name)
