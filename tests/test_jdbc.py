"""JDBC tests that run against an embedded, in-process Derby database."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter

from tests.support import create_df, collect_rows, utc
from tillhouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS
from tillhouse.errors import SettingsError
from tillhouse.sources import jdbc
from tillhouse.sources.snapshot import Snapshot


@pytest.fixture
def database(spark):
    with jdbc.embedded_database(spark, *DATASETS) as embedded_db:
        yield embedded_db


@pytest.fixture
def jvm_in_paris(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Paris"))
    yield
    timezone_cls.setDefault(original_timezone)


@pytest.mark.parametrize(
    ("snapshot", "dataset"), [("awkward", LINES), ("sf0.001", PRODUCTS)]
)
def test_rerun_completes_partial_export(
    spark, database, snapshot_folder, snapshot, dataset
):
    df = Snapshot(spark, snapshot_folder(snapshot)).silver(dataset)
    database.append(
        create_df(spark, dataset.schema, collect_rows(df)[::2]),
        dataset.table,
        dataset.keys,
    )
    database.append(df, dataset.table, dataset.keys)
    assert collect_rows(
        database.read(dataset.table, dataset.keys[0], dataset.schema)
    ) == collect_rows(df)


def test_export_is_idempotent_when_committed_task_is_retried(
    spark, database, monkeypatch
):
    df = create_df(spark, LINES.schema, [(sale_id, 1) for sale_id in range(30)])
    original_jdbc = DataFrameWriter.jdbc

    def write_after_partial_commit(writer, *args):
        monkeypatch.undo()
        original_jdbc(df.limit(3).write, *args)
        original_jdbc(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_after_partial_commit)
    database.append(df, LINES.table, LINES.keys)
    assert collect_rows(database.read(LINES.table, "sale_id")) == collect_rows(df)


def test_append_does_not_create_missing_table(spark, database):
    with pytest.raises(Exception, match="does not exist"):
        database.append(spark.range(1), "absent", ["id"])


def test_connection_url_is_read_from_settings(spark, database, settings):
    with pytest.raises(SettingsError):
        jdbc.Database.from_settings(spark)
    settings({jdbc.URL_SETTING: database.url})
    assert (
        jdbc.Database.from_settings(spark).read(LINES.table, "sale_id").columns
        == LINES.columns
    )


def test_timestamps_round_trip_across_dst_gaps_and_overlaps(
    spark, jvm_in_paris, database
):
    timestamps = [
        "2024-10-27T00:30:00.000001",
        "2024-10-27T01:30",
        "2024-03-31T02:30",
        "0001-01-02",
    ]
    df = create_df(spark, HEADERS.schema, enumerate([*map(utc, timestamps), None]))
    database.append(df, HEADERS.table, HEADERS.keys)
    assert collect_rows(
        database.read(HEADERS.table, "id", HEADERS.schema)
    ) == collect_rows(df)


def test_read_is_partitioned_on_string_key(spark, database):
    df = create_df(
        spark, PRODUCTS.schema, [(f"it's {number}",) for number in range(90)]
    )
    database.append(df, PRODUCTS.table, PRODUCTS.keys)
    partition_ids_df = database.read(PRODUCTS.table, "product_sku").selectExpr(
        "spark_partition_id() AS task"
    )
    assert (
        collect_rows(partition_ids_df.groupBy("task").count(), "count") == [(30,)] * 3
    )


def test_embedded_database_is_dropped_on_context_exit(spark):
    with jdbc.embedded_database(spark, LINES) as database:
        pass
    with pytest.raises(Py4JJavaError, match="not found"):
        database.execute()
