import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, upper, when

from tests.support import (
    Stopped,
    write_landing_file,
    create_df,
    collect_rows,
    write_history,
)
from tillhouse.datasets import BIGINT, PRODUCTS, STRING, build_schema
from tillhouse.errors import MissingBatchError, SettingsError
from tillhouse.runtime import run_in_parallel
from tillhouse.sources.key_ranges import build_key_range_filter
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.landing import numbered_lines
from tillhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillhouse.sources.tables import Table

SCHEMA = build_schema(id=BIGINT, value=STRING)
FILE_LINE_SCHEMA = "file_name string, raw_line string"


@pytest.fixture
def table(lake):
    return lake.table("silver", "things", SCHEMA, ["id"])


def test_declare_is_idempotent_and_tables_are_visible_to_sql(spark, lake):
    lake.declare()
    lake.silver(PRODUCTS).replace(create_df(spark, PRODUCTS.schema, [("A",)]))
    lake.declare()
    lake.register_views()
    assert len(lake.tables()) == 5
    assert collect_rows(spark.sql("SELECT product_sku FROM silver_products")) == [
        ("A",)
    ]
    assert collect_rows(spark.sql("SELECT * FROM meta_ingestion_state")) == []


def test_relative_root_resolves_to_absolute_path(spark):
    assert Lakehouse(spark, "shop").root.path.startswith("file:/")


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    original_df = table.read()
    table.replace(original_df.withColumn("value", upper("value")))
    assert (collect_rows(original_df), collect_rows(table.read())) == (
        [(1, "a")],
        [(1, "A")],
    )


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table, stop_before):
    table.replace(create_df(spark, SCHEMA, [(1, "a")]))
    fail_on_last_row = when(col("id") == 999, raise_error("disk full")).otherwise("b")
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(1000, numPartitions=4).withColumn("value", fail_on_last_row)
        )
    stop_before("things/versions")
    with pytest.raises(Stopped):
        table.upsert(create_df(spark, SCHEMA, [(1, "b")]))
    with pytest.raises(TypeError):
        table.append(spark.range(1))
    assert collect_rows(table.read()) == [(1, "a")]


def test_concurrent_write_conflict_fails_second_commit(spark, table, monkeypatch):
    concurrent_table = Table(table.home, SCHEMA)
    original_write = table._write

    def write_after_concurrent_commit(df):
        concurrent_table.append(create_df(spark, SCHEMA, [(1, "first")]))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(create_df(spark, SCHEMA, [(2, "second")]))
    assert collect_rows(table.read()) == [(1, "first")]


def test_upsert_rewrites_only_files_with_matching_keys(spark, table, tmp_path):
    external_path = str(tmp_path / "100% as is")
    spark.range(400, numPartitions=4).withColumn("value", lit("old")).write.parquet(
        external_path
    )
    table.adopt(external_path)
    original_files = set(table.read().inputFiles())

    table.upsert(create_df(spark, SCHEMA, [(5, None), (1000, "new")]))

    assert len(original_files & set(table.read().inputFiles())) == 3
    expected = dict.fromkeys(range(400), "old") | {5: None, 1000: "new"}
    assert collect_rows(table.read()) == list(expected.items())
    assert spark.read.parquet(external_path).count() == 400


def test_upsert_skips_files_between_updated_and_new_keys(spark, table, tmp_path):
    parts = [
        [(n, "old") for n in range(start, start + 2048)]
        for start in range(0, 20_480, 2048)
    ]
    corrupt_middle_files = write_history(tmp_path / "history", SCHEMA, parts)
    table.adopt(str(tmp_path / "history"))
    original_files = set(table.read().inputFiles())
    corrupt_middle_files()

    table.upsert(create_df(spark, SCHEMA, [(n, "new") for n in (30_001, 3, 30_000)]))

    assert len(original_files & set(table.read().inputFiles())) == 9
    updated_range_df = table.read().filter("id BETWEEN 2 AND 4")
    assert collect_rows(updated_range_df) == [(2, "old"), (3, "new"), (4, "old")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        collect_rows(table.read())


def test_key_range_filter_covers_all_sparse_keys(spark):
    keys_df = spark.range(-15_000, 15_000).select((col("id") * 2**40).alias("id"))
    assert keys_df.filter(build_key_range_filter(keys_df, "id")).count() == 30_000
    assert keys_df.filter(build_key_range_filter(keys_df.limit(0), "id")).isEmpty()


def test_rows_written_between_versions(spark, table):
    table.replace(
        create_df(spark, SCHEMA, [(1, "a"), (2, "b")]), marks={"origin": "seed"}
    )
    table.upsert(create_df(spark, SCHEMA, [(2, "B")]))
    table.compact()
    table.append(create_df(spark, SCHEMA, [(3, "c")]), marks={"step": 4})
    assert collect_rows(table.read()) == [(1, "a"), (2, "B"), (3, "c")]
    assert collect_rows(table.written_between(1, 4)) == [(2, "B"), (3, "c")]
    assert table.written_between(0, 4) is None
    assert table.marks() == {"origin": "seed", "step": 4}


def test_expires_only_folders_unreferenced_by_retained_versions(spark, table, tmp_path):
    external_path = str(tmp_path / "adopted")
    create_df(spark, SCHEMA, [(0, "a")]).write.parquet(external_path)
    table.adopt(external_path)
    table.replace(create_df(spark, SCHEMA, [(0, "replaced")]))
    table.replace(
        spark.range(4, numPartitions=4).withColumn("value", lit("partly kept"))
    )
    table.upsert(create_df(spark, SCHEMA, [(1, "new")]))

    assert table.expired_folders(keep_versions=3) == []
    (expired_path,) = table.expired_folders(keep_versions=1)
    assert collect_rows(spark.read.parquet(expired_path)) == [(0, "replaced")]


def test_latest_batch_is_selected_by_file_name_only(lake):
    folder = lake.bronze(PRODUCTS)
    with pytest.raises(MissingBatchError):
        folder.newest()
    latest_file = write_landing_file(lake, PRODUCTS, "20250102_000000.ndjson", "new")
    os.utime(latest_file, (0, 0))
    write_landing_file(lake, PRODUCTS, "20250101_000000.ndjson", "old")
    write_landing_file(lake, PRODUCTS, "20250103_000000.ndjson.tmp", "unfinished")
    lines_df = folder.read([folder.newest()])
    assert collect_rows(lines_df.drop("piece")) == [(latest_file.name, "new")]
    assert len(lines_df.inputFiles()) == 1


def test_batches_with_same_timestamp_are_preserved_in_order(spark, lake):
    folder = lake.bronze(PRODUCTS)
    for text in "abc":
        folder.land(
            create_df(spark, FILE_LINE_SCHEMA, [("20250101_000000.ndjson", text)])
        )
    folder.land(create_df(spark, FILE_LINE_SCHEMA, [("20250101_000001.ndjson", "d")]))
    assert folder.land(create_df(spark, FILE_LINE_SCHEMA, [])) == []
    assert [line for _, line, _ in collect_rows(folder.read(folder.batches()))] == list(
        "abcd"
    )


def test_landing_preserves_special_characters_in_file_names_and_content(spark, lake):
    lines = sorted([("a b+c%20[1],.ndjson", "é\r😀"), ("products.ndjson", " x ")])
    folder = lake.bronze(PRODUCTS)
    assert (
        collect_rows(
            folder.read(folder.land(create_df(spark, FILE_LINE_SCHEMA, lines))).drop(
                "piece"
            )
        )
        == lines
    )


def test_lines_are_numbered_across_part_files_and_tasks(spark, lake, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    folder = lake.bronze(PRODUCTS)
    numbers = range(1, 2001)
    write_landing_file(lake, PRODUCTS, "1.ndjson", *map(str, numbers))
    partitioned_df = spark.range(1, 2001, numPartitions=3)
    folder.land(
        partitioned_df.selectExpr("'2.ndjson' AS file_name", "string(id) AS raw_line")
    )

    lines_df = folder.read(folder.batches())
    assert lines_df.select("piece").distinct().count() > 15
    with numbered_lines(lines_df) as numbered_df:
        assert collect_rows(numbered_df) == [
            (f, n, str(n)) for f in folder.batches() for n in numbers
        ]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        f"/{Path(checkpoint_dir).name}/" in path
        for path in materialized_df.inputFiles()
    )
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def check_files_exist(df):
        return [Path(urlsplit(uri).path).exists() for uri in df.inputFiles()]

    source_df = spark.range(1, numPartitions=1)
    unscoped_df = materialize(source_df)
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(source_df),
            *run_in_parallel(spark, [lambda: materialize(source_df)]),
        ]
    all_dfs = [unscoped_df, *scoped_dfs, materialize(source_df)]
    assert [check_files_exist(df) for df in all_dfs] == [
        [True],
        [False],
        [False],
        [True],
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
