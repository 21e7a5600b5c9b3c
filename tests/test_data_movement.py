"""Tests that jobs avoid excessive shuffles, sorts and materialization. All data is synthetic."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, md5, size, sort_array

from tests.support import RUN_TS, create_df, get_query_plan, collect_rows, utc
from tillhouse import runtime
from tillhouse.analytics import anomalies, baskets
from tillhouse.analytics.recommendations import recommend
from tillhouse.datasets import BIGINT, HEADERS, LINES, PRODUCTS, STRING, build_schema
from tillhouse.queries.quality import check_not_null
from tillhouse.sources import tables
from tillhouse.sources.key_ranges import build_key_range_filter
from tillhouse.sources.scratch import materialize


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def history(spark, lake):
    table = lake.table(
        "silver", "things", build_schema(id=BIGINT, value=STRING), ["id"]
    )
    table.replace(spark.range(400, numPartitions=4).withColumn("value", lit("old")))
    return table


def test_upsert_touching_every_file_does_not_shuffle_existing_rows(
    spark, history, as_on_a_cluster, write_plans
):
    batch = dict.fromkeys([-1, 0, 150, 250, 399, 400], "new")
    history.upsert(create_df(spark, history.schema, batch.items()))
    assert collect_rows(history.read()) == sorted(
        (dict.fromkeys(range(400), "old") | batch).items()
    )
    assert write_plans and not any("partitioning(" in plan for plan in write_plans)


def test_upsert_touching_every_file_does_not_sort_existing_rows(
    spark, history, as_on_a_cluster, write_plans
):
    history.upsert(
        create_df(spark, history.schema, [(n, "new") for n in (0, 150, 250, 399)])
    )
    (rewrite_plan,) = [plan for plan in write_plans if "LeftAnti" in plan]
    assert "Sort" not in rewrite_plan
    unchanged_rows = (
        history.read().filter("value = 'old' AND id BETWEEN 100 AND 199").collect()
    )
    assert [row.id for row in unchanged_rows] == [
        n for n in range(100, 200) if n != 150
    ]


def test_large_upsert_is_not_broadcast(
    spark, history, as_on_a_cluster, write_plans, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_BROADCAST_KEYS", 10)
    batch = dict.fromkeys(range(0, 500, 2), "new")
    history.upsert(create_df(spark, history.schema, batch.items()))
    assert collect_rows(history.read()) == sorted(
        (dict.fromkeys(range(400), "old") | batch).items()
    )
    assert not any("Broadcast" in plan for plan in write_plans)


def test_key_range_filter_excludes_all_large_gaps(spark):
    existing_df = spark.range(-100_000, 100_000)
    keys_df = existing_df.filter("pmod(id, 10000) BETWEEN 5 AND 7")
    assert collect_rows(
        existing_df.filter(build_key_range_filter(keys_df, "id"))
    ) == collect_rows(keys_df)


def test_best_sellers_use_broadcast_join_without_changing_scores(
    spark, as_on_a_cluster, write_plans, monkeypatch
):
    skus = ["hot"] * 6 + ["a", "b", "unknown", None]
    lines = [
        (n // 3, n % 3, skus[n % 10], 1 + n % 7, Decimal(n % 40)) for n in range(300)
    ]
    input_dfs = [
        create_df(spark, LINES.schema, lines),
        create_df(spark, HEADERS.schema, [(n, RUN_TS) for n in range(100)]),
        create_df(
            spark,
            PRODUCTS.schema,
            [(sku, None, Decimal(5)) for sku in ("hot", "a", "b")],
        ),
    ]
    scores = collect_rows(anomalies.unusual_sales(*input_dfs))
    assert any("BroadcastHashJoin Inner" in plan for plan in write_plans)

    monkeypatch.setattr(anomalies, "_BEST_SELLERS", 2)
    assert collect_rows(anomalies.unusual_sales(*input_dfs)) == scores


def test_infrequent_pairs_are_not_materialized_and_partitions_scale_with_pairs(
    spark, write_plans, monkeypatch
):
    lines = [
        (sale_id, f"{sale_id * 40 + n:03}") for sale_id in range(5) for n in range(40)
    ]
    lines += [(1000 + n, f"{n % 200:03}") for n in range(800)]
    lines += [(sale_id, sku) for sale_id in range(5, 9) for sku in ("000", "001")]
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(baskets, "materialize", materialize_and_count)
    sale_baskets = baskets.Baskets.of(
        create_df(spark, "sale_id bigint, product_sku string", lines)
    )
    pairs_df = baskets.compute_pair_lift(sale_baskets)
    assert collect_rows(pairs_df, "sku_a", "sku_b", "pair_baskets") == [
        ("000", "001", 5)
    ]
    assert max(row_counts) <= len(lines)

    original_partitions = runtime.get_shuffle_partitions(spark)
    monkeypatch.setattr(runtime, "_ROWS_PER_TASK", 100)
    assert collect_rows(baskets.compute_pair_lift(sale_baskets)) == collect_rows(
        pairs_df
    )
    partition_counts = re.findall(
        r"hashpartitioning\(sku_a#\d+, sku_b#\d+, (\d+)\)", "".join(write_plans)
    )
    assert max(map(int, partition_counts)) >= 40
    assert runtime.get_shuffle_partitions(spark) == original_partitions


def test_recommendations_are_not_shuffled_and_handle_sku_hash_collisions(
    spark, as_on_a_cluster, write_plans
):
    skus_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("sku"))
    skus_by_hash_df = skus_df.groupBy(F.hash("sku")).agg(
        sort_array(collect_list("sku")).alias("skus")
    )
    ((a, b),), ((popular, unlisted),), *_ = collect_rows(
        skus_by_hash_df.filter(size("skus") == 2), "skus"
    )
    purchases = [("both", [a, b])] * 5 + [("one", [a]), ("stranger", [unlisted])]
    purchases += [(f"fan{n}", [popular]) for n in range(3)]
    sales_df = create_df(
        spark,
        "sale_id bigint, product_sku string, customer_id string, datetime timestamp",
        [
            (n, sku, customer_id, utc("2024-01-01"))
            for n, (customer_id, skus) in enumerate(purchases)
            for sku in skus
        ],
    )
    recommendations_df = recommend(
        sales_df, create_df(spark, PRODUCTS.schema, [(a,), (b,), (popular,)]), RUN_TS
    )

    popular_buyer_rows = [
        (f"fan{n}", rank, sku) for n in range(3) for rank, sku in [(1, a), (2, b)]
    ]
    assert collect_rows(recommendations_df) == [
        ("both", 1, popular),
        *popular_buyer_rows,
        ("one", 1, b),
        ("one", 2, popular),
    ]
    plans = "".join([*write_plans, get_query_plan(recommendations_df)])
    assert not re.search(r"hashpartitioning\(customer_id#\d+, place", plans)


@pytest.mark.parametrize("kind", [BIGINT, STRING])
def test_upsert_exceeding_broadcast_limit_does_not_shuffle_existing_rows(
    spark, lake, as_on_a_cluster, write_plans, monkeypatch, kind
):
    monkeypatch.setattr(tables, "_MOST_BROADCAST_KEYS", 10)
    table = lake.table("silver", "things", build_schema(id=kind, value=STRING), ["id"])

    def build_records(ids_df, value):
        return ids_df.select(col("id").cast(kind), lit(value).alias("value"))

    existing_df = build_records(spark.range(0, 800, 2, numPartitions=4), "old")
    updates_df = build_records(
        spark.range(0, 600, 40).union(spark.range(1, 800, 2)), "new"
    )
    table.replace(existing_df)
    original_files = set(table.read().inputFiles())

    table.upsert(updates_df)

    assert collect_rows(table.read()) == sorted(
        dict(collect_rows(existing_df) + collect_rows(updates_df)).items()
    )
    assert len(original_files & set(table.read().inputFiles())) == 1
    rewrite_plans = [plan for plan in write_plans if "LeftAnti" in plan]
    assert ["partitioning(" in plan for plan in rewrite_plans] == [False, False]


def test_upsert_shuffles_only_files_with_many_replaced_rows(
    spark, lake, as_on_a_cluster, write_plans, monkeypatch
):
    monkeypatch.setattr(tables, "_MOST_BROADCAST_KEYS", 10)
    table = lake.silver(LINES)
    sale_ids = [*range(15), 25, 50]
    partitions = [
        [(n, k, "old") for n in range(start, start + 20) for k in (1, 2)]
        for start in (0, 20)
    ]
    partitions[1] += [(None, 1, "old"), (30, 1, "old"), (25, 1, "old")]
    for partition in partitions:
        table.append(create_df(spark, LINES.schema, partition).coalesce(1))
    new_rows = [(n, 1, "new") for n in sale_ids]

    table.upsert(
        create_df(spark, LINES.schema, new_rows),
        create_df(spark, "sale_id bigint", zip(sale_ids)),
    )

    unchanged_rows = [
        line
        for partition in partitions
        for line in partition
        if line[0] not in sale_ids
    ]
    assert collect_rows(table.read()) == collect_rows(
        create_df(spark, LINES.schema, unchanged_rows + new_rows)
    )
    rewrite_plans = [plan for plan in write_plans if "LeftAnti" in plan]
    assert ["partitioning(" in plan for plan in rewrite_plans] == [False, True]
