"""Tests for physical plan properties that only affect performance at scale."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, when

from tests.support import get_query_plan
from tillhouse.datasets import FACT_SOURCES, HEADERS, LINES, PRODUCTS
from tillhouse.operators import conform, envelopes, models, paging, reconcile, sales
from tillhouse.operators.history import compute_restated_discounts
from tillhouse.operators.rows import enable_skew_join
from tillhouse.sources.snapshot import Snapshot


@pytest.fixture
def snapshot(spark, snapshot_folder):
    return Snapshot(spark, snapshot_folder("sf0.01"))


def test_flattening_needs_no_shuffle(snapshot):
    pages_df = envelopes.parse_envelopes(snapshot.read("api_responses"))
    assert "Exchange" not in get_query_plan(
        sales.explode_sale_lines(envelopes.parse_nested_sales(pages_df))
    )


def test_filters_do_not_duplicate_json_parsing(snapshot):
    lines_df = conform.conform_lines(snapshot.read("bronze_text"), HEADERS)
    pages_df = envelopes.parse_envelopes(snapshot.read("api_responses"))
    for filtered_df in (
        lines_df.filter("fault IS NULL"),
        envelopes.parse_nested_sales(pages_df).filter("id > 5"),
    ):
        plan = get_query_plan(filtered_df)
        assert plan.count("parseJson") == 1 and "Python" not in plan


def test_start_id_filter_is_pushed_down_to_scan(snapshot):
    plan = get_query_plan(paging.sales_page(snapshot.feed(), start_id=77))
    pushed_filters = re.findall(r"PushedFilters: (.*)", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(id,77)" in filters for filters in pushed_filters
    )


@pytest.mark.parametrize("limit", [0, 251])
def test_out_of_range_page_size_is_rejected(snapshot, limit):
    with pytest.raises(ValueError, match="1 to 250"):
        paging.get_catalog_page(snapshot.silver(PRODUCTS), "product_sku", limit)


def test_mart_prunes_columns_and_does_not_force_broadcast(snapshot, as_on_a_cluster):
    plan = get_query_plan(
        models.mart_daily_kpis(models.sales_item(*map(snapshot.silver, FACT_SOURCES)))
    )
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "sale_id",
        "product_sku",
        "quantity",
        "amount",
        "id",
        "datetime",
        "unit_amount",
    }
    assert "Broadcast" not in plan and "partial_sum" in plan


def test_latest_row_per_key_uses_partial_aggregation_before_shuffle(snapshot):
    plan = get_query_plan(sales.get_latest_deliveries(snapshot.feed()))
    assert "partial_max_by" in plan and "Window" not in plan


def with_prices(lines, shop):
    return models.join_product_details(lines, shop.silver(PRODUCTS))


def totals_per_sale(lines, shop):
    return (
        models.join_sale_headers(lines, shop.silver(HEADERS)).groupBy("sale_id").sum()
    )


def stale_lines(lines, shop):
    return reconcile.stale_trailing_lines(lines, shop.silver(HEADERS))


def restatement(lines, shop):
    return compute_restated_discounts(
        shop.bronze(PRODUCTS), shop.silver(PRODUCTS), lines
    )


def with_aggregate(how, lines, shop):
    line_counts_df = shop.silver(LINES).groupBy("sale_id").count().filter("count > 1")
    return lines.join(enable_skew_join(line_counts_df), "sale_id", how)


@pytest.mark.parametrize(
    ("operator", "hot_joins"),
    [
        *[(with_prices, 1), (totals_per_sale, 1), (stale_lines, 2), (restatement, 1)],
        *[(partial(with_aggregate, how), 1) for how in ("inner", "left", "left_semi")],
    ],
)
def test_aqe_splits_skewed_joins(
    snapshot, as_on_a_cluster, settings, operator, hot_joins
):
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    hot_keys = {"sale_id": 7, "product_sku": "best seller"}
    use_hot_key = col("sale_id") % 3 == 0
    lines_df = snapshot.silver(LINES).repartition(8, "amount")
    result_df = operator(
        lines_df.withColumns(
            {n: when(use_hot_key, v).otherwise(col(n)) for n, v in hot_keys.items()}
        ),
        snapshot,
    )
    result_df.collect()
    final_plan = get_query_plan(result_df).partition("Initial Plan")[0]
    assert final_plan.count("skew=true") == hot_joins
