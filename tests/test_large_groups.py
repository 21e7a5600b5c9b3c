"""Compare large-group operators with brute-force results, forcing group splits on small inputs."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tests.support import assert_same_table, create_df, collect_rows, run_sql
from tillhouse.analytics import baskets
from tillhouse.analytics.customers import identity_clusters
from tillhouse.datasets import CUSTOMERS
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components
from tillhouse.operators.cursor_chain import follow_cursor
from tillhouse.queries import (
    audits,
    audits_sql,
    insights,
    insights_sql,
    pages,
    pages_sql,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SERIES_SCHEMA = "key string, time int, value int"
BASKET_LINE_SCHEMA = "sale_id bigint, product_sku string"


@pytest.fixture
def series():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    return [
        (rng.choice(keys), time, rng.choice([None, *range(-9, 9)]))
        for time in range(600)
    ]


def test_running_aggregates_carry_across_partitions(spark, series):
    seen, expected = defaultdict(list), []
    for key, time, value in reversed(series):
        seen[key] += [] if value is None else [value]
        expected.append(
            (time, sum(seen[key]) if seen[key] else None, max(seen[key], default=None))
        )

    order_by, value = [desc("time")], col("value")
    df = ordered.running_sum(
        create_df(spark, SERIES_SCHEMA, series), order_by, {"sum": value}, ["key"]
    )
    assert len(df.inputFiles()) > 4
    df = ordered.running_max(df, order_by, {"max": value}, ["key"])
    assert collect_rows(df, "time", "sum", "max") == expected[::-1]


def test_percentiles_are_exact(spark, series):
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    df = create_df(spark, SERIES_SCHEMA, series)
    result = collect_rows(ordered.exact_percentiles(df, ["key"], "value", quantiles))
    assert len(result) == 4
    for key, *actual in result:
        values = sorted(
            value for k, _, value in series if k == key and value is not None
        )
        assert actual == [
            values[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        ]


def test_as_of_join_takes_latest_observation_and_breaks_ties_by_max_value(
    spark, series
):
    observations = [
        (key, time // 100 * 100 + 50, value) for key, time, value in series[::5]
    ]
    lookups_df = create_df(spark, SERIES_SCHEMA, series * 2).drop("value")
    result_df = ordered.as_of_join(
        lookups_df,
        create_df(spark, SERIES_SCHEMA, observations),
        "key",
        "time",
        "value",
    )

    def get_value_as_of(key, time):
        candidates = [
            (t, v)
            for k, t, v in observations
            if k == key and t <= time and v is not None
        ]
        return max(candidates)[1] if key and candidates else None

    assert Counter(collect_rows(result_df)) == {
        (k, t, get_value_as_of(k, t)): 2 for k, t, _ in series
    }


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(1).sample(range(10**6), 460)
    chain = nodes[:300]
    star = nodes[300:450]
    cycle = nodes[450:458]
    pair = nodes[458:]
    edges = [
        *pairwise(chain),
        *((star[0], n) for n in star),
        *pairwise(cycle * 2),
        tuple(pair),
    ]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), edges_per_task=40
    )

    members = defaultdict(set)
    for node, component in collect_rows(components_df):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        set(pair),
        set(cycle),
        set(star),
        set(chain),
    ]


def test_identity_clusters_ignore_contacts_shared_by_too_many_accounts(spark):
    # Synthetic contacts.
    linked = [
        (f"f{n:02}", [" Home@x.example" if n else "home@X.example"]) for n in range(20)
    ]
    unlinked = [(f"s{n:02}", ["1"] * (n == 0), ["(1)", "1"]) for n in range(21)]
    clusters = collect_rows(
        identity_clusters(create_df(spark, CUSTOMERS.schema, linked + unlinked))
    )
    singletons = [(key, key, 1) for key, *_ in unlinked]
    assert clusters == [(key, "f00", 20) for key, _ in linked] + singletons


@pytest.mark.parametrize("block_bits", [0, 4, 18])
def test_cursor_is_followed_across_blocks(spark, block_bits):
    rng, base = random.Random(1), 2**60
    next_ids = {base + i: base + i + rng.choice([1, 2, 3, 3, 40]) for i in range(400)}
    next_ids |= {base + 1000 + i: base + 1001 + i for i in range(50)}
    path = [base + 7]
    while next_ids[path[-1]] in next_ids:
        path.append(next_ids[path[-1]])

    links_df = create_df(
        spark, "start_sales_id bigint, next_start bigint", next_ids.items()
    )
    polls = collect_rows(follow_cursor(links_df, path[0], block_bits))
    assert polls == [
        (n, start_id, next_ids[start_id]) for n, start_id in enumerate(path, start=1)
    ]


@pytest.mark.parametrize("tile_size", [4, 512])
def test_frequent_itemsets_count_baskets_of_every_size(spark, tile_size):
    rng = random.Random(1)
    skus = [f"s{n}" for n in range(30)]
    sales = [rng.choices(skus[:12], k=rng.randrange(1, 6)) for _ in range(120)]
    sales += [rng.sample(skus, size) for size in (30, 22, 20, 18, 15, 15, 12, 9, 6)]
    counts = Counter(
        itemset
        for sale in sales
        for n in (2, 3, 4)
        for itemset in combinations(sorted({*sale}), n)
    )
    lines = [
        (sale_id, sku) for sale_id, sale in enumerate(sales) for sku in [*sale, None]
    ]

    itemsets_df = baskets.frequent_sets(
        baskets.Baskets.of(create_df(spark, BASKET_LINE_SCHEMA, lines), tile_size)
    )
    result = sorted(
        (tuple(itemset), count)
        for itemset, count in collect_rows(itemsets_df, "skus", "baskets")
    )
    assert result == sorted(entry for entry in counts.items() if entry[1] >= 5)


def test_identical_baskets_are_expanded_once_per_itemset_size(spark):
    # Expanding each sale separately would produce 137 million rows of 4-itemsets.
    columns = ["id div 30 AS sale_id", "string(id % 30) AS product_sku"]
    lines_df = spark.range(5000 * 30).selectExpr(*columns)
    counts_df = (
        baskets.frequent_sets(baskets.Baskets.of(lines_df))
        .groupBy("set_size", "baskets")
        .count()
    )
    assert collect_rows(counts_df) == [
        (size, 5000, math.comb(30, size)) for size in (2, 3, 4)
    ]


def test_large_basket_is_counted_without_pair_expansion(spark):
    # Expanding the large basket would produce five billion pairs.
    sku_id = col("id") % 100_000
    sku = sku_id.cast("string").alias("product_sku")
    large_basket_df = spark.range(100_000).select(lit(-1).alias("sale_id"), sku)
    two_item_baskets_df = spark.range(400_000).select(
        floor(col("id") / 2).alias("sale_id"), sku
    )
    pairs_df = baskets.compute_pair_lift(
        baskets.Baskets.of(large_basket_df.union(two_item_baskets_df))
    )
    assert collect_rows(pairs_df.groupBy("pair_baskets").count()) == [(5, 50_000)]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (audits.sale_id_gaps, audits_sql.SALE_ID_GAPS),
        (audits.double_booked_sales, audits_sql.DOUBLE_BOOKED_SALES),
        (audits.late_arrivals, audits_sql.LATE_ARRIVALS),
        (pages.paginate_sales, pages_sql.PAGINATE_SALES),
        (insights.customer_value, insights_sql.CUSTOMER_VALUE),
        (insights.product_revenue_classes, insights_sql.PRODUCT_REVENUE_CLASSES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_sql_when_groups_are_split(
    spark, snapshot_folder, query, statement
):
    folder = snapshot_folder("awkward")
    assert_same_table(query(spark, folder), run_sql(folder, statement))
