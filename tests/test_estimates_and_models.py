"""Tests for approximate queries and models, using error bounds and held-out sales."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_same_table, create_df, collect_rows, run_sql, utc
from tillhouse.analytics import anomalies, customers, estimates, predictions
from tillhouse.analytics.recommendations import recommend
from tillhouse.datasets import HEADERS, LINES, PRODUCTS
from tillhouse.operators.models import join_sale_headers
from tillhouse.queries import audits, insights, shared_sql
from tillhouse.queries.insights import CUSTOMER_CUTOFF, FORECAST_CUTOFF
from tillhouse.sources.snapshot import Snapshot

SAMPLE_SNAPSHOT = "sf0.01"
SALES_LINE_SCHEMA = (
    "sale_id bigint, product_sku string, customer_id string, datetime timestamp"
)
parametrize_snapshots = pytest.mark.parametrize(
    "snapshot", [SAMPLE_SNAPSHOT, "awkward", "empty"]
)


def table(folder, columns, source, where="true"):
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in columns.split(",")
    )
    rows = run_sql(
        folder, f"SELECT {columns} FROM {source} WHERE {not_null_filter} AND {where}"
    )
    return [tuple(row.values()) for row in rows.to_pylist()]


@parametrize_snapshots
def test_active_customers_are_within_five_percent(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    buyers = defaultdict(list, {("all", None): []})
    for customer_id, sale_ts in table(folder, "customer_id,datetime", "silver_headers"):
        day = sale_ts.date()
        for period in [("day", day), ("month", day.replace(day=1)), ("all", None)]:
            buyers[period].append(customer_id)

    result = collect_rows(insights.approx_active_customers(spark, folder))
    assert len(result) == len(buyers)
    for grain, start, sale_count, estimate in result:
        exact = len(set(buyers[grain, start]))
        assert (sale_count, estimate) == (
            len(buyers[grain, start]),
            pytest.approx(exact, 0.05, 2),
        )


@parametrize_snapshots
def test_discount_quantile_rank_error_is_within_half_a_percent(
    spark, snapshot_folder, snapshot
):
    folder = snapshot_folder(snapshot)
    monthly_discounts = defaultdict(list)
    for sale_ts, discount in table(folder, "datetime,discount_perc", shared_sql.fact()):
        monthly_discounts[sale_ts.date().replace(day=1)].append(discount)

    result = collect_rows(insights.approx_discount_quantiles(spark, folder))
    assert len(result) == 5 * len(monthly_discounts)
    for month, percentile, count, discount in result:
        assert (
            count == len(monthly_discounts[month])
            and discount in monthly_discounts[month]
        )
        assert (
            sum(d < discount for d in monthly_discounts[month])
            <= (percentile + 0.5) / 100 * count
        )
        assert (
            sum(d <= discount for d in monthly_discounts[month])
            >= (percentile - 0.5) / 100 * count
        )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    lines_df = spark.range(1_000_000, numPartitions=16).selectExpr(
        "timestamp_seconds(0) AS datetime",
        "CAST(id * 0.0001 AS decimal(18,4)) AS discount_perc",
    )
    result = dict(
        collect_rows(estimates.discount_quantiles(lines_df), "percentile", "discount")
    )
    assert len(result) == 5 and all(
        abs(value - p) <= 0.5 for p, value in result.items()
    )


def assert_best_sellers(result_df, counts):
    total = counts.total()
    reported = collect_rows(result_df)
    assert {sku for sku, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in reported
    }
    for sku, estimate, total_lines in reported:
        assert counts[sku] >= 0.004 * total and total_lines == total
        assert abs(estimate - counts[sku]) <= 0.001 * total


@parametrize_snapshots
def test_best_sellers_are_all_found(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    counts = Counter(sku for (sku,) in table(folder, "product_sku", "silver_lines"))
    assert_best_sellers(insights.approx_best_sellers(spark, folder), counts)


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"in": 2500, "out": 1999, "hot": 195_501}) + Counter(
        map(str, range(300_000))
    )
    lines_df = create_df(
        spark, "product_sku string", [(sku,) for sku in counts.elements()]
    )
    assert_best_sellers(estimates.best_sellers(lines_df.repartition(8)), counts)


@pytest.mark.parametrize("snapshot", ["sf0.001", "awkward"])
def test_discount_response_matches_ols_regression(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    reference_sql = f"""
    SELECT product_sku, count(*) AS observations, regr_intercept(quantity, x) AS intercept,
        regr_slope(quantity, x) AS slope,
        CASE WHEN min(quantity) < max(quantity) THEN regr_r2(quantity, x) END AS r_squared
    FROM (SELECT *, {shared_sql.discount("unit_amount")} AS x
          FROM silver_lines JOIN silver_products USING (product_sku))
    WHERE x >= -1 AND x < 1 GROUP BY 1 HAVING count(*) >= 30 AND count(DISTINCT x) > 1"""
    assert_same_table(
        insights.discount_response(spark, folder), run_sql(folder, reference_sql)
    )


@parametrize_snapshots
def test_demand_forecast_beats_last_week_baseline(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    units = Counter()
    for sku, sale_ts, quantity in table(
        folder, "product_sku,datetime,quantity", shared_sql.fact()
    ):
        units[sku, (sale_ts - FORECAST_CUTOFF) // timedelta(weeks=1)] += max(
            quantity, 0
        )
    forecast = {
        (sku, (week_start - FORECAST_CUTOFF.date()).days / 7): value
        for sku, week_start, value in collect_rows(
            insights.demand_forecast(spark, folder)
        )
    }

    def squared_log_error(predict):
        return sum(
            (math.log1p(predict(*key)) - math.log1p(units[key])) ** 2
            for key in forecast
        )

    assert forecast.keys() == {
        (sku, n) for sku, week in +units if week < 0 for n in range(4)
    }
    assert all(0 <= value < math.inf for value in forecast.values())
    if snapshot == SAMPLE_SNAPSHOT:
        assert squared_log_error(lambda *key: forecast[key]) <= 0.8 * squared_log_error(
            lambda sku, _: units[sku, -1]
        )


@parametrize_snapshots
def test_repeat_purchase_model_beats_base_rate(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    history, repeat_buyers = defaultdict(list), set()
    for customer_id, sale_ts in table(folder, "customer_id,datetime", "silver_headers"):
        if sale_ts < CUSTOMER_CUTOFF:
            history[customer_id].append(sale_ts.date())
        elif sale_ts < CUSTOMER_CUTOFF + timedelta(days=90):
            repeat_buyers.add(customer_id)

    result = collect_rows(insights.repeat_purchase_model(spark, folder))
    assert [row[:3] for row in result] == sorted(
        (c, len(d), max(d)) for c, d in history.items()
    )
    assert all(0 <= row[3] <= 1 for row in result)
    if snapshot == SAMPLE_SNAPSHOT:
        labels = np.array([row[0] in repeat_buyers for row in result])
        errors = np.array([row[3] for row in result]) - labels
        assert np.mean(errors**2) <= 0.8 * labels.var()


@parametrize_snapshots
def test_recommendations_are_new_complete_and_beat_popularity(
    spark, snapshot_folder, snapshot
):
    folder = snapshot_folder(snapshot)
    in_catalog = "product_sku IN (SELECT product_sku FROM silver_products)"
    purchased, holdout = defaultdict(set), set()
    purchases = table(
        folder, "customer_id,product_sku,datetime", shared_sql.fact(), in_catalog
    )
    for customer_id, sku, sale_ts in purchases:
        if sale_ts < CUSTOMER_CUTOFF:
            purchased[customer_id].add(sku)
        else:
            holdout.add((customer_id, sku))
    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        c: [sku for sku in popular_skus if sku not in purchased[c]][:10]
        for c in purchased
    }

    recommended = defaultdict(list)
    for customer_id, rank, sku in collect_rows(
        insights.product_recommendations(spark, folder)
    ):
        assert sku in buyer_counts and sku not in [
            *purchased[customer_id],
            *recommended[customer_id],
        ]
        recommended[customer_id].append(sku)
        assert rank == len(recommended[customer_id])
    assert all(len(recommended[c]) == len(baseline[c]) for c in purchased)

    def count_hits(skus_by_customer):
        return sum(
            (c, sku) in holdout for c, skus in skus_by_customer.items() for sku in skus
        )

    if snapshot == SAMPLE_SNAPSHOT:
        assert count_hits(recommended) > 1.3 * count_hits(baseline)


def test_recommends_co_purchased_products_then_falls_back_to_popularity(spark):
    baskets = [("pairs", "ab")] * 5 + [
        ("all", "abcde"),
        ("new", "a"),
        ("unlisted", "z"),
    ]
    baskets += [(f"fan{n}", "e") for n in range(4)] + [(None, "c")]
    rows = [
        (sale_id, sku, customer_id, utc("2025-01-01"))
        for sale_id, (customer_id, skus) in enumerate(baskets)
        for sku in [*skus, None]
    ]
    sales_df = create_df(spark, SALES_LINE_SCHEMA, rows)
    products_df = create_df(spark, PRODUCTS.schema, [(sku,) for sku in "abcdef"])

    recommended = defaultdict(str)
    for customer_id, _, sku in collect_rows(
        recommend(sales_df, products_df, CUSTOMER_CUTOFF)
    ):
        recommended[customer_id] += sku
    assert recommended == {
        "new": "becd",
        "pairs": "ecd",
        **{f"fan{n}": "abcd" for n in range(4)},
    }


def test_sales_after_cutoff_do_not_leak_into_predictions(spark, snapshot_folder):
    snapshot = Snapshot(spark, snapshot_folder("sf0.001"))
    headers_df, lines_df, products_df = map(snapshot.silver, (HEADERS, LINES, PRODUCTS))

    def run_models(input_headers_df):
        sales_df = join_sale_headers(lines_df, input_headers_df)
        return [
            collect_rows(predictions.weekly_demand(sales_df, CUSTOMER_CUTOFF)),
            collect_rows(
                predictions.repeat_purchase(input_headers_df, CUSTOMER_CUTOFF)
            ),
            collect_rows(recommend(sales_df, products_df, CUSTOMER_CUTOFF)),
        ]

    assert run_models(headers_df) == run_models(
        headers_df.filter(headers_df.datetime < CUSTOMER_CUTOFF)
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, snapshot_folder
):
    folder = snapshot_folder(SAMPLE_SNAPSHOT)
    result = collect_rows(insights.customer_segments(spark, folder))
    totals_sql = f"""(SELECT customer_id, count(DISTINCT sale_id) a, count(*) b, sum(amount) c
        FROM {shared_sql.fact()} WHERE amount > 0 GROUP BY 1)"""
    assert [row[:4] for row in result] == sorted(
        table(folder, "customer_id,a,b,c", totals_sql)
    )

    sales, lines, revenue, labels = np.array([row[1:] for row in result], float).T
    features = np.column_stack(
        [np.log(sales), np.log1p(revenue), np.log(lines / sales)]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == labels) >= 0.95
    assert ((features - centroids[labels.astype(int)]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5, 6])
def test_identical_customers_share_a_segment_and_no_segment_is_empty(
    spark, distinct_points
):
    amounts = [Decimal(10**n) for n in range(distinct_points)] + [
        Decimal(1)
    ] * 20 * distinct_points
    headers_df = create_df(
        spark, HEADERS.schema, [(n, None, None, str(n)) for n in range(len(amounts))]
    )
    lines_df = create_df(
        spark, LINES.schema, [(n, 1, None, 1, a) for n, a in enumerate(amounts)]
    )
    pairs = set(
        collect_rows(customers.segments(lines_df, headers_df), "revenue", "segment")
    )
    assert len(pairs) == distinct_points
    assert {segment for _, segment in pairs} == set(range(min(distinct_points, 5)))


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng, headers, lines = random.Random(1), [], []

    def add_sale(hour=12, price=10, quantity=1, size=2, overcharge=0, lag=1):
        sale_id = len(headers)
        sale_ts = utc("2025-01-06") + timedelta(rng.randrange(70), hours=hour)
        total = Decimal(size * price * quantity + overcharge)
        headers.append((sale_id, sale_ts, total, "c", sale_ts + timedelta(hours=lag)))
        lines.extend(
            (sale_id, n, "A", quantity, Decimal(price * quantity)) for n in range(size)
        )
        return sale_id

    for _ in range(2000):
        add_sale(
            rng.choice([11, 12]),
            rng.choice([9, 10]),
            rng.choice([1, 2]),
            rng.choice([1, 2]),
        )
    expected_reasons = {
        add_sale(price=1): ["markdown"],
        add_sale(price=90): ["markup"],
        add_sale(quantity=-2): ["refund"],
        add_sale(quantity=60): ["quantity"],
        add_sale(size=80): ["basket"],
        add_sale(overcharge=50): ["total"],
        add_sale(lag=-5): ["clock"],
        add_sale(hour=3): ["hour"],
    }
    scored_df = anomalies.unusual_sales(
        create_df(spark, LINES.schema, lines),
        create_df(spark, HEADERS.schema, headers),
        create_df(spark, PRODUCTS.schema, [("A", None, Decimal(10))]),
    )
    top_df = scored_df.orderBy(scored_df.score.desc()).limit(len(expected_reasons))
    assert dict(collect_rows(top_df, "id", "reasons")) == expected_reasons


@parametrize_snapshots
def test_every_sale_gets_an_anomaly_score(spark, snapshot_folder, snapshot):
    folder = snapshot_folder(snapshot)
    scores = collect_rows(audits.unusual_sales(spark, folder), "id", "score")
    assert [(sale_id,) for sale_id, _ in scores] == sorted(
        table(folder, "id", "silver_headers")
    )
    assert all(0 <= score < math.inf for _, score in scores)
