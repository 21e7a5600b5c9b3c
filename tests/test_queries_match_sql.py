"""Compare every exact query with its DuckDB reference SQL.

Set ``TEST_SNAPSHOTS`` to select the snapshots to run on, for example ``sf0.01,sf0.1``.
"""

import importlib
import os
import pkgutil
import re
import uuid

import pytest

from tests.support import assert_same_table, get_query_plan, collect_rows, run_sql
from tillhouse import queries

SNAPSHOTS = os.environ.get("TEST_SNAPSHOTS", "sf0.001,awkward,empty").split(",")


def discover_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if getattr(
                    query, "__module__", None
                ) == module.name and not name.startswith("_"):
                    yield query, statements.get(name.upper())


def get_queries_with_sql():
    return [
        pytest.param(query, sql, id=query.__name__)
        for query, sql in discover_queries()
        if sql
    ]


def test_only_estimates_and_models_lack_reference_sql():
    assert {query.__name__ for query, sql in discover_queries() if not sql} == {
        "approx_active_customers",
        "approx_best_sellers",
        "approx_discount_quantiles",
        "customer_segments",
        "demand_forecast",
        "product_recommendations",
        "repeat_purchase_model",
        "unusual_sales",
    }


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize(("query", "statement"), get_queries_with_sql())
def test_query_matches_sql(spark, snapshot_folder, snapshot, query, statement):
    folder = snapshot_folder(snapshot)
    result_df = query(spark, folder)
    expected = run_sql(folder, statement)
    assert (
        expected.num_rows or snapshot != "awkward"
    ), "two empty results would prove nothing"
    if "_batch_id" in result_df.columns and "_batch_id" not in expected.column_names:
        assert_one_new_id_per_batch(result_df)
        result_df = result_df.drop("_batch_id")
    assert_same_table(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )


def assert_one_new_id_per_batch(result_df):
    ts_columns = [name for name in result_df.columns if name == "_ingestion_ts"]
    metadata = collect_rows(result_df.select("_batch_id", *ts_columns).distinct())
    batch_ids = {batch_id for batch_id, *_ in metadata}
    assert (
        len(metadata)
        == len(batch_ids)
        == len({tuple(run_ts) for _, *run_ts in metadata})
    )
    assert all(
        str(uuid.UUID(batch_id, version=4)) == batch_id for batch_id in batch_ids
    )
