import pytest
from pyspark.sql.functions import to_json

from tests.support import Stopped, create_df, get_query_plan, collect_rows
from tillhouse.functions import strict_json
from tillhouse.runtime import TUNING, cached, run_in_parallel, apply_default_settings
from tillhouse.sources.scratch import materialize


def test_worker_thread_inherits_session_and_uses_cache(spark):
    json_df = materialize(create_df(spark, "text string", [('{"a": 1, "a": 2}',)]))

    def parse_with_cache():
        with cached(strict_json.with_parsed_record(json_df, "text")) as parsed_df:
            result_df = parsed_df.select(to_json("record"))
            return collect_rows(result_df), "InMemoryTableScan" in get_query_plan(
                result_df
            )

    # Spark only compares plans, which requires the session, when something is already cached.
    with cached(spark.range(1)):
        assert run_in_parallel(spark, [parse_with_cache]) == [([('{"a":2}',)], True)]


def test_parallel_steps_all_finish_before_a_failure_is_raised(spark):
    finished = []

    def fail():
        raise Stopped

    with pytest.raises(Stopped):
        run_in_parallel(spark, [fail, lambda: finished.append(spark.range(3).count())])
    assert finished == [3]


def test_default_settings_do_not_override_explicit_session_config(spark, settings):
    explicit_key, unset_key, *_ = TUNING
    settings({explicit_key: "false"})
    spark.conf.unset(unset_key)
    apply_default_settings(spark)
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
        "false",
        TUNING[unset_key],
    )
