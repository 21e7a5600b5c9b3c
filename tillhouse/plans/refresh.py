"""The end-to-end scheduled pipeline, from the source to validated gold tables."""

from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from tillhouse.datasets import DATASETS
from tillhouse.plans.extract import extract_all
from tillhouse.plans.gold import build_and_check
from tillhouse.plans.load import load_pending, require_accepted
from tillhouse.runtime import run_in_parallel
from tillhouse.sources.api import PagedSource
from tillhouse.sources.lakehouse import Lakehouse


def refresh(
    source: PagedSource, lake: Lakehouse, run_ts: datetime, *, strict: bool = False
) -> DataFrame:
    """Extract, load, rebuild gold, and return the key check results.

    A failed check or a rejected batch fails the run. If a batch is rejected, the other batches are
    still loaded, but gold is left unchanged. Each stage derives its pending work from persisted
    state (the cursor, load log and silver tables), so it is safe to rerun after any interruption.
    """
    extract_all(source, lake, run_ts)
    load_results = run_in_parallel(
        lake.spark, [partial(load_pending, lake, d, run_ts) for d in DATASETS]
    )
    require_accepted(chain.from_iterable(load_results))
    return build_and_check(lake, strict=strict)
