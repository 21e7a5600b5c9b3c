"""Follow the sales pagination cursor through recorded responses.

Each page determines the start id of the next, so the polls form a linked list. Traversing it one
join at a time would take one job per poll. Instead, the id space is partitioned into blocks that
are traversed in parallel, and the links between blocks are resolved by pointer jumping.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    lit,
    shiftright,
    size,
    transform,
)

from tillhouse.datasets import BIGINT, SALES_ENDPOINT
from tillhouse.functions import strict_json
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.ordered import running_sum
from tillhouse.operators.rows import get_latest_per_key
from tillhouse.runtime import register_package_by_value
from tillhouse.sources.scratch import materialize


def build_page_links(pages: DataFrame) -> DataFrame:
    """Return the latest cursor-advancing sales page per start id, with its ``next_start``."""
    ids = transform(
        "items", lambda sale: strict_json.try_cast_variant(sale["id"], BIGINT)
    )
    links = pages.where(col("endpoint") == SALES_ENDPOINT).select(
        "response_id",
        "start_sales_id",
        evaluate_once(array_max(ids) + 1).alias("next_start"),
        size(array_compact("items")).alias("sale_count"),
    )
    advancing_links = links.where(col("next_start") > col("start_sales_id"))
    return get_latest_per_key(advancing_links, ["start_sales_id"], ["response_id"])


def follow_cursor(links: DataFrame, cursor: int, block_bits: int = 18) -> DataFrame:
    """Return the links reachable from ``cursor``, numbered by ``poll_no``.

    A block spans ``2 ** block_bits`` ids, so it contains at most that many links.
    """
    register_package_by_value()
    block = shiftright("start_sales_id", block_bits).alias("block")
    candidates = materialize(
        links.where(col("start_sales_id") >= cursor).select("*", block)
    )
    hop_schema = "start_sales_id bigint, next_start bigint"
    hops = candidates.groupBy("block").applyInPandas(_find_block_exits, hop_schema)
    entries = _find_reachable_starts(cursor, hops).select(
        "start_sales_id", lit(True).alias("is_entry")
    )
    flagged_links = candidates.join(entries, "start_sales_id", "left")
    polls = flagged_links.groupBy("block").applyInPandas(
        _walk_block, flagged_links.schema
    )
    # The cursor is strictly increasing, so poll order matches id order.
    numbered = running_sum(
        polls.select(links.columns), ["start_sales_id"], {"poll_no": lit(1)}
    )
    return numbered.select("poll_no", *links.columns)


def _find_reachable_starts(start_id: int, hops: DataFrame) -> DataFrame:
    """Find the start ids reachable from ``start_id``, doubling the hop length each iteration."""
    hops = materialize(hops.withColumn("reached", col("start_sales_id") == start_id))
    while True:
        targets = hops.where("reached").select(
            col("next_start").alias("start_sales_id")
        )
        if hops.join(targets, "start_sales_id", "left_semi").isEmpty():
            return hops.where("reached")
        next_hops = hops.select(
            col("start_sales_id").alias("next_start"), col("next_start").alias("beyond")
        )
        hops = materialize(
            hops.join(
                targets.withColumn("is_target", lit(True)), "start_sales_id", "left"
            )
            .join(next_hops, "next_start", "left")
            .select(
                "start_sales_id",
                coalesce("beyond", "next_start").alias("next_start"),
                (col("reached") | col("is_target").isNotNull()).alias("reached"),
            )
        )


def _find_block_exits(links: pd.DataFrame) -> pd.DataFrame:
    """Map each link to the first id on its path that has no outgoing link in the block."""
    exits: dict[int, int] = {}
    for start_id, next_id in sorted(
        zip(links.start_sales_id, links.next_start), reverse=True
    ):
        exits[start_id] = exits.get(next_id, next_id)
    return pd.DataFrame({"start_sales_id": exits.keys(), "next_start": exits.values()})


def _walk_block(links: pd.DataFrame) -> pd.DataFrame:
    """Return a block's links reachable from its entry point, or no rows if it has no entry."""
    successors = dict(zip(links.start_sales_id, links.next_start))
    path = links.start_sales_id[links.is_entry.notna()].tolist()
    while path and successors[path[-1]] in successors:
        path.append(successors[path[-1]])
    return links[links.start_sales_id.isin(path)]
