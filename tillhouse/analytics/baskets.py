"""Market basket analysis with exact counts at any basket size. A basket is one sale's set of SKUs.

Exploding every basket into pairs is quadratic in the largest basket. Four optimizations avoid this:

* SKUs too rare to be in a frequent pair are pruned first.
* A pair in ``m`` baskets must occur in one that is not among either SKU's ``m - 1`` largest. The
  largest baskets are never exploded, only probed for pairs found elsewhere (prefix filtering).
* The remaining items of large baskets are split into tiles, and one row explodes at most two tiles.
* Identical baskets, such as recurring orders, are deduplicated and exploded only once.

The partition count is based on the number of pairs, which input size in bytes predicts poorly.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.rows import enable_skew_join, union_all
from tillhouse.runtime import (
    get_shuffle_partitions,
    shuffling_into,
    estimate_partition_count,
)
from tillhouse.sources.scratch import materialize

_MOST_PROBED_BASKETS = 100


@dataclass(frozen=True)
class Baskets:
    """Distinct (``sale_id``, ``sku``) rows in ``items``, with per-SKU basket counts in ``skus``."""

    items: DataFrame
    skus: DataFrame
    count: int
    tile_size: int

    @classmethod
    def of(cls, lines: DataFrame, tile_size: int = 512) -> "Baskets":
        sale_skus = lines.select("sale_id", col("product_sku").alias("sku")).dropna()
        baskets = materialize(
            sale_skus.groupBy("sale_id").agg(collect_set("sku").alias("skus"))
        )
        items = baskets.select("sale_id", explode("skus").alias("sku"))
        sku_counts = materialize(
            items.groupBy("sku").agg(F.count("*").alias("baskets"))
        )
        return cls(items, sku_counts, baskets.count(), tile_size)

    def frequent_items(self, min_baskets: int) -> DataFrame:
        return self.items.join(
            self.skus.filter(col("baskets") >= min_baskets), "sku", "left_semi"
        )


def compute_pair_lift(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for SKU pairs that occur in at least ``min_baskets`` baskets."""
    pair_count = col("pair_baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return (
        _find_frequent_pairs(baskets, min_baskets)
        .join(baskets.skus.toDF("sku_a", "baskets_a"), "sku_a")
        .join(baskets.skus.toDF("sku_b", "baskets_b"), "sku_b")
        .select("sku_a", "sku_b", pair_count, count_a, count_b)
        .withColumn("confidence", pair_count / count_a)
        .withColumn(
            "lift",
            pair_count * float(baskets.count) / (count_a.cast("double") * count_b),
        )
    )


def frequent_sets(
    baskets: Baskets,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` SKUs that meet ``min_baskets`` and ``min_support``.

    Itemsets are extended one SKU at a time, only if all their subsets are frequent (Apriori), and
    only within the baskets that contain them. SKUs are added in ascending frequency order, so a
    best seller, which co-occurs with almost every SKU, is never the one extended. (FP-growth has
    no itemset size limit: five identical large baskets would make it enumerate all their subsets.)
    """
    min_count = max(min_baskets, math.ceil(baskets.count * min_support))
    pairs = compute_pair_lift(baskets, min_count)
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    skus = when(a_is_rarer, array("sku_a", "sku_b")).otherwise(array("sku_b", "sku_a"))
    levels = [
        materialize(
            pairs.select(skus.alias("skus"), col("pair_baskets").alias("baskets"))
        )
    ]
    paired_skus = levels[0].select(explode("skus").alias("sku")).distinct()
    items = _deduplicate_baskets(
        baskets.items.join(enable_skew_join(paired_skus), "sku", "left_semi")
    )

    def match_baskets(itemsets: DataFrame, prefix_matches: DataFrame) -> DataFrame:
        """Find the baskets containing each itemset among those containing all but its last SKU."""
        return (
            prefix_matches.join(_split_last_sku(itemsets), "skus")
            .join(items, ["sale_id", "sku"], "left_semi")
            .select("sale_id", "copies", array_append("skus", col("sku")).alias("skus"))
        )

    prefix_matches = items.select("sale_id", "copies", array("sku").alias("skus"))
    for size in range(2, max_size):
        prefix_matches = materialize(match_baskets(levels[-1], prefix_matches))
        matches = match_baskets(
            materialize(_generate_candidate_itemsets(levels[-1], size)), prefix_matches
        )
        support_counts = matches.groupBy("skus").agg(F.sum("copies").alias("baskets"))
        levels.append(materialize(support_counts.filter(col("baskets") >= min_count)))

    return union_all(levels).select(
        sort_array("skus").alias("skus"),
        F.size("skus").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.count).alias("support"),
    )


def _deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Return the items of each distinct basket, with its occurrence count as ``copies``."""
    grouped = _build_tiles(items, "sale_id").groupBy("skus")
    deduplicated = grouped.agg(
        F.min("sale_id").alias("sale_id"), F.count("*").alias("copies")
    )
    return materialize(
        deduplicated.select("sale_id", "copies", explode("skus").alias("sku"))
    )


def _split_last_sku(itemsets: DataFrame) -> DataFrame:
    prefix = F.slice("skus", 1, F.size("skus") - 1)
    return itemsets.select(prefix.alias("skus"), element_at("skus", -1).alias("sku"))


def _generate_candidate_itemsets(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size + 1`` SKUs whose subsets of ``size`` SKUs are all frequent."""
    extensions = _split_last_sku(frequent_itemsets).toDF("overlap", "sku")
    candidates = frequent_itemsets.join(
        extensions, F.slice("skus", 2, size - 1) == col("overlap")
    )
    candidates = candidates.select(array_append("skus", col("sku")).alias("skus"))
    for index in range(1, size):
        subset = array_remove("skus", col("skus")[index])
        frequent_subsets = frequent_itemsets.select(col("skus").alias("subset"))
        candidates = candidates.join(
            frequent_subsets, subset == col("subset"), "left_semi"
        )
    return candidates


def _find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Count pairs outside each SKU's ``max_deferred`` largest baskets, then probe those baskets."""
    items = materialize(baskets.frequent_items(min_baskets))
    tile_size = baskets.tile_size
    max_deferred = min(min_baskets - 1, _MOST_PROBED_BASKETS)
    basket_sizes = items.groupBy("sale_id").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    large_basket_items = materialize(items.join(large_baskets, "sale_id"))
    size_rank = row_number().over(
        Window.partitionBy("sku").orderBy(desc("size"), "sale_id")
    )
    deferred_items = materialize(
        large_basket_items.withColumn("place", size_rank).filter(
            col("place") <= max_deferred
        )
    )

    tiled_items = (
        items.join(deferred_items, ["sale_id", "sku"], "left_anti")
        .join(large_baskets, "sale_id", "left")
        .withColumn("tiles", coalesce(ceil(col("size") / tile_size), lit(1)))
        .withColumn("tile", pmod(xxhash64("sku"), "tiles"))
    )
    tiles = _build_tiles(tiled_items, "sale_id", "tiles", "tile")
    distinct_tiles = materialize(
        tiles.filter(F.size("skus") > 1)
        .groupBy("skus")
        .agg(F.count("*").alias("copies"))
    )
    spark = items.sparkSession
    num_skus = F.size("skus").cast("long")
    num_partitions = estimate_partition_count(
        spark,
        (distinct_tiles.agg(F.sum(num_skus * (num_skus - 1))).first()[0] or 0) // 2,
    )
    partial_counts = _count_pairs(
        _generate_intra_tile_pairs(
            distinct_tiles.repartition(num_partitions, "skus")
        ).union(_generate_cross_tile_pairs(tiles))
    )
    candidate_plan = _prune_candidate_pairs(
        partial_counts, deferred_items, max_deferred, min_baskets
    )
    with shuffling_into(spark, num_partitions):
        candidates = materialize(candidate_plan)

    probe_items = large_basket_items.select("sale_id", "sku")
    deferred_pairs = (
        candidates.withColumn("sale_id", explode("skipped"))
        .join(probe_items.toDF("sale_id", "sku_a"), ["sale_id", "sku_a"], "left_semi")
        .join(probe_items.toDF("sale_id", "sku_b"), ["sale_id", "sku_b"], "left_semi")
        .select("sku_a", "sku_b", lit(1).alias("copies"))
    )
    counted_pairs = candidates.select(
        "sku_a", "sku_b", col("pair_baskets").alias("copies")
    )
    return _count_pairs(deferred_pairs.union(counted_pairs)).filter(
        col("pair_baskets") >= min_baskets
    )


def _prune_candidate_pairs(
    partial_counts: DataFrame,
    deferred_items: DataFrame,
    max_deferred: int,
    min_baskets: int,
) -> DataFrame:
    """Return pairs that can still reach ``min_baskets``, with the ``skipped`` baskets to probe.

    A count is final unless both SKUs occur in large baskets, so most chance co-occurrences are
    pruned.
    """
    skipped = materialize(
        deferred_items.groupBy("sku").agg(collect_list("sale_id").alias("skipped"))
    )
    max_uncounted = least(zeroifnull(array_size("skipped")), lit(max_deferred))
    return (
        partial_counts.join(skipped.toDF("sku_a", "skipped_a"), "sku_a", "left")
        .join(skipped.toDF("sku_b", "skipped_b"), "sku_b", "left")
        .select(
            *partial_counts.columns,
            array_union("skipped_a", "skipped_b").alias("skipped")
        )
        .filter(col("pair_baskets") + max_uncounted >= min_baskets)
    )


def _build_tiles(items: DataFrame, *group_cols: str) -> DataFrame:
    return items.groupBy(*group_cols).agg(sort_array(collect_list("sku")).alias("skus"))


def _generate_intra_tile_pairs(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select("*", posexplode("skus").alias("index", "sku_a"))
    remaining_skus = F.slice("skus", col("index") + 2, F.size("skus"))
    return exploded.select("sku_a", explode(remaining_skus).alias("sku_b"), "copies")


def _generate_cross_tile_pairs(tiles: DataFrame) -> DataFrame:
    preceding_tile_ids = explode(sequence(lit(0), col("tile") - 1)).alias("tile")
    replicated_tiles = tiles.filter(col("tile") > 0).select(
        "sale_id", preceding_tile_ids, col("skus").alias("other_skus")
    )
    sorted_pair = [
        least("one", "other").alias("sku_a"),
        greatest("one", "other").alias("sku_b"),
    ]
    return (
        tiles.filter(col("tiles") > 1)
        .join(replicated_tiles, ["sale_id", "tile"])
        .groupBy("skus", "other_skus")
        .agg(F.count("*").alias("copies"))
        .repartition(get_shuffle_partitions(tiles.sparkSession))
        .withColumn("one", explode("skus"))
        .withColumn("other", explode("other_skus"))
        .select(*sorted_pair, "copies")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("sku_a", "sku_b").agg(F.sum("copies").alias("pair_baskets"))
