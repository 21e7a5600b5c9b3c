"""Product recommendations based on association rules.

A candidate product B is scored by summing the confidence of the rules A -> B over the products A
that the customer has purchased. Popularity breaks ties and pads short lists. Unlike latent factor
scoring, this never cross joins customers with the full catalog.

To reduce shuffle size, this module identifies products by integers: purchases by their ``item``
ID, and candidates by their popularity rank (``place``), which also serves as the tie-breaker.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from tillhouse.analytics.baskets import Baskets, compute_pair_lift
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.ordered import running_sum
from tillhouse.operators.rows import union_all
from tillhouse.runtime import estimate_partition_count
from tillhouse.sources.scratch import materialize

# Added to a SKU's basket count so that a few chance co-occurrences do not yield high confidence.
_RULE_SHRINKAGE = 10
# Confidences are scaled to integers so that their sum is independent of row order.
_SCORE_SCALE = 1_000_000


def recommend(
    sales_lines: DataFrame,
    products: DataFrame,
    cutoff: datetime,
    top_n: int = 10,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Return each customer's ``top_n`` catalog products not purchased before ``cutoff``."""
    catalog = _assign_item_ids(products)
    purchases = _get_known_purchases(
        sales_lines.filter(col("datetime") < timestamp_literal(cutoff)), catalog
    )
    item_sets = materialize(
        purchases.groupBy("customer_id").agg(collect_set("item").alias("items"))
    )
    customer_items = item_sets.select("customer_id", explode("items").alias("item"))
    buyer_counts = materialize(
        customer_items.groupBy("item").count().join(catalog, "item")
    )
    ranked = running_sum(
        buyer_counts, [desc("count"), "product_sku"], {"place": lit(1)}
    )
    popularity = materialize(ranked.withColumn("place", col("place").cast("int")))

    baskets = Baskets.of(purchases.withColumnRenamed("item", "product_sku"))
    candidates = _score_candidates(
        customer_items,
        _build_association_rules(baskets, popularity, min_confidence),
        popularity,
    )
    return (
        _select_top_candidates(candidates, top_n)
        .join(popularity, "place")
        .select("customer_id", "rank", "product_sku")
    )


def _assign_item_ids(products: DataFrame) -> DataFrame:
    """Assign each SKU a unique ``item`` ID: its hash, plus an offset to resolve collisions."""
    sku_hash = F.hash("product_sku")
    collision_index = (
        row_number().over(Window.partitionBy(sku_hash).orderBy("product_sku")) - 1
    )
    skus = products.select("product_sku").distinct()
    return materialize(skus.withColumn("item", sku_hash + collision_index * 2**32))


def _get_known_purchases(sales_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return lines with a customer ID and a catalog product, mapping each SKU to its ``item`` ID.

    Only the exceptions (unknown SKUs and hash collisions) are looked up, which avoids shuffling
    the lines for a join with a large catalog.
    """
    projected = sales_lines.select("sale_id", "customer_id", "product_sku")
    lines = materialize(projected.dropna(subset=["customer_id", "product_sku"]))
    sku_hash = F.hash("product_sku")
    item_ids = (
        lines.select("product_sku").distinct().join(catalog, "product_sku", "left")
    )
    exceptions = materialize(item_ids.filter(~col("item").eqNullSafe(sku_hash)))
    return (
        lines.join(exceptions.withColumn("excepted", lit(True)), "product_sku", "left")
        .withColumn("item", when(col("excepted"), col("item")).otherwise(sku_hash))
        .select("sale_id", "customer_id", "item")
        .dropna(subset="item")
    )


def _build_association_rules(
    baskets: Baskets, popularity: DataFrame, min_confidence: float
) -> DataFrame:
    """Build rules with antecedent ``item``, consequent ``place`` and confidence ``points``."""
    directed_pairs = stack(
        lit(2), "sku_a", "sku_b", "baskets_a", "sku_b", "sku_a", "baskets_b"
    )
    confidence = col("pair_baskets") / (col("baskets") + _RULE_SHRINKAGE)
    return (
        compute_pair_lift(baskets)
        .select("pair_baskets", directed_pairs.alias("item", "partner", "baskets"))
        .filter(confidence >= min_confidence)
        .join(popularity.select(col("item").alias("partner"), "place"), "partner")
        .select(
            "item", "place", ceil(confidence * _SCORE_SCALE).cast("int").alias("points")
        )
    )


def _score_candidates(
    customer_items: DataFrame, rules: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Sum rule ``points`` per customer and candidate, flagging purchased products as ``owned``.

    Each product's rules are packed into one map and exploded after repartitioning by customer, so
    candidates are never shuffled. Even a high-volume customer contributes each product only once.
    """
    rule_map = map_from_entries(collect_list(struct("place", "points"))).alias("leads")
    # Map each product to itself with null points to mark it as already purchased.
    by_item = union_all([rules, popularity.select("item", "place", "count")]).groupBy(
        "item"
    )
    item_rules = materialize(by_item.agg(rule_map, F.max("count").alias("buyers")))
    num_rows = item_rules.agg(F.sum(col("buyers") * size("leads"))).first()[0] or 0
    return (
        customer_items.join(item_rules, "item")
        .repartition(
            estimate_partition_count(customer_items.sparkSession, num_rows),
            "customer_id",
        )
        .select("customer_id", explode("leads").alias("place", "points"))
        .groupBy("customer_id", "place")
        .agg(
            F.sum("points").alias("points"),
            bool_or(col("points").isNull()).alias("owned"),
        )
    )


def _select_top_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    """Select each customer's highest-scoring candidates, padding with popular products.

    Purchased products are excluded, so a customer with ``n`` of them needs the ``n + top_n`` most
    popular products as a fallback.
    """
    owned = col("owned")
    ranked = sort_array(collect_list(when(~owned, struct(-col("points"), "place"))))
    candidate_lists = candidates.groupBy("customer_id").agg(
        F.slice(ranked, 1, top_n)["place"].alias("suggested"),
        collect_list(when(owned, col("place"))).alias("owned"),
    )
    popular = array_except(sequence(lit(1), size(owned) + top_n), owned)
    selected = F.slice(array_union("suggested", popular), 1, top_n)
    exploded = candidate_lists.select(
        "customer_id", posexplode(selected).alias("rank", "place")
    )
    return exploded.withColumn("rank", col("rank") + 1)
