"""Block-wise verification of Jaccard join candidates, without materializing candidate pairs.

Texts that share posting lists are partitioned into blocks of bounded size. Each task processes one
*tile*, the texts of two blocks connected by probes. It compares their exact shingle sets and emits
only the edges needed to span each connected component.

A *family* of near-duplicates that spans many blocks would still need a tile per pair of blocks. To
avoid this, each block is first compared with the family's first block. Texts connected in that pass
form a *core*, and pairs within a core are not compared again. Edge counting does not use cores.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.llm.segment_index import POSTING_LIST_KEYS
from tillhouse.llm.shingles import Similarity
from tillhouse.operators.components import connected_components, label_local_components
from tillhouse.operators.rows import enable_skew_join
from tillhouse.runtime import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_NO_CORE = -1
_TEXTS_PER_BLOCK = 512
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class BlockVerifier:
    """Compares ``nodes`` (``node``, ``size``, ``text``) in blocks of about ``block_shingles``."""

    nodes: DataFrame
    similarity: Similarity
    block_shingles: int

    def form_blocks(self, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each node's ``size``, ``core`` and ``block``, and the edges spanning each core."""
        members = self._families(postings)
        multi_block = self._deal(members, "family").filter(col("parts") > 1)
        other_parts = sequence(lit(1), col("parts") - 1)
        tile_parts = when(col("part") == 0, other_parts).otherwise(array("part"))
        tiles = multi_block.withColumn("part", explode(tile_parts))
        edges = materialize(
            self.verify(tiles.withColumn("tile", xxhash64("family", "part")))
        )

        components = connected_components(edges).join(members, "node")
        is_large = F.sum("load") > self.block_shingles
        large = materialize(
            components.groupBy("component").agg(is_large.alias("large")).filter("large")
        )
        cores = components.join(large, "component").select(
            "node", col("component").alias("core")
        )
        group_key = xxhash64(col("core").isNull(), coalesce("core", "family"))
        grouped = materialize(
            members.join(cores, "node", "left").withColumn("group", group_key)
        )
        blocks = self._deal(grouped, "group").withColumn(
            "block", xxhash64("group", "part")
        )
        return (
            blocks.select("node", "size", "core", "block").fillna({"core": _NO_CORE}),
            edges,
        )

    def blocks_without_cores(self, postings: DataFrame) -> DataFrame:
        """Assign blocks without cores, so that every edge appears in the tile of its two blocks."""
        partitioned = self._deal(self._families(postings), "family")
        block = xxhash64("family", "part").alias("block")
        return partitioned.select("node", "size", lit(_NO_CORE).alias("core"), block)

    def verify(self, tiles: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that span the connected components within each ``tile``."""
        return self._per_tile(
            tiles.select("tile", "node"), _build_spanning_edges, "a long, b long"
        )

    def count(self, tiles: DataFrame) -> DataFrame:
        """Like ``verify``, adding ``n_links``: the total ``copies`` of ``b``'s tile neighbors."""
        members = tiles.select("tile", "node", "block", "copies")
        return self._per_tile(
            members, _count_tile_links, "a long, b long, n_links long"
        )

    def _families(self, postings: DataFrame) -> DataFrame:
        families = postings.groupBy("node").agg(
            coalesce(F.min("leader"), "node").alias("family")
        )
        load = greatest("size", lit(self.block_shingles / _TEXTS_PER_BLOCK)).alias(
            "load"
        )
        return materialize(
            families.join(self.nodes.select("node", "size", load), "node")
        )

    def _deal(self, members: DataFrame, group_col: str) -> DataFrame:
        """Hash-partition each group, adding its number of ``parts`` and each node's ``part``."""
        num_parts = least(
            F.count("*"), ceil(F.sum("load") / self.block_shingles)
        ).alias("parts")
        counted = members.join(
            materialize(members.groupBy(group_col).agg(num_parts)), group_col
        )
        return counted.withColumn("part", pmod(xxhash64("node"), "parts"))

    def _per_tile(
        self,
        tiles: DataFrame,
        tile_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self.similarity
        return (
            tiles.join(self.nodes.select("node", "text"), "node")
            .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: tile_fn(tile, _build_adjacency_matrix(tile, similarity)),
                schema,
            )
        )


def assign_probe_tiles(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Assign tiles so each probing ``node`` is compared with its candidates in ``postings``."""

    def group_by_block(df: DataFrame, side: str) -> DataFrame:
        grouped = df.groupBy(*POSTING_LIST_KEYS, "core", "block").agg(
            collect_list("node")
        )
        return grouped.toDF(
            *POSTING_LIST_KEYS, f"{side}_core", f"{side}_block", f"{side}_nodes"
        )

    # Matching is symmetric, so a node without probes has no matches.
    candidates = postings.join(probes, ["node", "band"], "left_semi")
    probed = candidates.join(
        enable_skew_join(probes.select(POSTING_LIST_KEYS).distinct()),
        POSTING_LIST_KEYS,
        "left_semi",
    )
    found = materialize(group_by_block(probed, "found"))
    core = col("found_core")
    tile_nodes = flatten(collect_set(array_union("probing_nodes", "found_nodes")))
    return materialize(
        group_by_block(probes, "probing")
        .join(found.select(*POSTING_LIST_KEYS, core).distinct(), POSTING_LIST_KEYS)
        .filter((core == _NO_CORE) | (core != col("probing_core")))
        .join(found, [*POSTING_LIST_KEYS, "found_core"])
        .groupBy(sort_array(array("probing_block", "found_block")).alias("blocks"))
        .agg(array_distinct(tile_nodes).alias("nodes"))
        .filter(size("nodes") > 1)
        .select(xxhash64("blocks").alias("tile"), explode("nodes").alias("node"))
    )


def _build_spanning_edges(tile: pa.Table, linked: np.ndarray) -> pa.Table:
    nodes = tile["node"].to_numpy()
    roots = _find_component_roots(nodes, linked)
    return pa.table({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _count_tile_links(tile: pa.Table, linked: np.ndarray) -> pa.Table:
    nodes, blocks, copies = (
        tile[name].to_numpy() for name in ("node", "block", "copies")
    )
    # Count intra-block edges only in the tile that pairs the block with itself.
    sides = nodes if (blocks == blocks[0]).all() else blocks
    linked = linked & (sides[:, None] != sides)
    counts = pa.table(
        {
            "a": _find_component_roots(nodes, linked),
            "b": nodes,
            "n_links": linked @ copies,
        }
    )
    return counts.filter(linked.any(axis=1))


def _find_component_roots(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    return nodes[label_local_components(len(nodes), *np.nonzero(np.triu(linked, 1)))]


def _build_adjacency_matrix(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a boolean matrix of text pairs whose exact Jaccard similarity meets the threshold."""
    ids: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        np.array(
            [ids.setdefault(s, len(ids)) for s in similarity.shingles(text.as_py())]
        )
        for text in tile["text"]
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    row = np.repeat(np.arange(len(shingle_sets)), sizes)
    column = np.concatenate(shingle_sets)
    is_shared = np.bincount(column) > 1
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        in_chunk = (column >= start) & (column < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(shingle_sets), column[in_chunk].max() - start + 1), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        overlap += incidence @ incidence.T
    return 100 * overlap >= similarity.percent * (sizes[:, None] + sizes - overlap)
