"""Near-duplicate detection and removal using an exact Jaccard self-join on word shingles.

Identical texts are deduplicated before the join. ``segment_index`` finds the posting lists that are
guaranteed to contain all matches of each text, ``block_verification`` verifies the candidate pairs
in those lists, and the resulting links are grouped into connected components.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tillhouse.llm import segment_index
from tillhouse.llm.block_verification import BlockVerifier, assign_probe_tiles
from tillhouse.llm.columns import DIGEST_COLUMNS, digest, or_empty
from tillhouse.llm.shingles import Similarity
from tillhouse.operators.components import connected_components
from tillhouse.runtime import freeing_shuffles, register_package_by_value
from tillhouse.sources.scratch import materialize

BLOCK_SHINGLES = 2**17


class _Corpus(NamedTuple):
    """The ids of all rows, the sizes of the distinct texts, and the texts that may have matches."""

    members: DataFrame
    texts: DataFrame
    nodes: DataFrame


def find_similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's minimum id).

    The similarity threshold is inclusive. Texts that are null or have no words are never linked,
    even to exact duplicates. Duplicate rows each produce an output row, rows with the same id but
    different texts are evaluated separately, and null ids are ignored when choosing
    ``component_id``. Empty input returns no rows.
    """
    groups = _cluster_documents(docs, similarity, block_shingles)
    return groups.select("doc_id", col("size").alias("n_shingles"), "component_id")


def compute_link_counts(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the ``find_similarity_groups`` output plus ``n_links``, each row's direct link count.

    Identical texts and duplicate rows are counted, unless the text has no words. Pairs are never
    materialized, but each must be compared, so the cost is quadratic in the size of a
    near-duplicate cluster. The comparisons are split into tiles.
    """
    with freeing_shuffles(docs.sparkSession):
        corpus = _deduplicate_texts(docs, similarity)
        copy_counts = materialize(
            corpus.members.groupBy(*DIGEST_COLUMNS).agg(count("*").alias("copies"))
        )
        weights = corpus.nodes.select("node", *DIGEST_COLUMNS).join(
            copy_counts, list(DIGEST_COLUMNS)
        )
        edges = materialize(
            _find_edges_with_counts(corpus.nodes, weights, similarity, block_shingles)
        )
        near_match_counts = edges.join(weights, edges["b"] == weights["node"]).select(
            *DIGEST_COLUMNS, "n_links"
        )
        exact_match_counts = copy_counts.select(*DIGEST_COLUMNS, col("copies") - 1)
        by_text = near_match_counts.union(exact_match_counts).groupBy(*DIGEST_COLUMNS)
        totals = materialize(by_text.agg(F.sum("n_links").alias("total")))
        groups = materialize(
            _assign_component_ids(corpus, edges.select("a", "b").distinct())
        )
    groups_with_counts = groups.join(totals, list(DIGEST_COLUMNS))
    n_links = when(col("size") > 0, col("total")).otherwise(0).alias("n_links")
    return groups_with_counts.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", n_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the row with the minimum ``doc_id`` in each near-duplicate group, unchanged.

    Documents without words are all retained, but are deduplicated by id and text.
    """
    groups = _cluster_documents(docs, similarity, block_shingles)
    is_representative = col("leads_group") & col("doc_id").eqNullSafe(
        col("component_id")
    )
    representative_keys = groups.filter(is_representative).select(
        struct("doc_id", *DIGEST_COLUMNS).alias("key")
    )
    join_key = struct(
        "doc_id", *[column.alias(name) for name, column in _text_digest().items()]
    )
    distinct_docs = docs.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return distinct_docs.join(representative_keys, "key", "left_semi").select("row.*")


def _text_digest() -> dict[str, Column]:
    return digest(or_empty("text"))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        corpus = _deduplicate_texts(docs, similarity)
        return _assign_component_ids(
            corpus, _find_edges(corpus.nodes, similarity, block_shingles)
        )


def _deduplicate_texts(docs: DataFrame, similarity: Similarity) -> _Corpus:
    register_package_by_value()
    hashed_docs = docs.select("doc_id", "text").withColumns(_text_digest())
    binary_texts = hashed_docs.select(
        *DIGEST_COLUMNS, or_empty("text").cast("binary").alias("text")
    )
    members = materialize(hashed_docs.drop("text"))
    texts = materialize(segment_index.find_candidate_bands(binary_texts, similarity))
    nodes = materialize(
        binary_texts.dropDuplicates(list(DIGEST_COLUMNS))
        .join(texts.filter(size("bands") > 0), list(DIGEST_COLUMNS))
        .withColumn("node", monotonically_increasing_id())
    )
    return _Corpus(members, texts, nodes)


def _find_edges(
    nodes: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same components as the full similarity graph."""
    verifier = BlockVerifier(nodes, similarity, block_shingles)
    entries = materialize(segment_index.build_index_entries(nodes, similarity))
    blocks, core_edges = verifier.form_blocks(entries)
    return verifier.verify(_generate_candidates(entries, blocks, similarity)).union(
        core_edges
    )


def _find_edges_with_counts(
    nodes: DataFrame, weights: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Like ``_find_edges``, plus ``n_links``, which sums to the number of rows linked to ``b``."""
    verifier = BlockVerifier(nodes, similarity, block_shingles)
    entries = materialize(segment_index.build_index_entries(nodes, similarity))
    blocks = verifier.blocks_without_cores(entries)
    tiles = _generate_candidates(entries, blocks, similarity)
    return verifier.count(tiles.join(blocks, "node").join(weights, "node"))


def _generate_candidates(
    entries: DataFrame, blocks: DataFrame, similarity: Similarity
) -> DataFrame:
    entries = materialize(entries.drop("leader").join(blocks, "node"))
    return assign_probe_tiles(
        materialize(segment_index.allocate_probes(entries, similarity)), entries
    )


def _assign_component_ids(corpus: _Corpus, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).join(
        corpus.nodes.select("node", *DIGEST_COLUMNS), "node"
    )
    labeled_texts = _label_components(corpus.members, corpus.texts, components)
    component_id = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return corpus.members.join(labeled_texts, list(DIGEST_COLUMNS)).withColumn(
        "component_id", component_id
    )


def _label_components(
    members: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each distinct text's ``size``, ``component_id`` and group representative flag."""
    min_doc_ids = members.groupBy(*DIGEST_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
    text_components = materialize(
        texts.drop("bands")
        .join(min_doc_ids, list(DIGEST_COLUMNS))
        .join(components, list(DIGEST_COLUMNS), "left")
    )
    sort_key = struct(
        col("doc_id").isNull().alias("is_null"), "doc_id", *DIGEST_COLUMNS
    )
    linked_texts = text_components.filter(col("component").isNotNull())
    representatives = materialize(
        linked_texts.groupBy("component").agg(F.min(sort_key).alias("head"))
    )
    singletons = text_components.filter(col("component").isNull()).withColumn(
        "head", sort_key
    )
    labeled_texts = linked_texts.join(representatives, "component").unionByName(
        singletons
    )
    is_representative = (sort_key == col("head")).alias("leads_group")
    return labeled_texts.select(
        *DIGEST_COLUMNS,
        "size",
        col("head.doc_id").alias("component_id"),
        is_representative
    )
