"""Near-duplicate vector detection using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance, and the vector is indexed in the
posting lists of the first few. Two vectors in the same list are a candidate pair if their
signatures share enough pivots, and are linked if their double-precision cosine similarity meets the
threshold. There are no false positives, but a few false negatives are possible.

The full set of links is never materialized. Each pair is counted only in its lowest shared posting
list, so counts can be summed. Long lists are split into chunks. Each task compares one pair of
chunks (a tile) and emits only the edges needed to preserve connectivity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.llm.columns import DIGEST_COLUMNS, digest
from tillhouse.llm.frames import bounded_sample
from tillhouse.operators.components import connected_components, label_local_components
from tillhouse.runtime import freeing_shuffles, register_package_by_value
from tillhouse.sources.scratch import materialize

_SIGNATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are a sample of ``8 * sqrt(n)`` vectors, capped at ``max_pivots``. For billions of
    vectors, increase ``pivots_per_list`` together with ``posted_under``: each combination of
    ``pivots_per_list`` nearest pivots gets its own posting list, giving many more, shorter lists.
    """

    described_by: int = 16
    posted_under: int = 5
    pivots_per_list: int = 1
    min_shared: int = 4
    max_pivots: int = 16_384
    chunk_rows: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    ``n_links`` is the number of other directly linked rows, ``component_id`` is the minimum id in
    the connected component, and ``kept`` flags the row with that id. The threshold is inclusive.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. A null id is
    ignored when choosing ``component_id`` and is kept only if its component has no non-null id.
    Empty input returns no rows.
    """
    register_package_by_value()
    valid_embedding = when(_is_valid_vector(col("embedding")), col("embedding"))
    rows = vectors.select("vec_id", valid_embedding.alias("embedding"))
    rows = rows.withColumns(digest(col("embedding")))
    with freeing_shuffles(vectors.sparkSession):
        nodes = materialize(
            rows.filter(col("embedding").isNotNull())
            .groupBy(*DIGEST_COLUMNS, "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        summary = materialize(
            _summarize_matches(
                nodes, materialize(_search_neighbors(nodes, threshold, index))
            )
        )
    ids = rows.select("vec_id", *DIGEST_COLUMNS)
    component_id = coalesce("component_id", "vec_id")
    return ids.join(summary, list(DIGEST_COLUMNS), "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _choose_pivots(nodes: DataFrame, threshold: float, index: PivotIndex) -> np.ndarray:
    """Sample unit vectors as pivots, pruned to be at least twice the threshold angle apart.

    Many pivots in one near-duplicate cluster would spread its members across posting lists.
    """
    sample_size = min(index.max_pivots, math.ceil(8 * math.sqrt(nodes.count())))
    sample = (
        bounded_sample(nodes, sample_size, DIGEST_COLUMNS[0], index.seed)
        .select("embedding")
        .toArrow()
    )
    if not sample.num_rows:
        return np.ones((1, 1), np.float32)
    pivots = _to_normalized_matrix(sample["embedding"].combine_chunks()).astype(
        np.float32
    )
    keep_masks = []
    for start in range(0, len(pivots), _SIGNATURE_BATCH_SIZE):
        is_close = (
            pivots[start : start + _SIGNATURE_BATCH_SIZE] @ pivots.T
            > 2 * threshold**2 - 1
        )
        keep_masks.append(~np.tril(is_close, start - 1).any(axis=1))
    return pivots[np.concatenate(keep_masks)]


def _search_neighbors(
    nodes: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return ``n_links`` and the local component label (``first``) per tile and linked ``node``."""
    pivots = _choose_pivots(nodes, threshold, index)
    count_fields = ("described_by", "posted_under", "pivots_per_list", "min_shared")
    index = replace(
        index, **{name: min(getattr(index, name), len(pivots)) for name in count_fields}
    )

    @arrow_udf("array<int>")
    def nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            starts = range(0, len(batch), _SIGNATURE_BATCH_SIZE)
            parts = (batch[start : start + _SIGNATURE_BATCH_SIZE] for start in starts)
            yield pa.concat_arrays(
                [
                    _compute_pivot_signatures(part, pivots, index.described_by)
                    for part in parts
                ]
            )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold, index)

    indexed_pivots = [col("nearest")[rank] for rank in range(index.posted_under)]
    list_ids = [
        xxhash64(size("embedding"), sort_array(array(*pivot_subset)))
        for pivot_subset in combinations(indexed_pivots, index.pivots_per_list)
    ]
    signatures = nodes.select(
        "node", "copies", "embedding", nearest_pivots("embedding")
    )
    signatures = materialize(signatures.toDF("node", "copies", "embedding", "nearest"))
    postings = signatures.withColumn("lists", array(*list_ids)).withColumn(
        "list", explode("lists")
    )

    chunk_counts = postings.groupBy("list").agg(
        ceil(count("*") / index.chunk_rows).alias("chunks")
    )
    n_chunks = coalesce("chunks", lit(1))
    return (
        postings.join(
            materialize(chunk_counts.filter(col("chunks") > 1)), "list", "left"
        )
        .withColumn("chunk", pmod(xxhash64("node"), n_chunks))
        .withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("chunks", "other")
        .groupBy("list", "low", "high")
        .applyInArrow(find_links, "node long, n_links long, first long")
    )


def _summarize_matches(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct vector."""
    edges = matches.select(col("first").alias("a"), col("node").alias("b")).distinct()
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = materialize(
        nodes.drop("embedding")
        .join(link_counts, "node", "left")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = materialize(
        labeled_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return labeled_nodes.join(component_ids, "component").select(
        *DIGEST_COLUMNS, n_links.alias("n_links"), "component_id"
    )


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows, zero-padding shorter vectors."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_pivot_signatures(
    vectors: pa.ListArray, pivots: np.ndarray, signature_length: int
) -> pa.Array:
    matrix = _to_normalized_matrix(vectors).astype(np.float32)
    n_dims = min(matrix.shape[1], pivots.shape[1])
    distance = -(matrix[:, :n_dims] @ pivots[:, :n_dims].T)
    nearest = np.argpartition(distance, signature_length - 1, axis=1)[
        :, :signature_length
    ]
    order = np.argsort(np.take_along_axis(distance, nearest, axis=1), axis=1)
    pivot_ids = np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(pivot_ids) + 1, signature_length, np.int32), pivot_ids
    )


def _find_tile_links(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    def column_to_matrix(name: str) -> np.ndarray:
        return tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)

    node_ids, copies, chunk_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    list_id, low_chunk, high_chunk = (
        tile[name][0].as_py() for name in ("list", "low", "high")
    )
    left = np.flatnonzero(chunk_ids == low_chunk)
    right = np.flatnonzero(chunk_ids == high_chunk)
    signatures = column_to_matrix("nearest")
    list_ids = column_to_matrix("lists")

    is_candidate = (
        _count_shared_values(signatures[left], signatures[right]) >= index.min_shared
    )
    if low_chunk == high_chunk:
        is_candidate = np.triu(is_candidate, 1)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    is_candidate = is_candidate[left_mask][:, right_mask]
    is_candidate &= (
        _count_shared_values(list_ids[left], list_ids[right], below=list_id) == 0
    )

    unit_vectors = _to_normalized_matrix(tile["embedding"].combine_chunks())
    a, b = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    a, b = left[a], right[b]
    n_links = np.bincount(a, copies[b], len(tile)) + np.bincount(
        b, copies[a], len(tile)
    )
    component_labels = node_ids[label_local_components(len(tile), a, b)]
    matches = pa.table(
        {
            "node": node_ids,
            "n_links": n_links.astype(np.int64),
            "first": component_labels,
        }
    )
    return matches.filter(n_links > 0)


def _count_shared_values(
    left: np.ndarray, right: np.ndarray, below: int | None = None
) -> np.ndarray:
    """Count the values shared by each left/right row pair, optionally only those under ``below``."""
    common = np.intersect1d(left, right)
    common = common if below is None else common[common < below]

    def build_indicator_matrix(rows: np.ndarray) -> np.ndarray:
        indicator = np.zeros((len(rows), len(common)), np.float32)
        row_idx, col_idx = np.nonzero(np.isin(rows, common))
        indicator[row_idx, np.searchsorted(common, rows[row_idx, col_idx])] = 1
        return indicator

    return build_indicator_matrix(left) @ build_indicator_matrix(right).T
