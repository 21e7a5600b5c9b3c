import math

import numpy as np
import pytest

from tests.llm.corpus import reference_component_ids, with_conflicting_columns
from tests.support import create_df, collect_rows
from tillhouse.llm.embeddings import PivotIndex, find_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """Generate a unit vector with exactly the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_similarity_search(spark, vectors, index):
    vectors_df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    actual = np.array(
        collect_rows(find_near_duplicate_vectors(vectors_df, index=index))
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return actual, adjacency


@pytest.mark.parametrize(
    "index", [PivotIndex(), PivotIndex(posted_under=6, pivots_per_list=2)]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, index):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1500], 0.9501, rng),
            make_vectors_at_cosine(base[1500:], 0.9499, rng),
        ]
    )
    actual, adjacency = run_similarity_search(
        spark, vectors * rng.uniform(0.1, 9, (len(vectors), 1)), index
    )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.95 * adjacency.sum()


def test_counts_links_in_skewed_cluster_across_chunks(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1000, 32)))
    cluster = make_vectors_at_cosine(np.repeat(base[:1], 400, axis=0), 0.985, rng)
    vectors = np.vstack([base, cluster, cluster[:100]])
    actual, adjacency = run_similarity_search(spark, vectors, PivotIndex(chunk_rows=64))
    component_ids = reference_component_ids(
        range(len(actual)), np.argwhere(adjacency).tolist()
    )
    assert actual[:, 2].tolist() == [component_ids[n] for n in range(len(actual))]
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all() and actual[
        :, 1
    ].sum() >= 0.99 * adjacency.sum()
    assert actual[:, 3].sum() == 1000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e200, 4e200]),
    ]
    rows += [
        (21, [3e-200, 4e-200]),
        (22, [3.0, 4.0, 0.0]),
        (23, [-3.0, -4.0]),
        (24, [1.0]),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 22, 23, 24]]
    duplicates = [(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False)]
    actual = collect_rows(
        find_near_duplicate_vectors(create_df(spark, VECTOR_SCHEMA, rows))
    )
    assert actual == [*sorted(singletons + duplicates), (None, 3, 20, False)]


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = create_df(
        spark, VECTOR_SCHEMA, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    )
    assert collect_rows(find_near_duplicate_vectors(vectors_df, 0.5)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
