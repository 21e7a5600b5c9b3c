import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_component_ids,
    prose,
    text,
    extract_words,
)
from tests.support import collect_rows
from tillhouse.llm.block_verification import BlockVerifier
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    compute_link_counts,
    find_similarity_groups,
)
from tillhouse.llm.shingles import Similarity


def brute_force_jaccard(texts, similarity):
    """Compare all pairs and return (index, shingle count, component id, link count) per text."""

    def extract_shingles(doc_text):
        words = [word.encode().lower() for word in extract_words(doc_text)]
        starts = range(max(len(words) - similarity.words + 1, 1) if words else 0)
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = [extract_shingles(doc_text) for doc_text in texts]
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    component_ids = reference_component_ids(range(len(texts)), links)
    n_links = Counter(node for link in links for node in link)
    return [
        (n, len(shingles), component_ids[n], n_links[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def make_texts_near_threshold():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "é", "É", "a b c", "A  b\nc"]
    for seed in range(250):
        words = prose(
            seed, rng.choice([5, 12, 25, 40, 45, 70, 85, 160, 330]) + rng.randrange(9)
        )
        truncated = " ".join(words[: round(len(words) * rng.uniform(0.7, 0.95))])
        mutated = replace_random_words(
            words, rng.randint(1, 1 + len(words) // 30), seed
        )
        texts += [" ".join(words), rng.choice([truncated, mutated])]
    texts += [replace_random_words(prose("family", 150), n % 6, n) for n in range(150)]
    texts += [
        " ".join(prose("chain", 500)[start : start + 100]) for start in range(0, 400, 7)
    ]
    texts += [f"{text('boilerplate', 90)} {text(-n, n)}" for n in range(1, 60)]
    texts += [text("long", 30_000), replace_random_words(prose("long", 30_000), 200, 1)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(Similarity(4, 85), 2**17), (Similarity(), 2000), (Similarity(2, 40), 20_000)],
    ids=str,
)
def test_groups_match_brute_force(spark, as_on_a_cluster, similarity, block_shingles):
    texts = make_texts_near_threshold()
    groups_df = find_similarity_groups(
        documents(spark, enumerate(texts)), similarity, block_shingles
    )
    assert collect_rows(groups_df) == [
        row[:3] for row in brute_force_jaccard(texts, similarity)
    ]


def test_link_counts_match_brute_force_across_blocks_and_duplicates(
    spark, as_on_a_cluster
):
    texts = make_texts_near_threshold()
    texts += texts[::7]
    link_counts_df = compute_link_counts(
        documents(spark, enumerate(texts)), block_shingles=2000
    )
    assert collect_rows(link_counts_df) == brute_force_jaccard(texts, Similarity())


def test_link_counts_include_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "A  b"), (2, None), (2, None)]
    )
    expected = [(1, 1, 1, 2), (1, 1, 1, 2), (2, 0, 2, 0), (2, 0, 2, 0), (None, 1, 1, 2)]
    assert collect_rows(compute_link_counts(docs)) == expected
    assert collect_rows(compute_link_counts(documents(spark, []))) == []


def test_jaccard_threshold_is_inclusive_at_every_size(spark):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}-{n}" for n in range(count))

    size_pairs = [(4 * k, 5 * k + extra) for k in range(1, 120) for extra in (0, 1)]
    texts = [
        make_numbered_text(pair_id, size)
        for pair_id, pair in enumerate(size_pairs)
        for size in pair
    ]
    groups_df = find_similarity_groups(
        documents(spark, enumerate(texts)), Similarity(1, 80)
    )
    expected = [(n, n - 1 if n % 4 == 1 else n) for n in range(len(texts))]
    assert collect_rows(groups_df, "doc_id", "component_id") == expected


def test_verification_scales_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    row_counts = []
    original_verify = BlockVerifier.verify

    def verify_spy(verifier, tiles):
        row_counts.append(tiles.count())
        return original_verify(verifier, tiles)

    monkeypatch.setattr(BlockVerifier, "verify", verify_spy)
    near_duplicates_df = documents(
        spark,
        [(n, replace_random_words(prose("family", 150), 1, n)) for n in range(3000)],
    )
    groups_df = find_similarity_groups(near_duplicates_df, block_shingles=4500)
    assert collect_rows(groups_df, "component_id") == [(0,)] * 3000
    assert sum(row_counts) < 3 * 3000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    words_a, words_b = prose(1, 200), prose(2, 200)
    expected_rows = [
        (3, replace_random_words(words_a, 1, 1)),
        (4, text(3, 50)),
        (4, replace_random_words(words_b, 1, 1)),
    ]
    expected_rows += [(None, text(4, 50)), (7, None), (8, ""), (9, "")]
    duplicate_rows = [
        (5, replace_random_words(words_a, 0, 0)),
        (None, replace_random_words(words_a, 1, 2)),
        (6, replace_random_words(words_b, 1, 1)),
    ]
    docs = documents(spark, duplicate_rows + expected_rows * 2)
    assert collect_rows(drop_near_duplicates(docs)) == collect_rows(
        documents(spark, expected_rows)
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        Similarity(percent=0)
