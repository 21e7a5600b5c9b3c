import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, text, extract_words
from tests.support import create_df, collect_rows
from tillhouse.llm import mixing

MIX_CONFIG = mixing.MixConfig(
    share=1.5, block_words=50, min_blocks=1, blocks_per_shard=64
)
COUNTS = {"B": 10, "a": 150, "b": 60, "tiny": 1, "é": 80, None: 40}
WEIGHTS = dict(zip(["B", "a", "b", "blank", "tiny", "é", None], [5, 2, 1, 5, 2, 1, 5]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = [source for source, count in COUNTS.items() for _ in range(count)]
    regular_rows = [
        (n, text(n, rng.randint(1, 200)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, "no id", "en", "a"),
        (900, None, None, "blank"),
        (901, "", "en", "a"),
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (902, text(0, 20_000), "en", "b"),
        regular_rows[20],
        regular_rows[20],
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = documents(spark, rows)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, [5, 2, 1]), MIX_CONFIG
    )


def count_words_by_source(rows):
    word_counts = Counter()
    for _, doc_text, _, source in rows:
        word_counts[source] += len(extract_words(doc_text))
    return word_counts


def reference_targets(word_counts):
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(word_counts.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: WEIGHTS[source]
            for source in word_counts
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: 2 * word_counts[s]
            for s, target in targets.items()
            if target > 2 * word_counts[s]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def test_sampled_word_counts_approximate_capped_targets(mix, rows):
    source_totals_df = mix.documents.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    word_counts = count_words_by_source(rows)
    assert mix.documents.count() == len(rows) and source_totals_df.count() == len(
        word_counts
    )
    for source, size, target, sampled_words in collect_rows(source_totals_df):
        assert (size, target) == (
            word_counts[source],
            pytest.approx(reference_targets(word_counts)[source]),
        )
        assert abs(sampled_words - target) <= 2 * mix.block_words
    assert mix.documents.filter("taken > 2 * size").isEmpty()


def test_quotas_match_sequential_sainte_lague_allocation(mix, rows):
    word_counts = count_words_by_source(rows)
    block_counts = {
        source: -(-word_counts[source] // 50)
        for source in WEIGHTS
        if word_counts[source]
    }
    target_blocks = {
        s: reference_targets(word_counts)[s] * count / word_counts[s]
        for s, count in block_counts.items()
    }
    allocated_blocks = Counter()
    expected_quotas = Counter()
    for position in range(round(sum(target_blocks.values()))):
        eligible_sources = [
            source
            for source in target_blocks
            if allocated_blocks[source] < 2 * block_counts[source]
        ]
        next_source = max(
            eligible_sources,
            key=lambda source: target_blocks[source]
            / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected_quotas[position // 64, next_source] += 1
    actual_quotas = collect_rows(mix.quotas, "shard", "source", "quota")
    assert {
        (shard, source): quota for shard, source, quota in actual_quotas
    } == expected_quotas


def test_spans_fill_fixed_size_blocks_except_at_end_of_source(mix, rows):
    block_sizes = collect_rows(
        mix.spans.groupBy("source", "turn").agg(F.sum("n_words"))
    )
    assert len(block_sizes) == mix.quotas.agg(F.sum("quota")).first()[0]
    word_counts = count_words_by_source(rows)
    assert all(
        n_words in (50, word_counts[source] % 50) for source, _, n_words in block_sizes
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, rows, as_on_a_cluster
):
    docs = documents(spark, reversed(rows)).repartition(5)
    weights_df = create_df(spark, "source string, weight int", WEIGHTS.items())
    assert collect_rows(
        mixing.plan_mix(docs, weights_df, MIX_CONFIG).documents
    ) == collect_rows(mix.documents)
    reseeded_mix = mixing.plan_mix(docs, weights_df, replace(MIX_CONFIG, seed=1))
    assert collect_rows(reseeded_mix.spans) != collect_rows(mix.spans)


def test_resampling_repeats_whole_documents(spark, mix, rows):
    docs = documents(spark, rows)
    resampled_rows = collect_rows(mixing.resample_documents(docs, mix))
    assert set(resampled_rows) < set(collect_rows(docs))
    assert Counter(row[0] for row in resampled_rows if row[3] == "B") == dict.fromkeys(
        range(10), 2
    )
    sampled_words = count_words_by_source(row[:4] for row in resampled_rows)
    targets = reference_targets(count_words_by_source(rows))
    assert all(
        abs(sampled_words[source] - targets[source]) < 500
        for source in ("a", "é", None)
    )


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(spark, [(1, "a b", "en", "listed"), (2, "c d e f", "en", "other")])
    weights_df = create_df(
        spark, "source string, weight double", [("listed", 0.1), ("absent", 9.0)]
    )
    plan_df = mixing.plan_mix(docs, weights_df).documents
    assert collect_rows(plan_df, "doc_id", "target", "taken") == [
        (1, 4.0, 4),
        (2, 0.0, 0),
    ]
