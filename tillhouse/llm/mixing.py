"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order and split into blocks with a fixed word
count. Slots in the mix are allocated to the highest quotients
``target / (2 * allocated blocks + 1)``, and consecutive slots form a shard. Every shard therefore
has integer quotas close to the weights, and rounding errors do not accumulate. Each source fills
its quotas sequentially from a seeded start block, wrapping around, so no block is repeated until
all have been used and few documents are partially sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tillhouse.llm.columns import WORD_PATTERN, count_matches
from tillhouse.llm.frames import lookup
from tillhouse.operators.ordered import running_sum
from tillhouse.runtime import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_DOCUMENT_KEY_COLUMNS = ("doc_id", "source", "text_hash")
_DRAWS_PER_ROW = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the mix size, as a ``share`` of the corpus, and its block and shard sizes.

    If the mix is too small for ``min_blocks`` blocks of ``block_words`` words, the block size is
    reduced to keep quotas fine-grained.
    """

    share: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    min_blocks: int = 50_000
    blocks_per_shard: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``quotas`` holds the block count per ``shard`` and ``source``. ``spans`` maps each source's draw
    (``turn``) in a shard to document word ranges (offset ``first_word``, length ``n_words``).
    ``documents`` holds every input row's ``size``, ``source_size``, ``target`` and sampled word
    count (``taken``).
    """

    block_words: int
    quotas: DataFrame
    spans: DataFrame
    documents: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = running_sum(sources, [asc_nulls_last("source")], {"rank": lit(1)})
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(cycle)].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` using ``weights``, which has one ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others
    by weight. Null is treated as a regular source. Sources without a weight and null or empty texts
    are never sampled. Duplicate rows count as separate documents, quotient ties are broken by
    source in code point order, and empty input returns empty tables. The plan is deterministic for
    a given set of rows and config.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            xxhash64("text").alias("text_hash"),
            count_matches("text", WORD_PATTERN).alias("size"),
        )
    )
    sources, block_words = _compute_source_targets(doc_sizes, weights, config)
    quotas = materialize(_compute_shard_quotas(sources, config))

    sort_keys = [
        xxhash64(lit(config.seed), *_DOCUMENT_KEY_COLUMNS),
        "doc_id",
        "text_hash",
    ]
    doc_offsets = running_sum(
        doc_sizes, sort_keys, {"end": col("size"), "place": lit(1)}, ["source"]
    )
    doc_offsets = materialize(doc_offsets)
    spans = _compute_spans(
        doc_offsets, _sample_blocks(quotas, sources, config.seed), block_words
    )

    sampled_word_counts = spans.groupBy("source", "place").agg(
        F.sum("n_words").alias("taken")
    )
    documents = lookup(
        lookup(doc_offsets, sampled_word_counts, ["source", "place"]),
        sources,
        ["source"],
    ).select(
        *_DOCUMENT_KEY_COLUMNS,
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
    )
    return MixPlan(block_words, quotas, spans.drop("place"), documents)


def resample_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan samples it.

    Texts are never split. The copy count is rounded to the nearest integer for the few documents
    on a source's quota boundary, and for rows with the same id, source and text.
    """
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
    copy_counts = (
        plan.documents.filter(col("size") > 0)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(copies)
    )
    keyed_docs = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    docs_with_counts = lookup(
        keyed_docs, materialize(copy_counts), _DOCUMENT_KEY_COLUMNS, "inner"
    )
    return docs_with_counts.select(inline(array_repeat("row", col("copies"))))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return per-source targets in words (``target``) and blocks (``votes``), and the block size."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = lookup(
        source_sizes, weights.select("source", col("weight").cast("double")), ["source"]
    )
    sources = materialize(
        weighted_sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    word_budget = config.share * (total_size or 0)

    # Water-filling: as sources are capped in order of exhaustion, the words per unit of weight left
    # for the others first rise and then fall. The maximum is the rate that fits the budget.
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    running_totals = running_sum(
        sources.filter(weight > 0),
        [cap / weight, "source"],
        {"caps": cap, "weights": weight},
    )
    remaining_words = word_budget - (col("caps") - cap)
    remaining_weight = lit(total_weight) - (col("weights") - weight)
    words_per_weight = (
        running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )

    block_words = max(1, min(config.block_words, int(word_budget // config.min_blocks)))
    target_words = least(cap.cast("double"), words_per_weight * weight)
    n_blocks = _integer_divide(col("source_size") + (block_words - 1), block_words)
    target_blocks = try_divide(target_words * n_blocks, "source_size")
    source_targets = sources.withColumns(
        {"target": target_words, "n_blocks": n_blocks, "votes": target_blocks}
    )
    return source_targets, block_words


def _compute_shard_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the block ``quota`` and first draw index (``first_turn``) per shard and source."""
    n_slots = round(sources.agg(F.sum("votes")).first()[0] or 0)
    last_draw = col("n_blocks") * config.max_epochs - 1
    # Explode in two steps so that a very large source's draws are generated across many tasks.
    batch_starts = sequence(lit(0), last_draw, lit(_DRAWS_PER_ROW))
    draws = sequence("run", least(col("run") + (_DRAWS_PER_ROW - 1), last_draw))
    quotients = (
        sources.filter(col("votes") > 0)
        .withColumn("run", explode(batch_starts))
        .repartition(get_shuffle_partitions(sources.sparkSession), "source", "run")
        .select("source", "votes", explode(draws).alias("turn"))
        .select(
            "source", "turn", (col("votes") / (2 * col("turn") + 1)).alias("quotient")
        )
    )
    ranked = running_sum(
        quotients, [desc("quotient"), asc_nulls_last("source")], {"n": lit(1)}
    )
    shard = _integer_divide(col("n") - 1, config.blocks_per_shard).alias("shard")
    return (
        ranked.filter(col("n") <= n_slots)
        .groupBy(shard, "source")
        .agg(count("*").alias("quota"), F.min("turn").alias("first_turn"))
    )


def _sample_blocks(quotas: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    draws = sequence("first_turn", col("first_turn") + col("quota") - 1)
    first_block = pmod(xxhash64(lit(seed), "source"), "n_blocks")
    block = (first_block + col("turn")) % col("n_blocks")
    return (
        lookup(quotas, sources, ["source"])
        .withColumn("turn", explode(draws))
        .select("shard", "source", "turn", block.alias("block"))
    )


def _compute_spans(
    doc_offsets: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = col("end") - col("size")
    doc_end = col("end")
    blocks = sequence(
        _integer_divide(doc_start, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    doc_blocks = doc_offsets.filter(col("size") > 0).withColumn(
        "block", explode(blocks)
    )
    span_start = greatest(doc_start, col("block") * block_words)
    span_end = least(doc_end, (col("block") + 1) * block_words)
    span_columns = [
        (span_start - doc_start).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    ]
    sampled_spans = lookup(doc_blocks, sampled_blocks, ["source", "block"], "inner")
    return sampled_spans.select(
        "shard", "source", "turn", "place", "doc_id", *span_columns
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
