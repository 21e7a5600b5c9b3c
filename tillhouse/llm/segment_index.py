"""Partition-based candidate generation for the Jaccard similarity join.

Shingles are hash-partitioned into segments, with more segments for larger texts. Similar sets have
few differences, so by the pigeonhole principle they match in some segment or differ in it by one
shingle. Each segment's subset is indexed with its one-deletion neighbours. Probing a segment for
exact matches rules out one difference, and also probing for near matches rules out a second. Each
text allocates its required probes to the cheapest posting lists. See Deng, Li, Wen and Feng, "An
efficient partition based method for exact set similarity joins" (2015).

Most texts can allocate all their probes to posting lists that contain no other text. These are
pruned first, so the far more numerous deletion entries are generated only for the remaining texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import split_record_batches
from tillhouse.llm.columns import DIGEST_COLUMNS
from tillhouse.llm.shingles import Similarity, partition_into_segments
from tillhouse.sources.scratch import materialize

POSTING_LIST_KEYS = ["signature", "is_whole"]
_ENTRY_SCHEMA = "size long, band int, is_whole boolean, segment int, signature long, is_empty boolean"


def find_candidate_bands(
    distinct_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each distinct text's ``size`` and the ``bands`` that zero-cost probes cannot prune."""
    group_cols = [*DIGEST_COLUMNS, "size", "band"]
    texts_all_bands = distinct_texts.withColumn("bands", lit(None).cast("array<int>"))
    subsets = _generate_entries(texts_all_bands, similarity, with_deletions=False)
    # Add a unique sentinel signature so that every (text, band) pair appears in the count.
    sentinel = when(col("segment") == 0, xxhash64(*group_cols))
    probe_signatures = array(when(~col("is_empty"), col("signature")), sentinel)
    is_singleton = F.min(DIGEST_COLUMNS[0]) == F.max(DIGEST_COLUMNS[0])
    required_probes = similarity.differences_to_rule_out(col("size"), col("band"))
    is_candidate = (col("size") > 0) & (col("free_probes") < required_probes)
    return (
        subsets.select(*group_cols, explode(probe_signatures).alias("signature"))
        .where(col("signature").isNotNull())
        .groupBy("signature")
        .agg(
            is_singleton.alias("is_alone"),
            *[F.max(name).alias(name) for name in group_cols]
        )
        .where("is_alone")
        .groupBy(*group_cols)
        .agg((count("*") - 1).alias("free_probes"))
        .groupBy(*DIGEST_COLUMNS, "size")
        .agg(collect_list(when(is_candidate, col("band"))).alias("bands"))
    )


def build_index_entries(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index entries for each node's candidate bands.

    Entries cover all subsets (``is_whole``) and the one-deletion neighbours that match a subset.
    ``leader`` is the smallest node id with that subset. It is null for empty subsets, since
    unrelated texts share them.
    """
    texts = nodes.select("node", "text", "bands")
    leader = F.min(when(~col("is_empty"), col("node"))).alias("leader")
    subsets = (
        _generate_entries(texts, similarity, with_deletions=False)
        .groupBy("signature")
        .agg(leader)
    )
    entries = _generate_entries(texts, similarity, with_deletions=True).drop(
        "size", "is_empty"
    )
    return entries.join(materialize(subsets), "signature")


def allocate_probes(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the entries each node must probe, with ``is_whole`` identifying the target list.

    Each segment has two probe steps (exact and near match), and a text skips as many of the most
    expensive steps as it safely can. A posting list's cost is its number of blocks, since that is
    how many comparisons it triggers.
    """
    is_whole = col("is_whole")
    costs = materialize(
        entries.groupBy(*POSTING_LIST_KEYS, "block")
        .count()
        .groupBy("signature")
        .agg(
            count_if(is_whole).alias("subset_cost"),
            count_if(~is_whole).alias("deletion_cost"),
            (F.sum(when(is_whole, col("count"))) > 1).alias("is_shared"),
        )
        .where(col("is_shared") | (col("deletion_cost") > 0))
    )
    exact_probe = when(is_whole & col("is_shared"), struct(*POSTING_LIST_KEYS))
    near_cost = when(is_whole, col("deletion_cost")).otherwise(col("subset_cost"))
    near_probe = when(near_cost > 0, struct("signature", (~is_whole).alias("is_whole")))
    exact_cost = F.sum(when(exact_probe.isNotNull(), col("subset_cost")))
    # Step 2 depends on step 1, so it must never rank as the cheaper of the two.
    steps = [
        (1, exact_cost, exact_probe),
        (2, greatest(exact_cost, F.sum(near_cost)), near_probe),
    ]
    step_structs = [
        struct(
            lit(step).alias("step"),
            cost.alias("cost"),
            collect_list(probe).alias("lists"),
        )
        for step, cost, probe in steps
    ]
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        desc("cost"), "segment", desc("step")
    )
    skippable_steps = 2 * col("band") - similarity.differences_to_rule_out(
        col("size"), col("band")
    )
    segment_cols = [name for name in entries.columns if name not in POSTING_LIST_KEYS]
    return (
        entries.join(costs, "signature")
        .repartition("node")
        .groupBy(segment_cols)
        .agg(array(*step_structs).alias("steps"))
        .select(*segment_cols, inline("steps"))
        .where(col("cost") > 0)
        .withColumn("is_taken", row_number().over(cost_desc_window) > skippable_steps)
        .where("is_taken")
        .select(*segment_cols, inline("lists"))
    )


def _generate_entries(
    texts: DataFrame, similarity: Similarity, with_deletions: bool
) -> DataFrame:
    """Generate index entries for each ``text`` in its ``bands`` (all if null), keeping other columns."""
    passthrough_schema = texts.drop("text", "bands").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_ENTRY_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def iter_batch_entries(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
        for row_index, (text, bands) in enumerate(zip(batch["text"], batch["bands"])):
            hashes = similarity.hashes(text.as_py())
            for band in bands.as_py() or similarity.bands(len(hashes)):
                segments, signatures = partition_into_segments(hashes, band)
                is_empty = np.bincount(segments, minlength=band) == 0
                yield (row_index, len(hashes), band, True), (
                    np.arange(band),
                    signatures,
                    is_empty,
                )
                if with_deletions:
                    deletions = signatures[segments] - hashes.view(np.int64)
                    yield (row_index, len(hashes), band, False), (
                        segments,
                        deletions,
                        is_empty[segments],
                    )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches, "text"):
            scalars, arrays = zip(*iter_batch_entries(batch))
            row_indices, *columns = np.repeat(
                np.array(scalars).T, [len(a[0]) for a in arrays], axis=1
            )
            columns += map(np.concatenate, zip(*arrays))
            columns = [
                *batch.select(passthrough_schema.names).take(row_indices).columns,
                *columns,
            ]
            yield pa.record_batch(columns, schema.names).cast(arrow_schema)

    return texts.mapInArrow(expand_batches, schema)
