"""Secret scanning: high-recall regexes find candidates and a random forest filters false positives.

The forest is trained with Spark ML on labelled findings, then compiled to a single SQL expression.
A scan is therefore a plain projection with no Python UDF, explode or shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    floor,
    get,
    left,
    lit,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import array_sum, let, or_empty, tokenize_words
from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.secret_features import CANDIDATE_PATTERN, features
from tillhouse.sources.scratch import materialize

MASK = "[SECRET]"
_CONTEXT_CHARS = 48
_PREFIX_SUM_CHUNK_SIZE = 256


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are SQL expressions mapping feature array ``x`` to a 0/1 vote."""

    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the fraction of trees predicting a secret for each array in ``features_col``."""
        votes_sql = f"aggregate(array({', '.join(self.trees)}), 0D, (votes, vote) -> votes + vote)"
        return expr(f"transform({features_col}, x -> {votes_sql} / {len(self.trees)})")


def train_forest(
    findings: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 15,
    max_depth: int = 7,
    seed: int = 0,
) -> Forest:
    """Fit a random forest on at most ``max_examples`` findings, sampled by a hash of their text.

    ``findings`` needs the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    Null strings are treated as empty and unlabelled rows are ignored. Both classes must be present.
    """
    text_cols = [col(name) for name in ("value", "before", "after", "path")]
    labelled_features = findings.filter(col("is_secret").isNotNull()).select(
        xxhash64(*text_cols).alias("key"),
        features(*text_cols).alias("x"),
        col("is_secret").cast("double").alias("label"),
    )
    examples = materialize(bounded_sample(labelled_features, max_examples, "key", seed))
    if examples.select("label").distinct().count() < 2:
        raise ValueError("training needs both true and false findings")
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.6",
        minInstancesPerNode=3,
        seed=seed,
    )
    model = classifier.fit(
        examples.select(array_to_vector("x").alias("features"), "label")
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return Forest(tuple(map(_tree_to_sql, tree_dumps)))


def scan_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source"
) -> DataFrame:
    """Add a ``findings`` column with every candidate in the full ``text`` and its prediction.

    Each finding has ``start`` (0-based character offset), ``length``, ``score`` and ``is_secret``
    (score >= 0.5), but never the value itself. ``path_col`` names a nullable column holding the
    text's source path. Null or empty text has no findings. All rows are preserved, including
    duplicates, and empty input gives empty output.
    """
    candidates = col("findings")

    def build_finding(end: Column, index: Column) -> Column:
        length = F.length(candidates["values"][index])
        score = candidates["scores"][index]
        return struct(
            (end - length).alias("start"),
            length.alias("length"),
            score.alias("score"),
            _is_secret(score).alias("is_secret"),
        )

    def get_offset_delta(value: Column, index: Column) -> Column:
        return F.length(candidates["gaps"][index]) + F.length(value)

    findings = transform(
        let(transform(candidates["values"], get_offset_delta), _running_totals),
        build_finding,
    )
    return _score_candidates(docs, forest, path_col, "findings").withColumn(
        "findings", findings
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_col: str = "source"
) -> DataFrame:
    """Replace each secret in ``text`` with ``MASK``. Null text stays null."""
    candidates = col("text")

    def append_redacted_value(gap: Column, index: Column) -> Column:
        is_secret = _is_secret(get(candidates["scores"], index))
        return concat_ws(
            "", gap, when(is_secret, MASK).otherwise(get(candidates["values"], index))
        )

    redacted = array_join(transform(candidates["gaps"], append_redacted_value), "")
    return _score_candidates(docs, forest, path_col, "text").withColumn(
        "text", redacted
    )


def _is_secret(score: Column) -> Column:
    return score >= 0.5


def _score_candidates(
    docs: DataFrame, forest: Forest, path_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to a struct of candidate ``values``, surrounding ``gaps`` and ``scores``."""
    candidates = col(output_col)
    context_chars = lit(_CONTEXT_CHARS)

    def attach_gaps(values: Column) -> Column:
        unsplit_text = when(col("text").isNotNull(), array("text"))
        gaps = when(
            size(values) > 0, split(or_empty("text"), CANDIDATE_PATTERN)
        ).otherwise(unsplit_text)
        return struct(values.alias("values"), gaps.alias("gaps"))

    def extract_features(value: Column, index: Column) -> Column:
        before = right(candidates["gaps"][index], context_chars)
        after = left(candidates["gaps"][index + 1], context_chars)
        return features(value, before, after, col(path_col).cast("string"))

    return (
        docs.withColumn(
            output_col, let(tokenize_words("text", CANDIDATE_PATTERN), attach_gaps)
        )
        .withColumn(
            output_col,
            candidates.withField(
                "described", transform(candidates["values"], extract_features)
            ),
        )
        .withColumn(
            output_col,
            candidates.withField("scores", forest.scores(f"{output_col}.described")),
        )
    )


def _running_totals(numbers: Column) -> Column:
    """Compute prefix sums in chunks to avoid quadratic time on texts with many candidates."""
    chunk_size = _PREFIX_SUM_CHUNK_SIZE
    chunk_starts = sequence(lit(1), size(numbers) + 1, lit(chunk_size))
    chunk_sums = transform(
        chunk_starts, lambda start: array_sum(F.slice(numbers, start, chunk_size))
    )

    def compute_prefix_sum(sums: Column, index: Column) -> Column:
        preceding_sums = F.slice(sums, 1, floor(index / chunk_size).cast("int"))
        return array_sum(preceding_sums) + array_sum(
            F.slice(numbers, index - index % chunk_size + 1, index % chunk_size + 1)
        )

    return let(
        chunk_sums,
        lambda sums: transform(
            numbers, lambda _, index: compute_prefix_sum(sums, index)
        ),
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert Spark's pre-order tree dump (``If``, left subtree, ``Else``, right subtree) to SQL."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
