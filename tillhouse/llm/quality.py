"""Quality filters with adaptive thresholds per language and source.

A fixed cutoff on word length or symbols suits one kind of text but over-filters another. Instead,
each signal is summarized in a KLL quantile sketch per language and source, and a document fails if
it lies far outside its group's interquartile range (IQR). Sketches are mergeable, so a small source
can fall back to its language's thresholds, and stored sketches from earlier crawls can be combined
with those of a new one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import (
    WORD_PATTERN,
    array_sum,
    count_matches,
    let,
    or_empty,
    share,
    tokenize_words,
)
from tillhouse.llm.frames import lookup
from tillhouse.sources.scratch import materialize

GROUP = ("lang", "source")
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
_SKETCH_SIZE = 1024


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two metrics. ``min_spread`` floors the IQR so duplicates cannot collapse it."""

    part: str
    whole: str
    min_spread: float
    can_be_too_low: bool = False

    @property
    def value(self) -> Column:
        return share(self.part, self.whole)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.7, can_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.08),
    "dup_lines": QualitySignal("n_dup_lines", "n_lines", 0.12),
    "echoes": QualitySignal("n_echoes", "n_words", 0.1),
}


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics over the full ``text`` (all 0 if null or empty) and a ``base_failed`` flag.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once. ``n_echoes``
    counts words equal to the preceding word. The base rules reject texts that are too short or too
    repetitive for their ratios to be meaningful.
    """
    lines = F.filter(
        split(or_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    nested_counts = docs.withColumns(
        {
            "n_words": let(tokenize_words("text"), _word_counts),
            "n_lines": let(lines, _line_counts),
        }
    )
    metrics = nested_counts.withColumns(
        {
            "n_words": col("n_words")["all"].cast("long"),
            "word_chars": col("n_words")["chars"].cast("long"),
            "n_repeat_words": col("n_words")["repeated"].cast("long"),
            "n_echoes": col("n_words")["echoes"].cast("long"),
            "n_lines": col("n_lines")["all"].cast("long"),
            "n_dup_lines": col("n_lines")["repeated"].cast("long"),
            "n_symbols": count_matches("text", "[#*$%&|<>]"),
            "n_capitals": count_matches("text", r"\p{Lu}"),
        }
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Compute ``n_docs`` and a KLL sketch of each signal per language and source.

    Only documents that pass the base rules are included.
    """
    sketches = [
        kll_sketch_agg_double(s.value, _SKETCH_SIZE).alias(n)
        for n, s in QUALITY_SIGNALS.items()
    ]
    valid_docs = metrics.filter(~col("base_failed"))
    return valid_docs.groupBy(*GROUP).agg(count("*").alias("n_docs"), *sketches)


def compute_outlier_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Compute the outlier bounds (``fences``) for each language and source.

    Bounds lie ``iqr_multiplier`` IQRs beyond the quartiles. A group may have several sketch rows.
    Groups with fewer than ``min_docs`` documents fall back to language-level bounds, and have no
    bounds if the language also has too few documents.
    """
    merged_sketches = [
        kll_merge_agg_double(name, _SKETCH_SIZE).alias(name) for name in QUALITY_SIGNALS
    ]
    bounds = struct(
        *[
            _compute_iqr_bounds(name, iqr_multiplier).alias(name)
            for name in QUALITY_SIGNALS
        ]
    )

    def compute_bounds_by(group_keys: tuple[str, ...], output_column: str) -> DataFrame:
        groups = sketches.groupBy(*group_keys).agg(
            F.sum("n_docs").alias("n_docs"), *merged_sketches
        )
        return groups.select(
            *group_keys, when(col("n_docs") >= min_docs, bounds).alias(output_column)
        )

    joined = lookup(
        compute_bounds_by(GROUP, "own"),
        compute_bounds_by(("lang",), "borrowed"),
        ["lang"],
    )
    return materialize(
        joined.select(*GROUP, coalesce("own", "borrowed").alias("fences"))
    )


def apply_quality_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``outliers``, the signals outside the bounds of the row's group, and a ``kept`` flag."""
    bounds = col("outliers")
    outlier_signals = [
        when(~signal.value.between(bounds[name]["low"], bounds[name]["high"]), name)
        for name, signal in QUALITY_SIGNALS.items()
    ]
    return (
        lookup(metrics, thresholds.withColumnRenamed("fences", "outliers"), GROUP)
        .withColumn("outliers", array_compact(array(*outlier_signals)))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
    )


def evaluate_quality(
    docs: DataFrame, keep_text: bool = False, min_docs: int = 100
) -> DataFrame:
    """Return every row with its metrics and ``kept`` flag, using thresholds from all of ``docs``.

    To filter a corpus, set ``keep_text`` and select the ``kept`` rows. A null language or source
    forms its own group, null or empty texts fail the base rules, and bounds are inclusive.
    Duplicate rows are counted and evaluated separately. Empty input returns no rows.
    """
    metrics = materialize(
        with_quality_metrics(docs)
        if keep_text
        else with_quality_metrics(docs).drop("text")
    )
    return apply_quality_thresholds(
        metrics, compute_outlier_thresholds(sketch(metrics), min_docs=min_docs)
    )


def _compute_iqr_bounds(signal_name: str, iqr_multiplier: float) -> Column:
    signal = QUALITY_SIGNALS[signal_name]
    q1, q3 = (
        kll_sketch_get_quantile_double(signal_name, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = iqr_multiplier * greatest(q3 - q1, lit(signal.min_spread))
    lower_bound = q1 - margin if signal.can_be_too_low else lit(0.0)
    return struct(lower_bound.alias("low"), (q3 + margin).alias("high"))


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("all"), n_duplicates.alias("repeated"))


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    windows = transform(
        starts, lambda pos: concat_ws(" ", F.slice(words, pos, REPEAT_WINDOW))
    )
    n_repeated = when(
        size(words) > REPEAT_WINDOW, let(windows, _count_words_in_repeated_ngrams)
    ).otherwise(0)
    consecutive_repeats = F.filter(words, lambda word, pos: word == get(words, pos - 1))
    return struct(
        size(words).alias("all"),
        length(concat_ws("", words)).alias("chars"),
        n_repeated.alias("repeated"),
        size(consecutive_repeats).alias("echoes"),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, pos: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, pos + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def get_span_length(start: Column, pos: Column) -> Column:
            return least(get(starts, pos + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(starts, get_span_length))

    ngrams = transform(
        windows, lambda w, pos: struct(w.alias("window"), pos.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )
