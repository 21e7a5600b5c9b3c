import random
import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, text, extract_words
from tests.support import collect_rows
from tillhouse.llm import quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_text):
    words = extract_words(doc_text)
    lines = [line for line in (doc_text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", doc_text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_markup_text(seed):
    return " ".join(f"<{word}>" for word in prose(seed, 80))


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, text(1, 19), text(1, 20)]
    texts += [
        f"{text(2, 15)} {text(3, n_filler_words)} {text(2, 15)}"
        for n_filler_words in (69, 70)
    ]
    texts += [
        "".join(rng.choices(["a ", "b "] * 9 + ["#\n", "\n"], k=n)) for n in range(150)
    ]
    texts += [f"{text(4, 100_000)}\n{text(4, 30_000)}"]
    metrics_df = quality.with_quality_metrics(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *reference_metrics(doc_text)) for doc_id, doc_text in enumerate(texts)
    ]
    assert collect_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == expected


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rows = [(n, text(n, 80), "en", "news") for n in range(150)]
    rows += [(200 + n, make_markup_text(n), None, None) for n in range(150)]
    outliers = {
        400: (make_markup_text(1), "en", "news"),
        401: (make_markup_text(1), "en", "small"),
        402: (text(1, 80).upper(), "en", "news"),
        403: (" ".join(word * 4 for word in prose(1, 80)), None, None),
        404: (None, "en", "news"),
        405: ("".join(f"{word} " * 7 for word in prose(1, 40)), "en", "news"),
    }
    rows += [(n, *row) for n, row in outliers.items()] + [
        (500, make_markup_text(1), "rare", "news")
    ] * 2

    result_df = quality.evaluate_quality(documents(spark, rows), keep_text=True)

    assert result_df.count() == len(rows)
    assert collect_rows(result_df.filter("NOT kept"), "doc_id", "outliers") == [
        (400, ["symbols"]),
        (401, ["symbols"]),
        (402, ["capitals"]),
        (403, ["word_length"]),
        (404, ["word_length"]),
        (405, ["echoes"]),
    ]
    assert collect_rows(result_df.filter("doc_id = 7"), "text") == [(text(7, 80),)]


def test_heavy_duplication_does_not_collapse_outlier_thresholds(spark):
    rows = [(0, text(0, 80))] * 900 + [(n, text(n, 60)) for n in range(1, 100)]
    assert (
        collect_rows(quality.evaluate_quality(documents(spark, rows)), "kept")
        == [(True,)] * 999
    )


def test_thresholds_from_merged_sketches_match_full_dataset(spark):
    metrics_df = quality.with_quality_metrics(
        documents(spark, [(n, make_markup_text(n), "en") for n in range(120)])
    )
    partial_sketches = [
        quality.sketch(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    expected = collect_rows(
        quality.compute_outlier_thresholds(quality.sketch(metrics_df))
    )
    assert collect_rows(
        quality.compute_outlier_thresholds(partial_sketches[0]), "fences"
    ) == [(None,)]
    assert (
        collect_rows(
            quality.compute_outlier_thresholds(
                partial_sketches[0].union(partial_sketches[1])
            )
        )
        == expected
    )
