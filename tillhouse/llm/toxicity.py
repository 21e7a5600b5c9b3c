"""Toxicity scoring with a weighted lexicon.

Text is normalized so that obfuscated spellings match their canonical forms, then a single
Aho-Corasick pass finds all terms and exception phrases. The score is a logistic function of the
total term weight per hundred words. Labelled documents can be used to add terms in any language
and to refit all weights.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    struct,
    xxhash64,
)

from tillhouse.llm import toxic_terms
from tillhouse.llm.columns import or_empty
from tillhouse.llm.frames import bounded_sample
from tillhouse.runtime import register_package_by_value
from tillhouse.sources.scratch import materialize

THRESHOLD = 0.7
# Added to every word count to limit the influence of a single term in a very short text.
_SMOOTHING_WORDS = 50
_STEM_LENGTH = 5
# Placeholder for the digit 1 in a word, which resolves to i or l only when matched against a term.
_AMBIGUOUS_I_OR_L = "|"
_SENTENCE_TERMINATORS = (".", "!", "?")

_INVISIBLE = regex.compile(r"[\p{Cf}\p{InCombiningDiacriticalMarks}]+")
_HOMOGLYPHS = {
    glyph: latin for latin, glyphs in toxic_terms.HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPHS)}]")
_LEET_TRANSLATION = {
    ord(c): letter
    for letter, chars in toxic_terms.LEET_SUBSTITUTIONS.items()
    for c in chars
}
_LEET_TRANSLATION[ord("1")] = _AMBIGUOUS_I_OR_L
_TOKEN_PATTERN = re.compile(r"[@$]?[^\W_]++(?:[@$!]++[^\W_]++)*+|(?<=\w)[.!?](?=\s)")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted exception phrases, and the bias (log-odds with no matched terms).

    Terms and phrases match whole words within a sentence. A trailing ``*`` matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = toxic_terms.ALLOWED_PHRASES
    bias: float = -4.0


STARTER_LEXICON = Lexicon(
    dict.fromkeys(toxic_terms.ABUSIVE_TERMS, 8.0)
    | dict.fromkeys(toxic_terms.RUDE_TERMS, 5.0)
)


def normalize_and_tokenize(text: str) -> list[str]:
    """Split text into lowercase words and sentence terminators.

    Homoglyphs and leetspeak are normalized, while numbers are left unchanged.
    """
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
        text = _HOMOGLYPH.sub(lambda match: _HOMOGLYPHS[match[0]], text)
    return [
        (
            word
            if word.isalpha()
            or word in _SENTENCE_TERMINATORS
            or word.lstrip("$").isdigit()
            else word.translate(_LEET_TRANSLATION)
        )
        for word in _TOKEN_PATTERN.findall(text.lower())
    ]


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the ``terms`` matched in the full ``text``, with no shuffle.

    A null or empty text scores the same as any text with no matches. The score depends only on the
    text, so duplicate rows get the same score. No rows are dropped; empty input returns no rows.
    """
    register_package_by_value()
    result_type = pa.struct([("score", pa.float64()), ("terms", pa.list_(pa.string()))])

    @arrow_udf("struct<score double, terms array<string>>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_densities = _build_matcher(lexicon)

        def score_text(text: str) -> tuple[float, list[str]]:
            densities = compute_densities(text)
            log_odds = lexicon.bias + sum(
                lexicon.weights[t] * d for t, d in densities.items()
            )
            return 0.5 + 0.5 * math.tanh(log_odds / 2), sorted(densities)

        for texts in batches:
            yield pa.array([score_text(text.as_py()) for text in texts], result_type)

    scored = docs.withColumn("score", score_batches(or_empty("text")))
    return scored.withColumns({name: col("score")[name] for name in result_type.names})


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), lexicon)
    return scored.filter(col("score") < threshold).select("row.*")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    max_examples: int = 30_000,
    max_new_terms: int = 1_000,
) -> Lexicon:
    """Extend and refit ``base_lexicon`` on ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash, which also bounds the data
    broadcast and collected. Null ids and labels are ignored, a document with conflicting labels is
    treated as toxic, and texts are deduplicated. Returns ``base_lexicon`` unchanged if either class
    is missing.
    """
    register_package_by_value()
    toxic = F.max(col("toxic").cast("int")).alias("toxic")
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    sampled_labels = broadcast(bounded_sample(doc_labels, max_examples, "doc_id"))
    texts = docs.select("doc_id", or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(texts.groupBy("text").agg(toxic))
    n_examples, n_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_examples:
        return base_lexicon
    new_terms = _select_discriminative_terms(
        examples, n_toxic / n_examples, max_new_terms
    )
    return _refit_weights(
        examples,
        replace(
            base_lexicon, weights=dict.fromkeys(new_terms, 0.0) | base_lexicon.weights
        ),
    )


def _build_matcher(lexicon: Lexicon) -> Callable[[str], dict[str, float]]:
    """Build a function that returns each term's frequency per hundred words of a text.

    The automaton treats i, l and the ``|`` placeholder as the same character. Candidate matches are
    then verified against the exact spellings, where only the placeholder can match either letter.
    """

    def build_pattern(entry: str) -> str:
        words = " ".join(normalize_and_tokenize(entry)).replace(_AMBIGUOUS_I_OR_L, "i")
        return f" {words}" if entry.endswith("*") else f" {words} "

    def to_match_key(normalized: str) -> str:
        return normalized.replace("l", "i").replace(_AMBIGUOUS_I_OR_L, "i")

    entries = {build_pattern(term): term for term in lexicon.weights}
    entries |= {build_pattern(phrase): None for phrase in lexicon.exceptions}
    patterns_by_key = defaultdict(list)
    for pattern in sorted(entries):
        patterns_by_key[to_match_key(pattern)].append(pattern)
    automaton = ahocorasick.Automaton()
    for match_key, patterns in patterns_by_key.items():
        automaton.add_word(match_key, patterns)
    automaton.make_automaton()

    def find_spans(normalized: str) -> Iterator[tuple[int, int, str | None]]:
        for end, patterns in (
            automaton.iter(to_match_key(normalized)) if entries else ()
        ):
            start = end + 1 - len(patterns[0])
            candidate = normalized[start : end + 1]
            for pattern in patterns:
                if all(
                    char in (expected, _AMBIGUOUS_I_OR_L)
                    for char, expected in zip(candidate, pattern)
                ):
                    yield start, -end, entries[pattern]
                    break

    def compute_densities(text: str) -> dict[str, float]:
        words = normalize_and_tokenize(text)
        length = (
            len(words) - sum(map(words.count, _SENTENCE_TERMINATORS)) + _SMOOTHING_WORDS
        )
        counts, max_end = Counter(), -1
        # Skip matches contained in a longer term or exception match.
        for _, negated_end, term in sorted(find_spans(f" {' '.join(words)} ")):
            if -negated_end > max_end:
                max_end = -negated_end
                counts[term] += 1
        del counts[None]
        return {term: 100 * n / length for term, n in counts.items()}

    return compute_densities


def _select_discriminative_terms(
    examples: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the words and stems most associated with toxic texts, by log-likelihood ratio."""

    def extract_terms(text: str) -> list[str]:
        words = {
            word.replace(_AMBIGUOUS_I_OR_L, "i")
            for word in set(normalize_and_tokenize(text)).difference(
                _SENTENCE_TERMINATORS
            )
        }
        return [
            *words,
            *{f"{w[:_STEM_LENGTH]}*" for w in words if len(w) >= _STEM_LENGTH},
        ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array(
                (extract_terms(t.as_py()) for t in batch["text"]), pa.list_(pa.string())
            )
            toxic = batch["toxic"].take(terms.value_parent_indices())
            by_term = pa.table({"term": terms.flatten(), "toxic": toxic}).group_by(
                "term", False
            )
            counts = by_term.aggregate([("toxic", "count"), ("toxic", "sum")])
            yield from counts.rename_columns(["term", "n", "n_toxic"]).to_batches()

    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    n_non_toxic = n - n_toxic
    log_likelihood_ratio = n_toxic * log(n_toxic / (n * base_rate)) + coalesce(
        n_non_toxic * log(n_non_toxic / (n * (1 - base_rate))), lit(0.0)
    )
    ranked = (
        examples.mapInArrow(count_terms, "term string, n long, n_toxic long")
        .groupBy("term")
        .agg(log_likelihood_ratio.alias("evidence"), (n_toxic / n).alias("precision"))
        .filter(
            (col("precision") > (1 + base_rate) / 2) & (col("evidence") > math.log(500))
        )
        .orderBy(desc("evidence"), "term")
    )
    return [row.term for row in ranked.limit(limit).collect()]


def _refit_weights(examples: DataFrame, lexicon: Lexicon) -> Lexicon:
    term_index = {term: i for i, term in enumerate(lexicon.weights)}

    @arrow_udf("map<int, double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_densities = _build_matcher(lexicon)
        for texts in batches:
            features = [
                [(term_index[t], d) for t, d in compute_densities(text.as_py()).items()]
                for text in texts
            ]
            yield pa.array(features, pa.map_(pa.int32(), pa.float64()))

    rows = examples.select(
        xxhash64("text"), "toxic", extract_features("text")
    ).collect()
    _, labels, features = zip(*sorted(rows, key=lambda row: row[0]))
    *weights, bias = _fit_logistic(
        features, labels, [*lexicon.weights.values(), lexicon.bias]
    )
    positive_weights = {
        term: weight for term, weight in zip(term_index, weights) if weight > 0
    }
    return replace(lexicon, weights=positive_weights, bias=bias)


def _fit_logistic(
    features: Sequence[Mapping[int, float]],
    labels: Sequence[int],
    prior: Sequence[float],
    l2_penalty: float = 0.01,
    n_iterations: int = 300,
) -> list[float]:
    """Fit a logistic regression with L2 regularization towards ``prior``.

    Returns the non-negative weights followed by the bias. Resilient propagation (Rprop) uses only
    the sign of the gradient, so the step size needs no tuning when term frequencies vary widely.
    """
    coo_entries = [(r, c, x) for r, row in enumerate(features) for c, x in row.items()]
    coo_entries += [(r, len(prior) - 1, 1.0) for r in range(len(labels))]
    row, column, value = map(np.array, zip(*coo_entries))
    labels, prior = np.array(labels), np.array(prior)
    weights = prior.copy()
    step = np.full(len(prior), 0.1)
    prev_sign = np.zeros(len(prior))
    for _ in range(n_iterations):
        error = (
            0.5 + 0.5 * np.tanh(np.bincount(row, value * weights[column]) / 2) - labels
        )
        grad_sign = np.sign(
            np.bincount(column, value * error[row]) + l2_penalty * (weights - prior)
        )
        step = np.minimum(step * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 1.0)
        weights -= step * grad_sign
        weights[:-1] = np.maximum(weights[:-1], 0)
        prev_sign = grad_sign
    return weights.round(3).tolist()
