"""License detection using an exact containment join between text blocks and notice templates.

Tokens are word bigrams, so matching ignores layout, case and punctuation but respects word order.
Blocks are twice as long as the longest template and overlap by half, so every notice fits entirely
within a block. A block matches if it contains a given fraction of a template's tokens.

Tokens are sorted by ascending corpus frequency. The prefix, length and positional filters of Xiao
et al., "Efficient similarity joins for near duplicate detection" (2008), then prune most
block-template pairs before verification, with no false negatives.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import ascii_lower, let, tokenize_words
from tillhouse.llm.frames import create_literal_df
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.85,
) -> DataFrame:
    """Scan the full text of each row and return its ``doc_id``, ``n_words`` and license matches.

    ``places`` lists the zero-based ``word`` offset and ``label`` of every exact phrase match.
    ``matches`` lists every block-template pair that meets the inclusive ``containment`` threshold.
    ``labels`` is the sorted union of the labels in both. ``score`` is 1 if a phrase matches,
    otherwise the highest containment, or 0 if nothing matches. Null or empty texts have no words or
    matches. Duplicate rows and ids are scanned separately. Empty input returns no rows.
    """
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if (
        not tokenized_templates
        or not phrases
        or any(len(words) < 2 for _, words in tokenized_templates)
    ):
        raise ValueError("a scan needs phrases, and templates of two words or more")
    token_sets = [
        sorted({" ".join(bigram) for bigram in pairwise(words)})
        for _, words in tokenized_templates
    ]
    templates_df = create_literal_df(
        docs.sparkSession,
        "template int, label string, needed int, tokens array<string>",
        (
            {
                "template": template_id,
                "label": tokenized_templates[template_id][0],
                "needed": math.ceil(Fraction(str(containment)) * len(tokens)),
                "tokens": tokens,
            }
            for template_id, tokens in enumerate(token_sets)
        ),
    )
    scanned_docs = materialize(_scan(docs, set().union(*token_sets), phrases))
    blocks = _assign_tokens_to_blocks(
        scanned_docs, stride=max(len(words) for _, words in tokenized_templates)
    )
    match = struct("first_word", "template", "label", "containment")
    template_matches = (
        _containment_join(blocks, templates_df, _count_token_frequencies(scanned_docs))
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    max_containment = coalesce(array_max("matches.containment"), lit(0.0))
    return (
        scanned_docs.join(template_matches, "row", "left")
        .withColumn("matches", coalesce("matches", array()))
        .withColumn("labels", sort_array(array_union("places.label", "matches.label")))
        .withColumn("score", when(size("places") > 0, 1.0).otherwise(max_containment))
        .select("doc_id", "n_words", "places", "matches", "labels", "score")
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _scan(
    docs: DataFrame, tokens: Iterable[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract phrase matches and template tokens; other tokens do not affect containment."""
    tokens = sorted(tokens)
    tokenized_phrases = [
        (_tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    first_words = {token.partition(" ")[0] for token in tokens} | {
        words[0] for words, _ in tokenized_phrases
    }

    def scan_words(words: Column) -> Column:
        def get_ngram(pos: Column, length: int) -> Column:
            return concat_ws(
                " ", *[get(words, pos + offset) for offset in range(length)]
            )

        def find_phrase(starts: Column, phrase: list[str], label: str) -> Column:
            phrase_text = " ".join(phrase)
            match_starts = F.filter(
                starts,
                lambda pos: (words[pos] == phrase[0])
                & (get_ngram(pos, len(phrase)) == phrase_text),
            )
            return transform(
                match_starts,
                lambda pos: struct(pos.alias("word"), lit(label).alias("label")),
            )

        def build_scan_result(starts: Column) -> Column:
            bigrams = transform(
                starts,
                lambda pos: struct(pos.alias("word"), get_ngram(pos, 2).alias("token")),
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                sort_array(
                    concat(*[find_phrase(starts, *p) for p in tokenized_phrases])
                ).alias("places"),
                F.filter(bigrams, lambda bigram: bigram["token"].isin(tokens)).alias(
                    "hits"
                ),
            )

        candidate_starts = transform(
            words, lambda word, pos: when(word.isin(sorted(first_words)), pos)
        )
        return let(array_compact(candidate_starts), build_scan_result)

    scan_result = let(
        tokenize_words(ascii_lower("text"), WORD_PATTERN), scan_words
    ).alias("found")
    row_id = monotonically_increasing_id().alias("row")
    return docs.select(row_id, "doc_id", scan_result).select("row", "doc_id", "found.*")


def _count_token_frequencies(scanned_docs: DataFrame) -> DataFrame:
    """Count corpus occurrences of each template token, returning at most one row per token."""
    tokens = scanned_docs.select(explode("hits.token").alias("token"))
    return tokens.groupBy("token").agg(count("*").alias("frequency"))


def _assign_tokens_to_blocks(scanned_docs: DataFrame, stride: int) -> DataFrame:
    block_start = col("word") - col("word") % stride
    return (
        scanned_docs.select("row", inline("hits"))
        .select(
            "row",
            "token",
            explode(array(block_start - stride, block_start)).alias("first_word"),
        )
        .filter(col("first_word") >= 0)
    )


def _containment_join(
    blocks: DataFrame, templates_df: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the block-template pairs that meet the containment threshold.

    Both broadcast tables are bounded by the size of the templates, regardless of corpus size.
    """

    def collect_by_frequency(
        tokens: DataFrame, group_keys: list[str], output_column: str
    ) -> DataFrame:
        with_frequencies = tokens.join(broadcast(frequencies), "token", "left")
        sorted_tokens = sort_array(collect_set(struct("frequency", "token")))["token"]
        return with_frequencies.groupBy(*group_keys).agg(
            sorted_tokens.alias(output_column)
        )

    template_tokens = templates_df.withColumn("token", explode("tokens"))
    template_sets = collect_by_frequency(
        template_tokens, ["template", "label", "needed"], "wanted"
    )
    block_sets = collect_by_frequency(blocks, ["row", "first_word"], "held")

    min_overlap = col("needed")
    prefix = F.slice("wanted", 1, size("wanted") - min_overlap + 1)
    prefix_index = template_sets.select(
        "*", posexplode(prefix).alias("wanted_at", "token")
    )
    probes = block_sets.select("*", posexplode("held").alias("held_at", "token"))
    length_filter = size("held") >= min_overlap
    prefix_filter = col("held_at") <= size("held") - min_overlap
    remaining_tokens = least(
        *[size(side) - col(f"{side}_at") for side in ("wanted", "held")]
    )
    candidates = (
        probes.join(broadcast(prefix_index), "token")
        .filter(length_filter & prefix_filter)
        .groupBy(*block_sets.columns, *template_sets.columns)
        .agg((count("*") + F.min(remaining_tokens) - 1).alias("reachable"))
        .filter(col("reachable") >= min_overlap)
    )
    overlap = size(array_intersect("wanted", "held"))
    return candidates.filter(overlap >= min_overlap).withColumn(
        "containment", overlap / size("wanted")
    )
